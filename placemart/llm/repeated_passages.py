"""Passages of many words that repeat across a corpus, found by full-text indexes and removed.

A passage repeats where a window of consecutive words also starts elsewhere.
The windows of a text are dealt to shards by content: by their smallest hash of
a few neighbouring words, which equal windows share.  Neighbouring windows mostly
share it too and travel as one stretch of words.  Stretches that occur several
times are counted; the others are streamed through their shard's compressed
index (``fm_index``), which tells how far each window repeats.  Only stretches
whose smallest hash recurs are ever looked at again, so a corpus with few
repeats moves few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemart.llm.fm_index import FMIndex, repeated_windows
from placemart.llm.shingles import mixed, word_hashes
from placemart.llm.storage import stored
from placemart.llm.text_arrays import slices, word_bytes

_FACTOR = 0xD1342543DE82EF95


def _prefix_sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of words times powers of a factor, and the inverse powers: together any stretch's hash."""
    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.append(np.uint64(1), np.full(len(words), factor % 2**64, np.uint64)))
    return np.append(np.uint64(0), np.cumsum(words * powers(_FACTOR)[:-1])), powers(pow(_FACTOR, -1, 2**64))


def _stretch_hashes(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[0][end] - sums[0][start]) * sums[1][start])


def anchor_words(window: int) -> int:
    """Words in the hash that deals a window; keeps a stretch below 64 windows."""
    return max(1, window // 4, window - 62)


def stretches(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share the place of their smallest hash.

    Row, first window's word in the row, number of windows, that hash, and a
    hash of all words of the run.  Every window of a text lies in one run."""
    words, bounds = word_hashes(texts, fold=False)
    few = anchor_words(window)
    if len(words) < window:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = _prefix_sums(words)
    at = np.arange(len(words) - few + 1)
    grams = _stretch_hashes(sums, at, at + few)
    # The smallest upper half wins, then the first place: equal windows choose alike.
    least = (grams & ~np.uint64(2**32 - 1)) | at.astype(np.uint64)
    span, width = window - few + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    chosen = (least & np.uint64(2**32 - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(chosen)]
    valid = np.arange(len(chosen)) + window <= bounds[row + 1]
    new = valid.copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | ~valid[:-1]
    start = np.flatnonzero(new)
    count = np.diff(np.append(np.searchsorted(np.flatnonzero(valid), start), valid.sum()))
    return row[start], start - bounds[row[start]], count, grams[chosen[start]], _stretch_hashes(
        sums, start, start + count + window - 1)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All list entries back to back, and how many each row has; null is an empty list."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), lengths


def _found(docs: DataFrame, window: int) -> DataFrame:
    """The stretches of each text: row_a, row_b, start, windows, anchor, digest."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, *values = stretches(part.column("text"), window)
                keys = [part.column(c).take(pa.array(row)) for c in ("row_a", "row_b")]
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(v.view(np.int64)) for v in values)],
                                                 names=["row_a", "row_b", "start", "windows", "anchor", "digest"])

    return docs.mapInArrow(find, "row_a long, row_b long, start long, windows long, anchor long, digest long")


def _with_words(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """anchor, digest, alone and, for ``wanted`` stretches, hashes of their words or, if crowded, of their windows."""
    fields = ("start", "windows", "anchor", "digest", "alone", "crowded")
    lists = wanted.groupBy("row_a", "row_b").agg(F.collect_list(F.struct(*fields)).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = word_hashes(part.column("text"), fold=False)
                entries, per_row = part.column("wanted").flatten(), part.column("wanted").value_lengths().to_numpy()
                start, windows, anchor, digest, alone, crowded = (entries.field(i) for i in range(len(fields)))
                start = start.to_numpy() + np.repeat(bounds[:-1], per_row)
                crowded_rows = crowded.to_numpy(zero_copy_only=False)
                length = windows.to_numpy() + np.where(crowded_rows, 0, window - 1)
                ends = np.append(0, np.cumsum(length))
                at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)
                values = words[at]
                hashed = np.repeat(crowded_rows, length)
                if hashed.any():
                    values[hashed] = _stretch_hashes(_prefix_sums(words), at[hashed], at[hashed] + window)
                yield pa.RecordBatch.from_arrays(
                    [anchor, digest, alone, crowded, pa.ListArray.from_arrays(ends.astype(np.int32), values.view(np.int64))],
                    names=["anchor", "digest", "alone", "crowded", "words"])

    return docs.join(lists, ["row_a", "row_b"]).select("text", "wanted").mapInArrow(
        fetch, "anchor long, digest long, alone boolean, crowded boolean, words array<long>")


def _marked(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """anchor, digest and a bit mask of the repeated windows for stretches that occur once as a whole."""
    size = texts.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = max(1, ceil(size / shard_words))

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        words, length = _lists(pa.concat_arrays(shard.column("words").chunks))
        codes = np.unique(words, return_inverse=True)[1] + 1
        start = np.append(0, np.cumsum(length + 1))[:-1]
        text = np.zeros(int((length + 1).sum()), np.int64)  # a 0 closes each stretch
        text[np.arange(len(words)) + np.repeat(np.arange(len(length)), length)] = codes
        alone = np.flatnonzero(shard.column("alone").to_numpy())
        masks = repeated_windows(FMIndex(text, window + 1), text, start[alone], length[alone] - window + 1, window)
        rows = pa.array(alone[masks != 0])
        return pa.table({"anchor": shard.column("anchor").take(rows), "digest": shard.column("digest").take(rows),
                         "mask": masks[masks != 0]})

    shard = F.pmod("anchor", F.lit(shards)).alias("shard")
    return texts.select("anchor", "digest", "alone", "words", shard).groupBy("shard").applyInArrow(
        search, "anchor long, digest long, mask long")


def _marked_by_count(texts: DataFrame) -> DataFrame:
    """As ``_marked``, for stretches too many of which share an anchor: counts hashes of whole windows."""
    rows = texts.select("anchor", "digest", "alone", F.posexplode("words").alias("nth", "hash"))
    often = rows.groupBy("anchor", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.where("alone").join(often, ["anchor", "hash"]).groupBy("anchor", "digest").agg(
        F.bit_or(F.expr("shiftleft(1L, nth)")).alias("mask"))


def _without_marked(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, the text without its marked windows, n_words and n_removed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, word, bounds = word_bytes(part.column("text"))
                marks, per_row = part.column("marks"), _lists(part.column("marks"))[1]
                start, mask = (marks.flatten().field(i).to_numpy() for i in range(2))
                bit = np.arange(63)
                mark, nth = np.nonzero(mask[:, None] >> bit & 1)
                first = (start + np.repeat(bounds[:-1], per_row))[mark] + nth
                change = np.bincount(first, minlength=len(word)) - np.bincount(first + window, minlength=len(word))[:len(word)]
                kept = np.cumsum(change)[:-1] == 0
                row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                # Each kept word takes the byte before it for a space, but for the first of its row.
                length = np.diff(word)[kept]
                spaced = np.ones(len(length), np.int64)
                spaced[1:] = row[kept][1:] == row[kept][:-1]
                spaced[:1] = 0
                ends = np.append(0, np.cumsum(length + spaced))
                text = np.full(ends[-1], 32, np.uint8)
                text[np.arange(length.sum()) + np.repeat(np.cumsum(spaced), length)] = data[np.repeat(kept, np.diff(word))]
                of_row = np.bincount(row[kept], minlength=part.num_rows)
                offsets = ends[np.append(0, np.cumsum(of_row))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.LargeStringArray.from_buffers(
                        part.num_rows, pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string()),
                     pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - of_row)],
                    names=["doc_id", "text", "n_words", "n_removed"])

    return docs.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long")


def without_repeats(docs: DataFrame, window: int = 35, shard_words: int = 2_000_000, crowd: int = 20_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of its repeated passages.

    One row per input row: doc_id, text (the kept words, joined by single
    spaces), n_words (before) and n_removed.  A word goes if a ``window`` of
    consecutive words of its document covers it whose word sequence also starts
    anywhere else, in the same document or another; windows are judged on the
    input.  Words are runs of anything but ASCII white space, case included.

    Null and empty texts have no words and give an empty text; texts shorter
    than a window stay whole.  Repeated rows count as often as they occur, so
    they lose all their windows; null ids are kept, and an empty table gives no
    rows.  A shard's index holds about ``shard_words`` words.  Where more than
    ``crowd`` different stretches share their hash, as at the edges of a
    passage that very many documents quote, windows are counted one by one
    instead, since no shard could hold them.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = docs.withColumns({"row_a": F.xxhash64("text", "doc_id"), "row_b": F.hash("doc_id", "text").cast("long")})
    found = stored(_found(keyed.select("row_a", "row_b", "text"), window), "stretches")
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = found.join(again, "anchor", "left_semi")
    place = F.struct("row_a", "row_b", "start", "windows")
    kinds = stored(found.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")), "kinds")
    sizes = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = kinds.join(sizes, "anchor").select("one.*", "anchor", "digest", (F.col("n") == 1).alias("alone"),
                                                (F.col("kinds") > crowd).alias("crowded"))
    texts = stored(_with_words(keyed, wanted, window), "stretch-words")
    every = kinds.where("n > 1").select("anchor", "digest", F.expr("shiftleft(1L, int(one.windows)) - 1").alias("mask"))
    marked = (every.union(_marked(texts.where("not crowded"), window, shard_words))
              .union(_marked_by_count(texts.where("crowded"))))
    marks = found.join(stored(marked, "marks"), ["anchor", "digest"]).groupBy("row_a", "row_b").agg(
        F.collect_set(F.struct("start", "mask")).alias("marks"))
    return _without_marked(keyed.join(marks, ["row_a", "row_b"], "left").select("doc_id", "text", "marks"), window)
