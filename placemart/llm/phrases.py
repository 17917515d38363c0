"""Word pairs and triples that belong together, found by best-first growth with bounds.

A phrase scores high when its parts seldom occur apart.  Counts grow one word at
a time: all words, then pairs of frequent words, then triples - but only those
triples that can matter.  A triple holds both its pairs, so its score is at most
the share of its first word's occurrences that the first pair follows, a bound
known from the pairs' counts.  The best-scoring pairs give each language a
threshold; triples are counted where a pair's bound reaches it.  Once enough
phrases at or above the threshold survive, no unexpanded one can enter the
result; else the threshold falls and the frontier grows.

Tasks learn which pairs are frequent and which lie on the frontier from two bit
maps of fixed size.  Two phrases that share a bit only cause a needless count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placemart.llm.shingles import mixed, word_hashes
from placemart.llm.storage import stored
from placemart.llm.text_arrays import slices, utf8_view

#: Bits of the maps sent to the tasks, as a power of two: 8 MB each, whatever the corpus.
MAP_BITS = 26

_LETTER, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _SPACE
_KIND[[*b".,;:!?", 10, 11, 12, 13]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts, lower-cased, each one's row, and a number that changes where phrases end."""
    data, bounds = utf8_view(texts)
    kind = _KIND[data]
    inside = kind == _LETTER
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    place = np.flatnonzero(starts)
    row = np.searchsorted(bounds, place, side="right") - 1
    visible = _LOWER[data[inside]]
    offsets = np.append(np.flatnonzero(starts[inside]), len(visible))
    words = pa.LargeStringArray.from_buffers(len(place), pa.py_buffer(offsets), pa.py_buffer(visible))
    return words, row, np.cumsum(kind == _BREAK)[place] + row


def _slots(langs: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """The bit that stands for each phrase of a language, from the hashes of its words."""
    total = langs.astype(np.uint64)
    for word in words:
        total = mixed(total + word)
    return (total >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(lang.encode()) for lang in langs.to_pylist()], np.uint64)


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """One bit for each phrase; at most 2 ** (MAP_BITS - 6) numbers reach the driver."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column("phrase"), fold=False)
            langs = batch.column("lang").dictionary_encode()
            size = int(np.diff(bounds).max(initial=1))  # all phrases of a map have as many words
            slots = _slots(_lang_hashes(langs.dictionary)[langs.indices.to_numpy()], [words[j::size] for j in range(size)])
            yield pa.RecordBatch.from_arrays([pa.array(slots >> 6), pa.array(np.int64(1) << (slots & 63))], names=["block", "bits"])

    blocks = (phrases.select("lang", "phrase").mapInArrow(place, "block long, bits long")
              .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    found = np.zeros(1 << (MAP_BITS - 6), np.int64)
    found[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy()
    return found


def _counts(docs: DataFrame, size: int, frequent: np.ndarray | None = None, frontier: np.ndarray | None = None) -> DataFrame:
    """lang, phrase and count of phrases of ``size`` words, both of whose shorter parts are
    ``frequent`` and one of them on the ``frontier``."""
    maps = None if frequent is None else docs.sparkSession.sparkContext.broadcast((frequent, frontier))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words, row, piece = split_words(part.column("text"))
                coded, langs = words.dictionary_encode(), part.column("lang").dictionary_encode()
                codes = coded.indices.to_numpy().astype(np.int64)
                lang = langs.indices.to_numpy().astype(np.int64)[row]
                at = np.flatnonzero(piece[:len(piece) - size + 1] == piece[size - 1:]) if len(piece) >= size else np.empty(0, np.int64)
                if maps is not None and len(at):
                    hashed = word_hashes(coded.dictionary, fold=False)[0][codes]
                    lang_hash = _lang_hashes(langs.dictionary)[lang]
                    slot = _slots(lang_hash[:len(codes) - size + 2], [hashed[j:len(codes) - size + 2 + j] for j in range(size - 1)])
                    often, wanted = ((m[slot >> 6] >> (slot & 63) & 1).astype(bool) for m in maps.value)
                    at = at[often[at] & often[at + 1] & (wanted[at] | wanted[at + 1])]
                key, kinds = lang[at], len(langs.dictionary)
                for j in range(size):
                    if kinds * len(coded.dictionary) >= 2**62:
                        known, key = np.unique(key, return_inverse=True)
                        kinds = len(known)
                    key, kinds = key * len(coded.dictionary) + codes[at + j], kinds * len(coded.dictionary)
                order = np.argsort(key)
                first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)[:len(order)])
                where = at[order[first]]
                phrase = pc.binary_join_element_wise(*[words.take(pa.array(where + j)) for j in range(size)], pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").take(pa.array(row[where])), phrase.cast(pa.string()),
                     pa.array(np.diff(np.append(first, len(order))))], names=["lang", "phrase", "n"])

    rows = docs.mapInArrow(count, "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("a"))


def _scored(phrases: DataFrame, parts: DataFrame, size: int) -> DataFrame:
    """``phrases`` with the counts l and r of their weakest cut and its score."""
    words, known = F.split("phrase", " "), parts.select("lang", "phrase", "a")
    cuts = [F.struct(F.lit(k).alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("first"),
                     F.array_join(F.slice(words, k + 1, size), " ").alias("rest")) for k in range(1, size)]
    rows = phrases.select("lang", "phrase", "a", F.inline(F.array(*cuts)))
    for part, name in (("first", "l"), ("rest", "r")):
        rows = rows.join(known.toDF("lang", part, name), ["lang", part])
    wide = "cast(a as decimal(15, 0))"
    score = F.expr(f"1000000 * {wide} * {wide} div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return rows.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _ranked(rows: DataFrame, *order: Column | str) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), *order)))


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, within_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two or three words by how much their parts belong together.

    Columns: lang, rank (from 1), phrase, a (its occurrences), l and r (those
    of the parts of its weakest cut), n (all words of the language) and score,
    floor(1,000,000 * a * a / (l * r)), the least over all cuts, the first of
    equal ones.  Ties go to the larger a, then the smaller phrase by bytes.

    Phrases do not cross line breaks or any of ``. , ; : ! ?``; A-Z count as
    a-z.  Phrases with fewer than ``least`` occurrences take no part, nor do
    pairs of which ``within_percent`` or more lie inside one triple.  Null
    texts are empty, a null language is "und", repeated rows count as often as
    they occur, and a language with fewer phrases gives all it has.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = stored(_counts(docs, 1), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    often = words.where(F.col("a") >= least)
    frequent = _bit_map(often)
    pairs = stored(_scored(_counts(docs, 2, frequent, frequent).where(F.col("a") >= least), often, 2), "pairs")
    frequent = _bit_map(pairs)
    depth = 2 * top
    while True:
        # The score that the ``depth``-th pair of a language reaches; 0 where there are fewer.
        # One row for each language with at least ``depth`` pairs, small enough to meet the pairs where they are.
        least_score = _ranked(pairs).where(F.col("rank") == depth).select("lang", F.col("score").alias("threshold"))
        least_score = F.broadcast(stored(least_score, "thresholds"))
        open_pairs = pairs.join(least_score, "lang", "left").fillna(0, ["threshold"])
        bound = F.expr("1000000 * cast(a as decimal(15, 0)) div cast(l as decimal(19, 0))")
        frontier = _bit_map(open_pairs.where(bound >= F.col("threshold")))
        triples = stored(_counts(docs, 3, frequent, frontier).where(F.col("a") >= least), "triples")
        part = [F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)]
        inside = triples.select("lang", F.explode(F.array(*part)).alias("phrase"), F.col("a").alias("longer"))
        inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        alone = pairs.join(inside, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < within_percent * F.col("a"))).drop("longer")
        scored = alone.unionByName(_scored(triples, often.unionByName(pairs.select("lang", "phrase", "a")), 3))
        settled = scored.join(least_score, "lang", "left").where(F.col("score") >= F.coalesce("threshold", F.lit(0)))
        best = _ranked(settled, F.desc("a"), "phrase").where(F.col("rank") <= top)
        best = stored(best, "phrases")
        found = best.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        if least_score.join(found, "lang", "left").where(F.coalesce("found", F.lit(0)) < top).isEmpty():
            return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        depth *= 4
