"""SentencePiece encoding and decoding with a byte-pair model, over a relational lattice.

A word starts as single characters.  Of all neighbours that form a piece
together, those whose piece scores highest are merged, the leftmost first,
until none are left.  Spark encodes the most frequent words at once: substrings
are exploded, joined to the piece table and grouped by word, and a higher-order
aggregate merges each word's parts.  These words make up most of every text.
Their number is bounded, so their ids travel with the tasks, which merge the
rare words that are left by the same rule.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placemart.llm.storage import stored
from placemart.llm.text_arrays import slices, utf8_view

SPACE = "▁"  # stands for a space in pieces


@dataclass(frozen=True)
class PieceTable:
    """Pieces with their ids and scores, and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces), default=1)

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(piece, i, score) for piece, (i, score) in self.pieces.items()]
        return spark.createDataFrame(rows, "piece string, id int, score double")

    def fallback(self, text: str) -> list[int]:
        return [self.byte_ids[b] for b in text.encode()]

    def best_path(self, word: str) -> list[int]:
        """Ids of the pieces that are left when no neighbours can be merged."""
        find, size = self.pieces.get, len(word)
        ends, starts = list(range(1, size + 1)), list(range(-1, size))  # of the part that starts or ends at a place
        open_merges = [(-found[1], at, at + 1, at + 2) for at in range(size - 1) if (found := find(word[at:at + 2]))]
        heapify(open_merges)
        while open_merges:
            _, start, middle, end = heappop(open_merges)
            if ends[start] != middle or ends[middle] != end:
                continue  # one of the two has been merged with another part
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (found := find(word[starts[start]:end])):
                heappush(open_merges, (-found[1], starts[start], start, end))
            if end < size and (found := find(word[start:ends[end]])):
                heappush(open_merges, (-found[1], start, end, ends[end]))
        path, start = [], 0
        while start < size:
            part = word[start:ends[start]]
            found = find(part)
            path += [found[0]] if found else self.fallback(part)
            start = ends[start]
        return path


def read_pieces(path: str | None = None) -> PieceTable:
    """The piece table of a SentencePiece model with byte pieces.

    The default is the model in the folder that TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in ids
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    byte_ids = [i for i in ids if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte pieces")
    return PieceTable({p: v for p, v in pieces.items() if SPACE not in p.lstrip(SPACE)}, byte_ids)


def encode_words(words: DataFrame, table: PieceTable) -> DataFrame:
    """``word`` and its piece ``ids`` for each row of ``word``; words must be distinct and not empty."""
    start = F.sequence(F.lit(0), F.length("word") - 1)
    spans = words.select("word", F.explode(start).alias("start")).select(
        "word", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(table.longest), F.length("word") - F.col("start")))).alias("size"))
    spans = spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("size")))
    # The piece table has a fixed number of short rows.
    edges = spans.join(F.broadcast(table.frame(words.sparkSession)), "piece", "left").where("id is not null or size = 1")
    edge = F.struct("score", (-F.col("start")).alias("left"), (F.col("start") + F.col("size")).alias("end"), "id")
    lattice = edges.groupBy("word").agg(F.collect_list(edge).alias("edges"))

    def merge(cuts: Column, _: Column) -> Column:
        """The places between parts after the best merge; the same ones if there is none."""
        neighbours = F.filter("edges", lambda e: F.array_contains(cuts, -e["left"]) & (
            F.array_position(cuts, e["end"]) - F.array_position(cuts, -e["left"]) == 2))
        return F.get(F.transform(F.array(F.array_max(neighbours)), lambda best: F.when(best.isNull(), cuts).otherwise(
            F.filter(cuts, lambda c: (c <= -best["left"]) | (c >= best["end"])))), F.lit(0))

    cuts = F.aggregate(F.sequence(F.lit(1), F.length("word")), F.sequence(F.lit(0), F.length("word")), merge)
    path = F.transform(F.slice("cuts", F.lit(1), F.size("cuts") - 1), lambda start, i: F.struct(start.alias("start"), F.get(F.filter(
        "edges", lambda e: (e["left"] == -start) & (e["end"] == F.get("cuts", i + 1))), F.lit(0))["id"].alias("id")))
    bytes_of = F.array(*map(F.lit, table.byte_ids))
    # The bytes of one character, read from its hexadecimal form.
    raw = lambda s: F.hex(F.encode(F.substring("word", s["start"] + 1, F.lit(1)), "UTF-8"))
    fallback = lambda s: F.transform(F.sequence(F.lit(1), F.length(raw(s)), F.lit(2)), lambda i: F.get(
        bytes_of, F.conv(F.substring(raw(s), i, F.lit(2)), 16, 10).cast("int")))
    ids = F.flatten(F.transform("path", lambda s: F.when(s["id"].isNotNull(), F.array(s["id"])).otherwise(fallback(s))))
    return lattice.withColumn("cuts", cuts).withColumn("path", path).select("word", ids.alias("ids"))


def frequent_words(docs: DataFrame, most: int, longest: int = 40, text_col: str = "text") -> DataFrame:
    """At most ``most`` of the most frequent words of all texts, each with the mark of the space before it.

    All words above one frequency are taken: the lowest power of two that few enough words reach."""
    words = docs.select(F.explode(F.split(text_col, " ")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(words.where((F.length("word") < longest) & ~F.contains("word", F.lit(SPACE))), "words")
    level = F.floor(F.log2("n")).cast("int")
    sizes = {r["level"]: r["words"] for r in  # at most 63 rows
             words.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect()}
    least = next(k for k in range(64) if sum(n for at, n in sizes.items() if at >= k) <= most)
    return words.where(level >= least).select(F.concat(F.lit(SPACE), "word").alias("word"))


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with all spaces before it, and the n + 1 text boundaries among them.

    Every text gets one more space in front; spaces at its end are a word of their own."""
    flat, bounds = utf8_view(pc.binary_join_element_wise("", texts, " "))
    space = flat == ord(" ")
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[bounds[:-1]] = True
    at = np.flatnonzero(opens)
    buffers = [None, pa.py_buffer(np.append(at, len(flat))), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_string(), len(at), buffers), np.searchsorted(at, bounds)


def encode(docs: DataFrame, table: PieceTable, dictionary: int = 100_000, id_col: str = "doc_id",
           text_col: str = "text", check: bool = False) -> DataFrame:
    """doc_id and the piece ids (``pieces``) of each whole text.

    With ``check`` the ids are decoded again, and ``restored`` tells whether that gave the exact text.

    Every text starts as if a space came before it.  Null and empty texts have
    no pieces, and a character that no piece covers becomes its UTF-8 bytes.
    ``dictionary`` bounds the words whose ids are sent to the tasks; it does
    not change the result.
    """
    known = {" " + r["word"][1:]: r["ids"] for r in encode_words(frequent_words(docs, dictionary, text_col=text_col), table).collect()}

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare: dict[str, list[int]] = {}
        speller = Speller(table)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                if len(rare) > 200_000:
                    rare.clear()
                texts = part.column("text").fill_null("")
                words, row_words = spaced_words(texts)
                words = words.dictionary_encode()
                ids = []
                for word in words.dictionary.to_pylist():
                    found = known.get(word) or rare.get(word)
                    if found is None:
                        # The mark itself, in a text, is no space: its bytes keep it apart.
                        bare = word.lstrip(" ")
                        first, *others = bare.split(SPACE)
                        found = table.best_path(SPACE * (len(word) - len(bare)) + first)
                        for rest in others:
                            found = found + table.fallback(SPACE) + table.best_path(rest)
                        rare[word] = found
                    ids.append(found)
                pieces = pa.array(ids, pa.large_list(pa.int32())).take(words.indices)
                bounds = pieces.offsets.to_numpy()[row_words]
                size = np.where(pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), 0, np.diff(bounds))
                keep = np.repeat(size > 0, np.diff(bounds))
                values = pieces.values.to_numpy()[bounds[0]:bounds[-1]][keep]
                encoded = pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), values)
                columns = {"doc_id": part.column("doc_id"), "pieces": encoded}
                if check:
                    columns["restored"] = pc.equal(texts, pa.array(speller.texts(encoded), texts.type))
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(assemble, "doc_id long, pieces array<int>" + ", restored boolean" * check)


class Speller:
    """Turns rows of piece ids back to text."""

    def __init__(self, table: PieceTable):
        unknown = "\ufffd".encode()
        raw = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in table.pieces.items()}
        raw |= {i: bytes([b]) for b, i in enumerate(table.byte_ids)}
        self.size = max(raw) + 1
        self.lookup = pa.array([raw.get(i, unknown) for i in range(self.size)] + [unknown], pa.large_binary())

    def texts(self, pieces: pa.Array) -> list[str]:
        """Unknown ids and broken UTF-8 give U+FFFD; the space before the first word is left out."""
        bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy()))
        ids = pieces.flatten().to_numpy(zero_copy_only=False)
        _, offsets, data = self.lookup.take(pa.array(np.where((ids >= 0) & (ids < self.size), ids, self.size))).buffers()
        ends = np.frombuffer(offsets, np.int64)[bounds].tolist()
        flat = data.to_pybytes() if data else b""
        return [flat[a:b].decode("utf-8", "replace")[1:] for a, b in zip(ends, ends[1:])]


def decode(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """doc_id and text of each row of ``doc_id`` and ``pieces``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(table)
        for batch in batches:
            texts = pa.array(speller.texts(batch.column("pieces")), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], names=["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(join, "doc_id long, text string")
