"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Pieces above one third of the capacity fit at most twice into a sequence, so
they are paired first, the longest with the longest that still fits; shorter
pieces then go, longest first, into the smallest gap that holds them.  Equal
lengths are interchangeable, so the whole plan depends only on how many pieces
have each length: a table of at most ``capacity`` rows, whatever the corpus.
Spark counts the lengths, the plan is made from the counts, and every piece
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placemart.llm.storage import stored
from placemart.llm.text_arrays import slices
from placemart.llm.tokens import read_tokenizer, worker_encoder

#: (length, first rank, end rank, first sequence, pieces per sequence, offset of the first)
Run = tuple[int, int, int, int, int, int]


def sequence_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length.

    Each run puts the pieces of one length with ranks in [first, end) into
    consecutive sequences, so many per sequence, back to back from an offset."""
    left = dict(counts)
    rank = dict.fromkeys(counts, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, sequences)
    plan: list[Run] = []
    opened = 0

    def place(length: int, pieces: int, first: int, each: int, offset: int) -> None:
        plan.append((length, rank[length], rank[length] + pieces, first, each, offset))
        rank[length] += pieces
        left[length] -= pieces

    def free(room: int, first: int, sequences: int) -> None:
        if room and sequences:
            gaps.setdefault(room, []).append((first, sequences))

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((p for p in large if p <= min(length, capacity - length)
                            and left[p] > (p == length)), None)
            if partner is None:
                pairs, room = left[length], capacity - length
            elif partner == length:
                pairs, room = left[length] // 2, capacity - 2 * length
            else:
                pairs, room = min(left[length], left[partner]), capacity - length - partner
            if partner == length:
                place(length, 2 * pairs, opened, 2, 0)
            else:
                place(length, pairs, opened, 1, 0)
                if partner is not None:
                    place(partner, pairs, opened, 1, length)
            free(room, opened, pairs)
            opened += pairs
    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            room = min((r for r in gaps if r >= length), default=None)
            if room is None:
                room, first, sequences = capacity, opened, -(-left[length] // (capacity // length))
                opened += sequences
            else:
                first, sequences = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room]
            each = room // length
            full = min(sequences, left[length] // each)
            if full:
                place(length, full * each, first, each, capacity - room)
                free(room - each * length, first, full)
            rest = min(left[length], each) if full < sequences else 0
            if rest:
                place(length, rest, first + full, rest, capacity - room)
                free(room - rest * length, first + full, 1)
            free(room, first + full + bool(rest), sequences - full - bool(rest))
    return plan


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity`` into pieces.

    The end id closes each document; an empty or null text is that id alone.
    All pieces but the first are full.  ``token_ids`` is filled on request.
    ``block`` (the task) and ``nth`` (the number of earlier pieces of the same
    length in that block) number the pieces of each length without a sort."""
    content = read_tokenizer(tokenizer)
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()), T.StructField("block", T.LongType()),
        T.StructField("nth", T.LongType())] + [T.StructField("token_ids", T.ArrayType(T.LongType()))] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(content)
        block = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                ids, bounds = encoder.encode(part.column("text"), end_id)
                total = np.diff(bounds)
                pieces = -(-total // capacity)
                doc = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (total - (pieces - 1) * capacity)[doc]
                start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
                length = np.where(piece == 0, first, capacity)
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(doc), np.int64)
                nth[order] = np.arange(len(doc)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                at = bounds[doc] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                columns = [part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                           pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                           pa.array(np.full(len(doc), block)), pa.array(nth)]
                if keep_ids:
                    ends = np.append(0, np.cumsum(length)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start (the document's ids before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit numbers),
    sequence_id and offset (its place there; no gaps), and token_ids on request.
    Null and empty texts are packed as the end id alone, repeated rows each get
    their own place, other columns are ignored, and an empty table gives none.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col, keep_ids), "pieces")
    blocks = pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("pieces"))
    counts = blocks.groupBy("length").agg(F.sum("pieces").alias("pieces"))
    plan = sequence_plan({r["length"]: r["pieces"] for r in counts.collect()}, capacity)  # at most capacity rows
    runs = docs.sparkSession.createDataFrame(
        plan, "length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long")
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("length", "block", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "block"]).withColumn("rank", F.col("before") + F.col("nth"))
    # The plan has a few runs for each of at most ``capacity`` lengths.
    placed = ranked.join(F.broadcast(runs), (ranked["length"] == runs["length"])
                         & (ranked["rank"] >= runs["first_rank"]) & (ranked["rank"] < runs["end_rank"])
                         ).drop(runs["length"])
    step = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + step % F.col("each") * F.col("length")).alias("offset"),
        *["token_ids"] * keep_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its token ids in order; needs pieces with ``token_ids``.

    A sequence holds at most its capacity, so no group is large."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["token_ids"]).alias("token_ids"))
