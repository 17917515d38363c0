"""Hard negatives of labelled vectors, found by vertical scans over the vectors' dimensions.

A block of vectors is held as columns, one for each dimension.  For an anchor
they are read in the order of its largest components, a few at a time.  What
the unread ones can still add, at least and at most, bounds every score; rows
that can no longer enter a wanted window of scores, or its first places, leave
the scan.  Scores are inner products of whole numbers, so they are exact.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placemart.llm.storage import stored

#: (lowest score, highest score); None for no limit.
ScoreWindow = tuple[int | None, int | None]


def vertical_scan(columns: np.ndarray, least: np.ndarray, most: np.ndarray, rows: np.ndarray, anchor: np.ndarray,
                  windows: list[ScoreWindow], k: int, step: int = 8) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and scores that may be among the ``k`` best of each window, and all that are.

    ``rows`` are the candidates' places in ``columns``; ``least`` and ``most``
    are the extreme values of each column."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * least, anchor * most])[:, order]
    added = np.append(0, np.cumsum(ends.min(axis=0))), np.append(0, np.cumsum(ends.max(axis=0)))
    scores = np.zeros(len(rows), columns.dtype)
    for at in range(0, len(order), step):
        read = order[at:at + step]
        part = columns[read] if len(rows) == columns.shape[1] else columns[read[:, None], rows]
        scores = scores + anchor[read] @ part
        done = min(at + step, len(order))
        low, high = (scores + (a[-1] - a[done]) for a in added)
        alive = np.zeros(len(rows), bool)
        for lowest, highest in windows:
            inside = np.ones(len(rows), bool) if highest is None else high <= highest
            sure = low[inside] if lowest is None else low[inside & (low >= lowest)]
            fits = np.ones(len(rows), bool) if highest is None else low <= highest
            if lowest is not None:
                fits &= high >= lowest
            if len(sure) > k:  # k rows are certain to reach this score
                fits &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
            alive |= fits
        rows, scores = rows[alive], scores[alive]
    return [(rows[fits], scores[fits]) for fits in (
        np.array((scores >= (-np.inf if low is None else low)) & (scores <= (np.inf if high is None else high)), bool)
        for low, high in windows)]


def _whole_numbers(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    """floor(scale * x) of each row's components."""
    flat = pa.concat_arrays(column.chunks).flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * flat).reshape(len(column), -1)


def _exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices themselves while doubles hold every product sum exactly, else as Python's whole numbers."""
    if max(np.abs(m).max(initial=0) ** 2 * m.shape[1] for m in matrices) < 2.0 ** 52:
        return list(matrices)
    return [np.array([int(x) for x in m.ravel()], object).reshape(m.shape) for m in matrices]


def _best(rows: DataFrame, requests: DataFrame, keys: list[str], k: int, same_label: bool, scale: float) -> DataFrame:
    """The ``k`` best rows for each window of each request, of those that share its keys in any row.

    ``requests`` has anchor_id, anchor_label, anchor, low and high (arrays, one entry a window)."""

    def scan(block: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 4]
        if block.num_rows and wanted.num_rows:
            ids, labels = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
            matrix, anchors = _exact(_whole_numbers(block.column("vector"), scale), _whole_numbers(wanted.column("anchor"), scale))
            columns = np.ascontiguousarray(matrix.T)
            least, most = columns.min(axis=1), columns.max(axis=1)
            requests = zip(anchors, *(wanted.column(c).to_pylist() for c in ("anchor_id", "anchor_label", "low", "high")))
            for anchor, anchor_id, label, low, high in requests:
                rows = np.flatnonzero(((labels == label) == same_label) & (ids != anchor_id))
                for nth, (at, scores) in enumerate(vertical_scan(columns, least, most, rows, anchor, list(zip(low, high)), k)):
                    scores = scores.astype(np.int64)
                    first = np.lexsort((ids[at], -scores))[:k]
                    found.append((np.full(len(first), anchor_id), np.full(len(first), nth), ids[at][first], scores[first]))
        return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    found = rows.groupBy(*keys).cogroup(requests.groupBy(*keys)).applyInArrow(
        scan, "anchor_id long, window long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: float = 256.0, chunk_rows: int = 10_000,
                   anchor_rows: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as its positives do.

    An anchor's positives are the ``positives`` best other rows of its label.
    For each, the best ``negatives`` rows of other labels are returned whose
    score lies between ``least_percent`` and ``most_percent`` of the
    positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.  A score is the inner product with the
    anchor of components rounded down to multiples of 1 / ``scale``, in those
    units, and must fit 64 bits; ties go to the smaller id.  ``is_anchor`` is a condition on
    ``vectors``.

    Rows with a null id or label, or a vector that is null, empty, or holds a
    null or non-finite component, take no part.  Of rows that repeat an id one
    counts, the smallest by label and vector.  Vectors must have one length;
    others fail the job.  An empty table gives no rows.  Anchors and rows meet
    in blocks of bounded size, so neither a label nor an anchor that holds many
    rows ends up in one task.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    one = F.min(F.struct("label", "vector", "is_anchor")).alias("one")
    rows = stored(rows.groupBy("vec_id").agg(one).select("vec_id", "one.*"), "vectors")
    anchors = rows.where("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"))
    count = rows.count()
    blocks = F.lit(max(1, ceil(anchors.count() / anchor_rows)))

    def dealt(key: str, parts: Column) -> Column:
        return F.pmod(F.xxhash64(key), parts)

    def each(parts: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))

    # Positives: an anchor meets only the chunks of its own label.
    chunks = rows.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / chunk_rows).alias("chunks"))
    no_limit = F.array(F.lit(None).cast("long"))
    near = _best(
        rows.join(chunks, "label").select("label", "vec_id", "vector", F.col("label").alias("of"),
                                          dealt("vec_id", F.col("chunks")).alias("chunk"), each(blocks).alias("block")),
        anchors.join(chunks, F.col("anchor_label") == F.col("label")).drop("label").select(
            "*", F.col("anchor_label").alias("of"), dealt("anchor_id", blocks).alias("block"),
            each(F.col("chunks")).alias("chunk"), no_limit.alias("low"), no_limit.alias("high")),
        ["of", "chunk", "block"], positives, True, scale)
    near = stored(near.select("anchor_id", F.col("place").alias("nth"), F.col("vec_id").alias("positive_id"),
                              F.col("score").alias("positive_score")), "positives")
    # Negatives: one window of scores for each positive; below a negative score there is none.
    low = F.expr(f"({least_percent} * cast(positive_score as decimal(20, 0)) + 99) div 100")
    high = F.expr(f"{most_percent} * cast(positive_score as decimal(20, 0)) div 100")
    window = F.array_sort(F.collect_list(F.struct("nth", low.alias("low"), high.alias("high"))))
    wanted = near.where("positive_score >= 0").groupBy("anchor_id").agg(window.alias("windows")).select(
        "anchor_id", F.col("windows.low").alias("low"), F.col("windows.high").alias("high"))
    parts = F.lit(max(1, ceil(count / chunk_rows)))
    far = _best(
        rows.select("label", "vec_id", "vector", dealt("vec_id", parts).alias("chunk"), each(blocks).alias("block")),
        anchors.join(wanted, "anchor_id").select("*", dealt("anchor_id", blocks).alias("block"), each(parts).alias("chunk")),
        ["chunk", "block"], negatives, False, scale)
    # Positive scores fall with their place, so the windows of an anchor are numbered as its positives are.
    return far.withColumn("nth", F.col("window") + 1).join(near, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
