"""A quality classifier: regularised quadratic discriminant over statistics of whole texts.

Spark sums the first and second moments of every labelled row, so the fit uses
all labels and the driver sees a few hundred numbers.  Each class gets a
Gaussian whose covariance is shrunk towards a diagonal; the inverse Cholesky
factors are kept, and a document's score is the difference of the two log
densities, brought to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placemart.llm.shingles import word_hashes
from placemart.llm.text_arrays import slices, utf8_view

STATISTICS = ("words", "word_bytes", "capitals", "exclamations", "symbols", "bars", "digits", "stops", "lines",
              "repeats", "distinct")
_KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "exclamations": b"!", "symbols": b"#$%&*@\\^_`~<>{}[]+=",
          "bars": b"|", "digits": b"0123456789", "stops": b".,;:?", "lines": b"\n"}
_KIND = np.zeros(256, np.uint8)  # the kind of each byte, counted from 1
for _i, _bytes in enumerate(_KINDS.values(), 1):
    _KIND[list(_bytes)] = _i


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null and empty texts give those of no words."""
    data, bounds = utf8_view(texts)
    words, ends = word_hashes(texts)

    count = np.diff(ends)
    n = np.maximum(count, 1)
    row = np.repeat(np.arange(len(count)), count)
    bits = np.uint64(len(count).bit_length())
    ordered = np.sort((row.astype(np.uint64) << (np.uint64(64) - bits)) | (words >> bits))
    distinct = ordered[np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]] >> (np.uint64(64) - bits)
    again = row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])]
    kind = _KIND[data]
    at = np.flatnonzero(kind)
    of_row = np.searchsorted(bounds, at, side="right") - 1
    kinds = np.bincount(of_row * 8 + kind[at], minlength=8 * len(count)).reshape(-1, 8)
    shares = {name: kinds[:, i] / n for i, name in enumerate(_KINDS, 1)}
    shares["word_bytes"] = np.diff(bounds) / n
    shares["repeats"] = np.bincount(again, minlength=len(count)) / n
    # The offset keeps a single odd character in a long text from standing out.
    columns = {name: np.log(share + 0.05) for name, share in shares.items()}
    columns["words"] = np.log1p(count)
    columns["distinct"] = np.log1p(np.bincount(distinct.astype(np.int64), minlength=len(count))) / np.log1p(n)
    return np.stack([columns[name] for name in STATISTICS], axis=1)


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``stats``, the statistics of the whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                stats = statistics(part.column("text"))
                ends = np.arange(0, stats.size + 1, stats.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, stats.reshape(-1))], names=["doc_id", "stats"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(measure, "doc_id long, stats array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Per class (0 and 1): mean and inverse Cholesky factor; ``bias`` joins priors and determinants."""

    means: np.ndarray
    whiteners: np.ndarray
    bias: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        far = [(((stats - m) @ w.T) ** 2).sum(axis=1) for m, w in zip(self.means, self.whiteners)]
        return 1 / (1 + np.exp(-np.clip(self.bias + (far[0] - far[1]) / 2, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = 0.3) -> QualityModel:
    """Fit on all rows of ``labelled``: columns ``stats`` and ``label`` (0 or 1; others are ignored).

    ``shrinkage`` is the weight of the variances that both classes share in a
    class's covariance; it grows as a class has fewer rows, which tell less of
    its shape.  Without rows of one class every score is the smoothed share of
    label 1 (0.5 without labels)."""
    p = len(STATISTICS)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    x = [F.col("stats")[i] for i in range(p)]
    sums = labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in x]).alias("first"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("second")).collect()  # at most two rows
    found = {r["label"]: r for r in sums}
    n = [found[k]["n"] if k in found else 0 for k in (0, 1)]
    prior = np.log((n[1] + 1) / (n[0] + 1))
    if not min(n):
        return QualityModel(np.zeros((2, p)), np.zeros((2, p, p)), float(prior))
    means, spreads = [], []
    for k in (0, 1):
        mean = np.array(found[k]["first"]) / n[k]
        second = np.zeros((p, p))
        for (i, j), value in zip(pairs, found[k]["second"]):
            second[i, j] = second[j, i] = value / n[k]
        means.append(mean)
        spreads.append(second - np.outer(mean, mean))
    pooled = (n[0] * np.diag(spreads[0]) + n[1] * np.diag(spreads[1])) / sum(n) + 1e-3
    weights = [max(shrinkage, p / (p + rows)) for rows in n]
    factors = [np.linalg.cholesky((1 - w) * s + w * np.diag(pooled)) for w, s in zip(weights, spreads)]
    volume = [np.log(np.diag(f)).sum() for f in factors]
    return QualityModel(np.array(means), np.array([np.linalg.inv(f) for f in factors]),
                        float(prior + volume[0] - volume[1]))


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score for each row of ``with_statistics``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(values))],
                                             names=["doc_id", "score"])

    return stats.mapInArrow(apply, "doc_id long, score double")


def drop_poor(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``."""

    @F.arrow_udf("double")
    def score_text(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], names=["text"])
        scores = [model.score(statistics(part.column("text"))) for part in slices(rows, "text")]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return docs.where(score_text(F.coalesce(text_col, F.lit(""))) >= least)


def labelled_statistics(stats: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Statistics of the labelled documents; labels without a document are left out."""
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).alias("label"))
    return stats.join(labels, "doc_id").select("stats", "label")


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that is kept from training."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
