"""Approximate nearest neighbours by multiprobe p-stable hashing with exact reranking.

A table hashes a vector to the grid cell of a few random projections.  A query
visits its own cell and then the neighbouring cells in the order of how likely
they hold a near vector, judged by the distance to their borders.  How many
cells it visits is fitted on a bounded sample, so that the wanted share of true
neighbours is found; every vector is indexed.  Queries whose cells hold too
few vectors, such as far-off ones, are compared with all vectors instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placemart.llm.storage import stored


#: A vector's neighbouring cells differ from its own in at most so many hashes, those nearest to a boundary.
MOVING = 8


@dataclass(frozen=True)
class HashTables:
    """Projections (tables, dimension, hashes), shifts, cell width, and cells visited per table."""

    projections: np.ndarray
    shifts: np.ndarray
    width: float
    probes: int

    @property
    def steps(self) -> np.ndarray:
        return np.array(list(product((0, -1, 1), repeat=min(MOVING, self.shifts.shape[1]))))

    def places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return vectors @ self.projections[table] / self.width + self.shifts[table]

    def visits(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The cells (rows, cells, hashes) around each vector, the most promising first."""
        place = self.places(vectors, table)
        cell = np.floor(place)
        inside, steps = place - cell, self.steps
        moving = np.argsort(np.minimum(inside, 1 - inside), axis=1, kind="stable")[:, :steps.shape[1]]
        inside = np.take_along_axis(inside, moving, axis=1)
        cost = np.where(steps == 0, 0, np.where(steps < 0, inside[:, None], 1 - inside[:, None]) ** 2).sum(axis=2)
        order = np.argsort(cost, axis=1, kind="stable")[:, :self.probes]
        visited = np.repeat(cell[:, None].astype(np.int64), order.shape[1], axis=1)
        moving = np.broadcast_to(moving[:, None], steps[order].shape)
        np.put_along_axis(visited, moving, np.take_along_axis(visited, moving, axis=2) + steps[order], axis=2)
        return visited


def cell_ids(cells: np.ndarray) -> np.ndarray:
    """One number per cell."""
    ids = np.zeros(cells.shape[:-1], np.int64)
    for j in range(cells.shape[-1]):
        ids = ids * 1_000_003 + cells[..., j]
    return ids


def nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact search in memory: query row, vector row and distance of each query's k nearest others."""
    rough = (vectors ** 2).sum(axis=1) - 2 * queries @ vectors.T + (queries ** 2).sum(axis=1)[:, None]
    rough[query_ids[:, None] == ids] = np.inf
    limit = np.partition(rough, min(k, rough.shape[1]) - 1, axis=1)[:, min(k, rough.shape[1]) - 1]
    slack = 1e-9 * (1 + np.abs(queries).max(initial=0) + np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1]
    q, v = np.nonzero((rough <= limit[:, None] + slack) & np.isfinite(rough))
    exact = np.sqrt(((queries[q] - vectors[v]) ** 2).sum(axis=1))
    order = np.lexsort((ids[v], exact, q))
    q, v, exact = q[order], v[order], exact[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], v[rank < k], exact[rank < k]


def fit_tables(sample: np.ndarray, rows: int, k: int, recall: float, tables: int = 3, cell_rows: int = 1000,
               seed: int = 7) -> HashTables:
    """Tables for ``rows`` vectors, probed just enough to find ``recall`` of the sample's true neighbours.

    Neighbours in the sample are farther than those among all vectors, so the
    share found later is higher rather than lower."""
    random = np.random.default_rng(seed)
    hashes = max(2, ceil(log(max(rows, 1) / cell_rows + 1, 3)))
    cells = 3 ** min(MOVING, hashes)  # that a vector may visit
    spread = float(np.sqrt(((sample - sample.mean(axis=0)) ** 2).sum(axis=1).mean())) if len(sample) else 1.0
    found = HashTables(random.normal(size=(tables, sample.shape[1], hashes)), random.uniform(size=(tables, hashes)),
                       1.5 * (spread or 1.0), cells)
    queries = np.arange(min(len(sample), 200))
    if len(sample) < 2:
        return found
    q, v, _ = nearest(sample, np.arange(len(sample)), sample[queries], queries, k)
    first = np.full(len(q), cells)  # the visit that finds each true neighbour
    for table in range(tables):
        visited = cell_ids(found.visits(sample[queries], table))
        own = cell_ids(np.floor(found.places(sample, table)).astype(np.int64))
        hit = visited[q] == own[v][:, None]
        first = np.minimum(first, np.where(hit.any(axis=1), hit.argmax(axis=1), cells))
    probes = int(np.quantile(first, recall, method="higher")) + 1
    return HashTables(found.projections, found.shifts, found.width, min(probes, cells))


def usable(vector: Column) -> Column:
    """Not null or empty, all components finite, at least one not zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97,
                       sample_rows: int = 4000, chunk_rows: int = 20_000, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k nearest other vectors found for each query row: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``vectors``.  Scores are Euclidean distances
    in double precision; ties go to the smaller id.  Vectors that are null,
    zero, or hold null or non-finite components take no part, nor do rows with
    a null id or a length other than the sample's most common one.  Of many
    equal vectors only the k + 1 smallest ids are searched, which are all that
    can appear in a result.  At most ``sample_rows`` vectors fit the tables.
    A query gets fewer than k rows only if there are fewer other vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), is_query.alias("is_query"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    count = rows.count()
    sample = [r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(sample_rows).collect()]
    lengths = [len(v) for v in sample]
    size = max(set(lengths), key=lambda n: (lengths.count(n), n), default=1)
    tables = fit_tables(np.array([v for v in sample if len(v) == size]).reshape(-1, size), count, k, recall)
    rows = rows.where(F.size("vector") == size)

    def place(probe: bool):
        def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = _rows(batch.column("vector"))
                for table in range(len(tables.shifts)):
                    ids = cell_ids(tables.visits(matrix, table) if probe
                                   else np.floor(tables.places(matrix, table)).astype(np.int64)[:, None])
                    row = pa.array(np.repeat(np.arange(len(ids)), ids.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(ids.size, table)), pa.array(ids.reshape(-1)), batch.column("vec_id").take(row),
                         batch.column("vector").take(row)], names=["table", "cell", "vec_id", "vector"])
        return cells

    schema = "table long, cell long, vec_id long, vector array<double>"
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    index = distinct.select("vec_id", "vector").mapInArrow(place(False), schema)
    probes = rows.where("is_query").select("vec_id", "vector").mapInArrow(place(True), schema)
    # A crowded cell is dealt into chunks; its visitors go to each of them.
    crowd = index.groupBy("table", "cell").agg(F.ceil(F.count(F.lit(1)) / chunk_rows).alias("chunks"))
    index = index.join(crowd, ["table", "cell"]).withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks"))
    probes = probes.join(crowd, ["table", "cell"]).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))

    def search(cell: pa.Table, visitors: pa.Table) -> pa.Table:
        if not cell.num_rows or not visitors.num_rows:
            return pa.table({n: pa.array([], t) for n, t in (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))})
        ids, queries = cell.column("vec_id").to_numpy(), visitors.column("vec_id").to_numpy()
        matrix, wanted, parts = _rows(cell.column("vector")), _rows(visitors.column("vector")), []
        for at in range(0, len(queries), 256):
            q, v, score = nearest(matrix, ids, wanted[at:at + 256], queries[at:at + 256], k)
            parts.append((queries[at:at + 256][q], ids[v], score))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts)))))

    def searched(index: DataFrame, probes: DataFrame, *keys: str) -> DataFrame:
        """The k best vectors of each query among those that share its keys in any row."""
        found = index.select(*keys, "vec_id", "vector").groupBy(*keys).cogroup(
            probes.select(*keys, "vec_id", "vector").groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

    found = stored(searched(index, probes, "table", "cell", "chunk"), "neighbours")
    full = found.where(F.col("rank") == min(k, count - 1)).select("query_id")
    short = stored(rows.where("is_query").join(full, F.col("vec_id") == F.col("query_id"), "left_anti").select("vec_id", "vector"), "short")
    # Every block of vectors meets every block of short queries in a task of its own.
    chunks, blocks = ceil(count / chunk_rows), ceil(short.count() / chunk_rows)
    if not blocks:
        return found
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    exact = searched(distinct.withColumn("chunk", dealt(chunks)).withColumn("block", every(blocks)),
                     short.withColumn("block", dealt(blocks)).withColumn("chunk", every(chunks)), "chunk", "block")
    return found.join(full, "query_id", "left_semi").select(found.columns).union(exact)
