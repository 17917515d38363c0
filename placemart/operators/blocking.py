"""Blocked pairing of two tables that stays balanced when one block is huge.

Pairing rows that share a block key (for example a postcode) is an equi-join,
and a plain join sends a whole block to one task.  When one block holds a large
share of the rows (a big block of flats), that task would score most of the
pairs alone.  Here each block with more than ``chunk_rows`` rows on a side is
cut into a grid of chunks: a left row goes to chunk ``hash(id) mod gl`` and is
copied to every right chunk, a right row likewise.  Every (left, right) pair of
the block still meets exactly once, but in one of ``gl x gr`` tasks of at most
about ``chunk_rows`` squared pairs.  Small blocks keep a 1 x 1 grid and are not
copied.  Only blocks present on both sides produce pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 2048


def block_grid(left: DataFrame, right: DataFrame, block: str, chunk_rows: int) -> DataFrame:
    """Chunk counts per block that needs splitting (one row per such block).

    Its size is bounded by (left rows + right rows) / chunk_rows; the counts are
    partial aggregates, so computing them is skew-safe.
    """
    nl = left.groupBy(block).agg(F.count(F.lit(1)).alias("_nl"))
    nr = right.groupBy(block).agg(F.count(F.lit(1)).alias("_nr"))
    return (nl.join(nr, block)
            .where((F.col("_nl") > chunk_rows) | (F.col("_nr") > chunk_rows))
            .select(block,
                    F.ceil(F.col("_nl") / chunk_rows).cast("int").alias("_gl"),
                    F.ceil(F.col("_nr") / chunk_rows).cast("int").alias("_gr")))


def grid_from_sizes(sizes: DataFrame, block: str, chunk_rows: int) -> DataFrame:
    """Chunk counts from given row counts per block (columns ``block``, ``_nl``, ``_nr``).

    The counts may be upper bounds, for example rows per block in a raw table
    that the paired tables are derived from by filtering and de-duplication:
    a larger grid replicates a little more but pairs every row exactly once.
    """
    return (sizes.where((F.col("_nl") > chunk_rows) | (F.col("_nr") > chunk_rows))
            .select(block,
                    F.ceil(F.col("_nl") / chunk_rows).cast("int").alias("_gl"),
                    F.ceil(F.col("_nr") / chunk_rows).cast("int").alias("_gr")))


def blocked_pairs(
    left: DataFrame,
    right: DataFrame,
    block: str,
    left_id: str,
    right_id: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    partitions: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """All (left, right) row pairs with equal, non-null ``block``.

    ``left`` and ``right`` must not share column names other than ``block``.
    ``left_id`` / ``right_id`` spread rows over chunks; they need not be unique.
    ``sizes`` (block, _nl, _nr) gives upper bounds of the rows per block when
    they are cheaper to get than counting ``left`` and ``right``, which would
    compute both inputs one more time.
    """
    spark = left.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    left = left.where(F.col(block).isNotNull())
    right = right.where(F.col(block).isNotNull())
    if sizes is None:
        grid = block_grid(left, right, block, chunk_rows)
    else:
        grid = grid_from_sizes(sizes, block, chunk_rows)
    # The grid is small; adaptive execution broadcasts it once its measured
    # size is below the broadcast threshold and splits skewed partitions otherwise.
    lg = left.join(grid, block, "left").fillna({"_gl": 1, "_gr": 1})
    rg = right.join(grid, block, "left").fillna({"_gl": 1, "_gr": 1})
    lg = (lg.withColumn("_li", F.pmod(F.xxhash64(F.col(left_id)), F.col("_gl")).cast("int"))
            .withColumn("_rj", F.explode(F.sequence(F.lit(0), F.col("_gr") - 1))))
    rg = (rg.withColumn("_rj", F.pmod(F.xxhash64(F.col(right_id)), F.col("_gr")).cast("int"))
            .withColumn("_li", F.explode(F.sequence(F.lit(0), F.col("_gl") - 1))))
    keys = [block, "_li", "_rj"]
    # A fixed partition count keeps chunk pairs on separate tasks: pair work,
    # not input bytes, is the cost here, so partitions must not be coalesced.
    lg = lg.drop("_gl", "_gr").repartition(n, *keys)
    rg = rg.drop("_gl", "_gr").repartition(n, *keys)
    return lg.join(rg, keys).drop("_li", "_rj")
