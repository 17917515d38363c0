"""A stored copy of the transaction mart that answers map windows from few of its files."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placemart.functions.grid import cell_window, curve_position
from placemart.operators.dedup import keep_first
from placemart.session import materialise

ROWS_PER_FILE = 1_000_000
LEAST_FILES = 64


def store_for_map(mart: DataFrame, folder: str, cell: str = "cell_r7", rows_per_file: int = ROWS_PER_FILE,
                  counts: DataFrame | None = None, finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write ``mart`` in the order of a space-filling curve over ``cell``, with an index of its files.

    Rows of one area end up in the same few files.  A cell with very many rows
    is spread over several.  Small marts are cut into ``LEAST_FILES`` files, too,
    so that a window never reads most of them.

    The rows per cell tell each row its file, so the mart is computed and moved
    once.  ``counts`` gives them (``cell``, ``count``) where they are cheaper to
    get than from ``mart``.  ``finish`` adds columns that need not move.
    """
    counts = materialise(mart.groupBy(cell).count() if counts is None else counts)
    total = counts.agg(F.sum("count")).first()[0] or 0
    files = max(LEAST_FILES, -(-total // rows_per_file))
    # One row per cell, not per sale: a country has some ten thousand cells.
    earlier = Window.orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(cell).alias("_cell"), F.col("count").alias("_rows"), curve_position(cell).alias("_place")).select(
        "_cell", "_rows", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    position = F.col("_start") + F.pmod(F.xxhash64("transaction_id"), F.col("_rows"))
    placed = (mart.join(F.broadcast(starts), F.col(cell).eqNullSafe(F.col("_cell")), "left")
              .withColumn("_file", F.coalesce(F.floor(position * files / max(total, 1)).cast("int"), F.lit(0))))
    moved = placed.repartitionById(files, "_file").select(*mart.columns)
    (finish(moved) if finish else moved).withColumn("place", curve_position(cell)).sortWithinPartitions("place").write.parquet(f"{folder}/rows")
    stored = mart.sparkSession.read.parquet(f"{folder}/rows")
    (stored.groupBy(F.col("_metadata.file_name").alias("file"))
     .agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count(F.lit(1)).alias("rows"))
     .write.parquet(f"{folder}/index"))


def busiest_cells(mart: DataFrame, cell: str = "cell_r7") -> DataFrame:
    """The cell with most rows of each region, ties to the smallest id: ``request_rgn`` and ``centre``."""
    counts = mart.where(F.col("rgn").isNotNull() & F.col(cell).isNotNull()).groupBy("rgn", cell).count()
    return keep_first(counts, ["rgn"], [F.col("count").desc(), F.col(cell)]).select(
        F.col("rgn").alias("request_rgn"), F.col(cell).alias("centre"))


def files_of_windows(spark: SparkSession, folder: str, requests: DataFrame) -> list:
    """Per request: its window's cells, the files that can hold them, and the share of all rows in these files."""
    index = spark.read.parquet(f"{folder}/index")
    cells = requests.withColumn("window", cell_window("centre"))
    places = cells.select("*", F.explode("window").alias("near")).withColumn("place", curve_position("near"))
    hits = places.join(index, F.col("place").between(F.col("first"), F.col("last"))).select(
        *requests.columns, "window", "file", "rows").distinct()
    total = index.agg(F.sum("rows")).first()[0]
    return (hits.groupBy(*requests.columns, "window")
            .agg(F.collect_list("file").alias("files"), (F.sum("rows") / F.lit(total)).alias("share")).collect())


def answer_windows(spark: SparkSession, folder: str, found: list, cell: str = "cell_r7") -> DataFrame:
    """All stored rows in each window of ``files_of_windows``, read from its files alone.

    Meant for the few windows that a map shows at a time: every window is a read of its own.
    """
    schema = spark.read.parquet(f"{folder}/rows").schema
    answers = [spark.read.schema(schema).parquet(*[f"{folder}/rows/{f}" for f in r["files"]])
               .where(F.col(cell).isin(r["window"])).withColumn("request_rgn", F.lit(r["request_rgn"])) for r in found]
    none = spark.createDataFrame([], schema).withColumn("request_rgn", F.lit(""))
    return reduce(DataFrame.unionByName, answers, none)
