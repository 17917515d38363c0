"""Writers for staged tables, partitioned marts and one-row reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_GROUP_ROWS = 500_000
MAX_RECORDS_PER_FILE = 2_000_000


def write_stage(df: DataFrame, path: str) -> None:
    """Single staged table as ZSTD Parquet, replacing any earlier run."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def gather(df: DataFrame, partition_by: str, partitions: int | None = None) -> DataFrame:
    """``df`` with the rows of one partition key together, as a mart's files need them.

    Adaptive execution splits a large year over several tasks and puts small
    ones together, by measured size; ``partitions`` fixes the number of tasks instead.
    """
    return df.repartition(partitions, partition_by) if partitions else df.hint("rebalance", F.col(partition_by))


def write_mart(df: DataFrame, path: str, partition_by: str, sort_by=(), partitions: int | None = None,
               replace: str = "mart", gathered: bool = False, finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Partitioned Parquet mart, one folder per value of ``partition_by``.

    Rows are gathered by partition key, unless ``gathered`` says that ``df``
    holds them so.  ``finish`` then adds columns that need not move with the
    rows.  Each file is sorted.  A rerun replaces the whole mart, or with
    ``replace="partitions"`` only the folders that ``df`` has rows for.
    """
    keys = [partition_by, *sort_by]
    rows = df if gathered else gather(df, partition_by, partitions)
    rows = finish(rows) if finish else rows
    (rows.sortWithinPartitions(*keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if replace == "partitions" else "static")
     .option("compression", "zstd")
     .option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(partition_by)
     .parquet(path))


def read_mart(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a partitioned mart back; the partition column comes from the folder
    names and is returned in the given column order."""
    return spark.read.parquet(path).select(*columns)


def write_report(df: DataFrame, path: str) -> None:
    """One-row report as a single JSON object, null fields kept."""
    (df.coalesce(1).write.mode("overwrite")
     .option("ignoreNullFields", "false").json(path))
