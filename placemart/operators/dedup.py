"""Keep one row per key by an ordering.

``row_number() = 1`` lets Spark insert a partial ``WindowGroupLimit`` before
the shuffle, so each map task forwards at most one row per key: a key holding
a large share of all rows does not flood a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order`` (which must end in a
    unique tiebreak for a repeatable result)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys, date_col: str, tiebreak: str) -> DataFrame:
    """Row with the latest ``date_col`` per key, null dates last, ties to the smallest ``tiebreak``."""
    return keep_first(df, keys, [F.col(date_col).desc_nulls_last(), F.col(tiebreak).asc_nulls_last()])
