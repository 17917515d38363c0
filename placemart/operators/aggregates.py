"""Grouped aggregates used by the marts: modal values, wide category counts,
top-k with shares, and exact or approximate medians."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placemart.functions.text import safe_column_name


def modal(col: str) -> Column:
    """Most frequent non-null value of the group, ties to the smallest value.

    ``mode`` keeps a value -> count map per group and merges partial maps, so
    a hot group is pre-aggregated on the map side.
    """
    return F.mode(F.col(col), deterministic=True)


def category_columns(df: DataFrame, col: str) -> list[tuple[int, str, str]]:
    """Sorted distinct non-null values of ``col`` with their safe column names.

    Fails when two values give the same column name.  The list becomes column
    names of a table, so the driver holds it in any case.
    """
    values = [r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()]
    names: dict[str, str] = {}
    out = []
    for i, v in enumerate(values, start=1):
        name = safe_column_name(v)
        if name in names:
            raise ValueError(f"values {names[name]!r} and {v!r} both give column name {name!r}")
        names[name] = v
        out.append((i, v, name))
    return out


def wide_counts(df: DataFrame, keys: list[str], col: str, categories: list[tuple[int, str, str]],
                total: str = "total_rows") -> DataFrame:
    """One row per key group: the total and one zero-filled count per category.

    Conditional counts in a single hash aggregate instead of a pivot: no second
    pass for the value list and 0 rather than null for empty cells.
    """
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.count_if(F.col(col) == F.lit(value)).alias(name) for _, value, name in categories]
    return df.groupBy(*keys).agg(*aggs)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows of each group under ``order`` with a 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def median(col: str | Column) -> Column:
    """Exact median, interpolating between the two middle values."""
    return F.percentile(col, 0.5)


def spread_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group, with the group's size ``n``, without gathering a group.

    For values that are nearly all different.  They are counted by their whole
    part first; only those that share it with the middle ones are ranked.
    """
    whole = F.floor(value).alias("_whole")
    sizes = rows.where(F.col(value).isNotNull()).groupBy(*keys, whole).agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_rows").over(group.orderBy("_whole"))
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)  # ranks from 0
    middle = (sizes.withColumns({"n": F.sum("_rows").over(group), "_before": upto - F.col("_rows")})
              .where((F.col("_before") + F.col("_rows") > low) & (F.col("_before") <= high))
              .select(*[F.col(k).alias(f"_{k}") for k in keys], "_whole", "n", "_before"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    near = rows.join(middle, reduce(Column.__and__, same, F.floor(value) == F.col("_whole")))
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*keys, "_whole").orderBy(value)) - 1
    return (near.withColumn("_place", place).where(F.col("_place").between(low, high))
            .groupBy(*keys).agg(F.max("n").alias("n"), F.avg(value).alias("median")))
