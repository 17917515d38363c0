"""Cells whose surroundings hold more incidents than chance explains (Getis-Ord Gi*)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemart.functions.grid import cell_window

#: Standard score from which on a cell counts as a hotspot: 5 % of cells exceed it on either side by chance.
SIGNIFICANT = 1.96


def hotspot_significance(long: DataFrame, cell: str = "cell_r8") -> DataFrame:
    """One row per year and cell of any year, with its score against all cells of that year.

    Each count is handed to the six adjacent cells, so neighbours are found by
    grouping, and cells without incidents enter through their own empty row.
    """
    counts = long.where(F.col("year").isNotNull()).groupBy("year", cell).agg(F.sum("crime_count").alias("n"))
    cells = counts.select(cell).distinct()
    near = F.explode(cell_window(cell)).alias("near")
    weights = (cells.select(near).groupBy("near").agg(F.count(F.lit(1)).alias("w"))
               .join(cells.withColumnRenamed(cell, "near"), "near").withColumnRenamed("near", cell))
    years = [r[0] for r in counts.select("year").distinct().collect()]  # at most one per calendar year
    empty = weights.select(F.explode(F.lit(years).cast("array<int>")).alias("year"), cell, "w",
                           F.lit(0).alias("own"), F.lit(0).alias("around"))
    handed = counts.select("year", cell, "n", near).select(
        "year", F.col("near").alias(cell), F.lit(None).cast("long").alias("w"),
        F.when(F.col("near") == F.col(cell), F.col("n")).alias("own"), F.col("n").alias("around"))
    table = (empty.union(handed).groupBy("year", cell)
             .agg(F.max("w").alias("w"), F.sum("own").alias("n_incidents"), F.sum("around").alias("n_around"))
             .where(F.col("w").isNotNull()))
    spread = table.groupBy("year").agg(F.count(F.lit(1)).alias("cells"), F.avg("n_incidents").alias("mean"),
                                       F.stddev_pop("n_incidents").alias("deviation"))
    size, w = F.col("cells"), F.col("w")
    divisor = F.col("deviation") * F.sqrt((size * w - w * w) / F.nullif(size - 1, F.lit(0)))
    score = F.round((F.col("n_around") - w * F.col("mean")) / F.nullif(divisor, F.lit(0.0)), 6)
    return table.join(spread, "year").select(
        "year", cell, "n_incidents", "n_around", score.alias("z_score"),
        F.coalesce(score >= SIGNIFICANT, F.lit(False)).alias("is_hotspot"))
