"""Incident marts: grid cells per incident, long counts per cell set, month and
type, a wide table with one count column per type, and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placemart.functions.casts import month_start, safe_ratio, to_double
from placemart.functions.grid import cell_columns
from placemart.functions.text import strip_spaces
from placemart.operators.aggregates import category_columns, modal, top_k_per_group, wide_counts

CELLS = ["cell_r7", "cell_r8", "cell_r9", "cell_r10"]
CRIME_CELL_COLUMNS = ["crime_id", "month", "year", "crime_type", "force", "lsoa_code", "latitude",
                      "longitude", *CELLS]
LONG_COLUMNS = [*CELLS, "year", "month_date", "crime_type", "crime_count", "force", "lsoa_code"]


def incidents_with_cells(staged: DataFrame) -> DataFrame:
    """Staged incidents with cells from their own coordinates, none dropped."""
    return staged.withColumns(cell_columns("latitude", "longitude")).select(*CRIME_CELL_COLUMNS)


def crime_cells(staged: DataFrame) -> DataFrame:
    """Incidents that received a cell (resolution 9 not null)."""
    return incidents_with_cells(staged).where(F.col("cell_r9").isNotNull())


def crime_mart_long(cells: DataFrame) -> DataFrame:
    """Count per cell set, year, month and type with the modal force and small area."""
    return (cells.withColumnRenamed("month", "month_date")
            .groupBy(*CELLS, "year", "month_date", "crime_type")
            .agg(F.count(F.lit(1)).alias("crime_count"),
                 modal("force").alias("force"),
                 modal("lsoa_code").alias("lsoa_code"))
            .select(*LONG_COLUMNS))


def partial_counts(cells: DataFrame) -> DataFrame:
    """Counts of a part of the incidents, from which ``merged_counts`` makes the long mart."""
    return (cells.withColumnRenamed("month", "month_date")
            .groupBy(*LONG_COLUMNS[:7], "force", "lsoa_code").agg(F.count(F.lit(1)).alias("n")))


def merged_counts(parts: DataFrame) -> DataFrame:
    """The long mart from the ``partial_counts`` of all its parts, each row moved once."""
    keys = LONG_COLUMNS[:7]

    def most_frequent(col: str) -> Column:
        return F.min(F.when(F.col(col).isNotNull(), F.struct((-F.col(f"_{col}")).alias("less"), col)))[col].alias(col)

    totals = {f"_{c}": F.sum("n").over(Window.partitionBy(*keys, c)) for c in ("force", "lsoa_code")}
    return (parts.repartition(*keys).withColumns(totals).groupBy(*keys)
            .agg(F.sum("n").alias("crime_count"), most_frequent("force"), most_frequent("lsoa_code"))
            .select(*LONG_COLUMNS))


def crime_type_columns(cells: DataFrame) -> DataFrame:
    """Sorted distinct incident types with the safe column name each gets."""
    spark = cells.sparkSession
    rows = category_columns(cells, "crime_type")
    return spark.createDataFrame(rows, "ordinal int, crime_type string, column_name string")


def crime_mart_wide(cells: DataFrame) -> DataFrame:
    """Counts per cell set and month, one column per incident type plus a total."""
    categories = category_columns(cells, "crime_type")
    keys = [*CELLS, "year", "month_date"]
    wide = wide_counts(cells.withColumnRenamed("month", "month_date"), keys, "crime_type", categories,
                       total="total_crimes")
    return wide.select(*keys, "total_crimes", *[name for _, _, name in categories])


def crime_summary(long: DataFrame) -> DataFrame:
    return long.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("crime_count").cast("bigint").alias("total_crimes"),
        F.min("month_date").alias("min_month"),
        F.max("month_date").alias("max_month"),
        *[F.countDistinct(c).alias(f"distinct_r{c[6:]}") for c in CELLS],
        F.countDistinct("crime_type").alias("distinct_types"),
    )


def crime_distinct_cells_approx(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cells per resolution and year."""
    return (cells.groupBy("year")
            .agg(*[F.approx_count_distinct(c, rsd).alias(f"approx_r{c[6:]}") for c in CELLS]))


def crime_hotspot_cells(long: DataFrame, k: int = 10) -> DataFrame:
    """The k resolution-8 cells with most incidents per year, ties by cell id."""
    totals = long.groupBy("year", "cell_r8").agg(F.sum("crime_count").cast("bigint").alias("total"))
    ranked = top_k_per_group(totals, ["year"], [F.col("total").desc(), F.col("cell_r8").asc()], k)
    return ranked.select("year", F.col("rank").cast("int"), "cell_r8", "total")


def crime_type_shares(staged: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent types with their share of all staged incidents (percent, 1 digit).

    The grouped table has one row per incident type, so the global rank and
    total run over a short list.
    """
    counts = staged.groupBy("crime_type").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    with_total = counts.withColumn("_total", F.sum("n").over(everything))
    ranked = top_k_per_group(with_total, [], [F.col("n").desc(), F.col("crime_type").asc_nulls_last()], k)
    return ranked.select(F.col("rank").cast("int"), "crime_type", "n",
                         F.round(F.lit(100.0) * F.col("n") / F.col("_total"), 1).alias("pct"))


def crime_by_force_year(raw: DataFrame) -> DataFrame:
    """Counts per force, year and type over all raw reports, located or not."""
    located = to_double("longitude").isNotNull() & to_double("latitude").isNotNull()
    return (raw.select(F.col("reported_by").alias("force"),
                       F.year(month_start("month")).alias("year"),
                       strip_spaces("crime_type").alias("crime_type"),
                       located.alias("_located"))
            .groupBy("force", "year", "crime_type")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("_located").alias("n_located")))


def crime_by_small_area_month(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("lsoa_code", "month")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.countDistinct("crime_type").alias("n_types"),
                 F.count_if(F.col("crime_id").isNull()).alias("n_without_id")))


def delivery_coverage(staged: DataFrame) -> DataFrame:
    """Date range, missing months and cell coverage per force, and for all of them (force null)."""
    monthly = incidents_with_cells(staged).groupBy("force", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count("cell_r7").alias("cells"))
    first, last = F.min("month"), F.max("month")
    span = (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first) + 1
    n, cells = F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("cells"), F.lit(0))
    columns = [n.alias("n_incidents"), cells.alias("n_with_cell"), safe_ratio(F.lit(100.0) * cells, n).alias("pct_with_cell"),
               first.alias("first_month"), last.alias("last_month"),
               (span - F.countDistinct("month")).alias("n_missing_months")]
    total = monthly.groupBy().agg(*columns).withColumn("force", F.lit(None).cast("string"))
    return monthly.groupBy("force").agg(*columns).unionByName(total)
