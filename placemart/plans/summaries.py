"""Stored monthly summaries that answer medians and overlaps for any span without the rows behind them.

A summary holds a sketch: a small sample-like structure of fixed size that can
be merged with others.  A year's figures come from twelve sketches instead of a
year of rows, and a new month adds its own without touching older ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placemart.functions.casts import safe_ratio
from placemart.sources.sinks import write_mart

#: Area type to the column of located sales that holds its code.
AREAS = {"msoa": "msoa21", "lad": "ladcd", "rgn": "rgn"}
#: Size of a price sketch: medians are off by less than 0.5 % of the rows.  Up to about this many prices it is exact.
PRICE_SKETCH = 800
#: Size of a place sketch, as a power of two: numbers of places are off by about 1 %, and exact up to 16,000.
PLACE_SKETCH = 14


def store_price_summaries(sales: DataFrame, folder: str) -> None:
    """Summarise the prices of located sales per area and month below ``folder``.

    Months that ``sales`` holds replace those stored; all others keep their
    files.  A sale without an area code counts in the other areas alone."""
    areas = F.array(*[F.struct(F.lit(kind).alias("area_type"), F.col(c).alias("area_code")) for kind, c in AREAS.items()],
                    F.struct(F.lit("all").alias("area_type"), F.lit("all").alias("area_code")))
    rows = sales.select(F.trunc("transfer_date", "month").alias("month"), F.col("price").cast("long").alias("price"), F.inline(areas))
    summaries = rows.where(F.col("area_code").isNotNull()).groupBy("month", "area_type", "area_code").agg(
        F.count(F.lit(1)).alias("n_sales"), F.kll_sketch_agg_bigint("price", PRICE_SKETCH).alias("prices"))
    write_mart(summaries, folder, "month", ["area_type", "area_code"], replace="partitions")


def _median(sketch: Column) -> Column:
    return F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint(sketch, PRICE_SKETCH), F.lit(0.5)).cast("double")


def price_medians(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> DataFrame:
    """Number of sales and approximate median price of each area over the months from ``first`` to ``last``."""
    rows = spark.read.parquet(folder).where(F.col("month").between(F.lit(first), F.lit(last)))  # reads these months' folders only
    return rows.groupBy("area_type", "area_code").agg(F.sum("n_sales").alias("n_sales"), _median(F.col("prices")).alias("approx_median_price"))


def rolling_medians(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """The same for every span of ``months`` months that ends between the first and the last month stored.

    One row per area and span with at least one sale; ``span_end`` is the first day of the span's last month."""
    rows = spark.read.parquet(folder)
    last = rows.agg(F.max("month").alias("last"))
    ends = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month"))).alias("span_end")
    spans = rows.select("area_type", "area_code", "n_sales", "prices", ends).join(last, F.col("span_end") <= F.col("last"))
    return spans.groupBy("area_type", "area_code", "span_end").agg(
        F.sum("n_sales").alias("n_sales"), _median(F.col("prices")).alias("approx_median_price"))


def store_place_summaries(incidents: DataFrame, folder: str) -> None:
    """Summarise which places (cells of resolution 9) each incident type struck, per month.

    Months that ``incidents`` holds replace those stored; all others keep their files."""
    rows = incidents.where(F.col("month").isNotNull() & F.col("crime_type").isNotNull() & F.col("cell_r9").isNotNull())
    summaries = rows.groupBy("month", "crime_type").agg(F.theta_sketch_agg("cell_r9", PLACE_SKETCH).alias("places"))
    write_mart(summaries, folder, "month", ["crime_type"], replace="partitions")


def place_overlap(summaries: DataFrame, span: Column) -> DataFrame:
    """How many places each two incident types struck alone, both and together, per value of ``span``.

    ``span`` groups the column ``month``, such as ``F.year("month")``.  One row
    per pair of types that both occur, the smaller name first.  Incident types
    are a short list, so their pairs are few."""
    merged = summaries.groupBy(span.alias("span"), "crime_type").agg(F.theta_union_agg("places", PLACE_SKETCH).alias("places"))
    a = merged.toDF("span", "type_a", "sketch_a")
    b = merged.toDF("span_b", "type_b", "sketch_b")
    pairs = a.join(b, (F.col("span") == F.col("span_b")) & (F.col("type_a") < F.col("type_b")))
    size = lambda sketch: F.round(F.theta_sketch_estimate(sketch)).cast("long")
    both, either = F.theta_intersection("sketch_a", "sketch_b"), F.theta_union("sketch_a", "sketch_b", PLACE_SKETCH)
    counted = pairs.select("span", "type_a", "type_b", size("sketch_a").alias("places_a"), size("sketch_b").alias("places_b"),
                           size(both).alias("places_both"), size(either).alias("places_either"))
    return counted.withColumn("share_both", safe_ratio(F.col("places_both"), F.col("places_either")))
