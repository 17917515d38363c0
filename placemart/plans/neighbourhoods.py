"""Sales, energy efficiency, incidents and incomes of middle-layer areas, year by year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemart.functions.casts import safe_ratio
from placemart.plans.price_income import MIN_INCOME, MIN_PRICE


def area_incidents(staged: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Incidents per middle-layer area and year; a small area in several belongs to the smallest code.

    Incidents are counted per small area first, so only counts are joined.
    """
    small = staged.groupBy(F.col("lsoa_code").alias("lsoa21"), "year").agg(F.count(F.lit(1)).alias("n"))
    areas = postcodes.groupBy("lsoa21").agg(F.min("msoa21").alias("msoa21"))
    return small.join(areas, "lsoa21").groupBy("msoa21", "year").agg(F.sum("n").alias("n_incidents"))


def neighbourhood_profile(mart: DataFrame, crime: DataFrame, postcodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """One row per area and year known to any of the three sources.

    A year with incidents anywhere has 0 in areas without one; a year that the
    incident data do not cover has null.
    """
    sold = (mart.where(F.col("price") > MIN_PRICE).groupBy("msoa21", F.col("transfer_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("_sold"), F.percentile("price", 0.5).alias("median_price"),
                 F.avg("current_energy_efficiency").alias("mean_efficiency")))
    earned = incomes.where(F.col("net_income_median") > MIN_INCOME).select(
        F.col("msoa_code").alias("msoa21"), F.col("financial_year").alias("year"), "net_income_median", "is_interpolated")
    covered = crime.select("year").distinct().withColumn("_covered", F.lit(True))
    joined = (sold.join(area_incidents(crime, postcodes), ["msoa21", "year"], "full").join(earned, ["msoa21", "year"], "full")
              .where(F.col("msoa21").isNotNull() & F.col("year").isNotNull()).join(covered, "year", "left"))
    return joined.select(
        "msoa21", "year", F.coalesce("_sold", F.lit(0)).cast("long").alias("n_sales"), "median_price", "mean_efficiency",
        F.coalesce("n_incidents", F.when(F.col("_covered"), F.lit(0))).cast("long").alias("n_incidents"), "net_income_median",
        "is_interpolated", safe_ratio(F.col("median_price"), F.col("net_income_median")).alias("price_to_income"))
