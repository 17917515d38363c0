"""Price-to-income mart: median sale price against median area income per
region and year, a national figure without the capital, and projected years.

Survey years come from the gap-filled income series joined to sales on
(area, year).  Projected years use real sale prices against income taken from
a least-squares line per region, clamped to within 15 % of the last actual
income.  Every part is a grouped aggregate; exact percentiles are computed per
(region, year), a small number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemart.functions.casts import safe_ratio

CAPITAL = "E12000007"
NATIONAL_EXCLUDED = ("E12000007", "S99999999")
NATIONAL_LABEL = "excl_london"
NATIONAL_NAME = "England & Wales excl. London"
SURVEY_YEARS = (2011, 2022)
PROJECT_YEARS = (2023, 2026)
CLAMP_SHARE = 0.15
MIN_PRICE = 10_000
MIN_INCOME = 1_000
STARTER_TYPES = ("F", "T")

MART_COLUMNS = ["year", "rgn", "median_price", "median_income", "price_to_income_ratio",
                "ftb_proxy_price", "ftb_price_to_income", "n_transactions", "is_interpolated",
                "is_projected"]


def _starter_price() -> F.Column:
    """Continuous 25th percentile of prices of flats and terraces (nulls ignored)."""
    return F.percentile(F.when(F.col("property_type").isin(*STARTER_TYPES), F.col("price")), 0.25)


def sales_with_income(mart: DataFrame, filled: DataFrame) -> DataFrame:
    """Sale rows joined to their area's income of the same year, with both floors applied."""
    inc = filled.select(F.col("msoa_code").alias("msoa21"), F.col("financial_year").alias("transfer_year"),
                        "net_income_median", "is_interpolated")
    return (mart.select("msoa21", "transfer_year", "price", "property_type", "rgn")
            .where(F.col("price") > MIN_PRICE)
            .join(inc, ["msoa21", "transfer_year"], "inner")
            .where(F.col("net_income_median") > MIN_INCOME)
            .withColumnRenamed("transfer_year", "year"))


def _finish(df: DataFrame, income_col: str = "median_income") -> DataFrame:
    return (df.withColumn("price_to_income_ratio", safe_ratio(F.col("median_price"), F.col(income_col)))
            .withColumn("ftb_price_to_income", safe_ratio(F.col("ftb_proxy_price"), F.col(income_col)))
            .select(*MART_COLUMNS))


def _survey_aggs():
    return [
        F.percentile("price", 0.5).alias("median_price"),
        F.percentile("net_income_median", 0.5).alias("median_income"),
        _starter_price().alias("ftb_proxy_price"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.bool_and("is_interpolated").alias("is_interpolated"),
    ]


def regional(joined: DataFrame) -> DataFrame:
    lo, hi = SURVEY_YEARS
    rows = joined.where(F.col("rgn").isNotNull() & ~F.col("rgn").startswith("S")
                        & F.col("year").between(lo, hi))
    out = (rows.groupBy("year", "rgn").agg(*_survey_aggs())
           .where(F.col("median_price").isNotNull() & F.col("median_income").isNotNull())
           .withColumn("is_projected", F.lit(False)))
    return _finish(out)


def national(joined: DataFrame) -> DataFrame:
    lo, hi = SURVEY_YEARS
    rows = joined.where(F.col("rgn").isNotNull() & ~F.col("rgn").isin(*NATIONAL_EXCLUDED)
                        & F.col("year").between(lo, hi))
    out = (rows.groupBy("year").agg(*_survey_aggs())
           .where(F.col("median_price").isNotNull())
           .withColumn("rgn", F.lit(NATIONAL_LABEL))
           .withColumn("is_projected", F.lit(False)))
    return _finish(out)


def line_fit(survey_rows: DataFrame) -> DataFrame:
    """Least-squares line of median income on year per region over actual rows,
    with the latest actual year and its income as the anchor; regions with
    fewer than two points give no row."""
    fit = survey_rows.where(~F.col("is_interpolated") & F.col("median_income").isNotNull())
    x = F.col("year").cast("double")
    return (fit.groupBy("rgn")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.regr_slope(F.col("median_income"), x).alias("slope"),
                 F.regr_intercept(F.col("median_income"), x).alias("intercept"),
                 F.max("year").alias("anchor_year"),
                 F.max_by("median_income", "year").alias("anchor_income"))
            .where(F.col("n_points") >= 2)
            .select("rgn", "n_points", "slope", "intercept", F.col("anchor_year").cast("int"), "anchor_income"))


def projected_price_stats(mart: DataFrame) -> DataFrame:
    """Price statistics per (year, region) and per year for the national group,
    over projection years, from sales alone."""
    lo, hi = PROJECT_YEARS
    sales = (mart.select(F.col("transfer_year").alias("year"), "rgn", "price", "property_type")
             .where(F.col("year").between(lo, hi) & (F.col("price") > MIN_PRICE) & F.col("rgn").isNotNull()))
    aggs = [F.percentile("price", 0.5).alias("median_price"), _starter_price().alias("ftb_proxy_price"),
            F.count(F.lit(1)).alias("n_transactions")]
    by_region = sales.where(~F.col("rgn").startswith("S")).groupBy("year", "rgn").agg(*aggs)
    by_nation = (sales.where(~F.col("rgn").isin(*NATIONAL_EXCLUDED)).groupBy("year").agg(*aggs)
                 .withColumn("rgn", F.lit(NATIONAL_LABEL)))
    return by_region.unionByName(by_nation)


def projected(fit: DataFrame, prices: DataFrame) -> DataFrame:
    lo, hi = PROJECT_YEARS
    years = fit.withColumn("year", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    raw = F.col("intercept") + F.col("slope") * F.col("year")
    clamped = F.least(F.greatest(raw, F.lit(1 - CLAMP_SHARE) * F.col("anchor_income")),
                      F.lit(1 + CLAMP_SHARE) * F.col("anchor_income"))
    out = (years.withColumn("median_income", clamped)
           .join(prices, ["year", "rgn"], "inner")
           .withColumn("is_interpolated", F.lit(False))
           .withColumn("is_projected", F.lit(True)))
    return _finish(out)


def price_income_mart(regional_rows: DataFrame, national_rows: DataFrame, projected_rows: DataFrame) -> DataFrame:
    return regional_rows.unionByName(national_rows).unionByName(projected_rows)


def flag_counts(mart: DataFrame) -> DataFrame:
    label = (F.when(F.col("is_projected"), "projected").when(F.col("is_interpolated"), "interpolated")
             .otherwise("actual"))
    return (mart.groupBy("is_interpolated", "is_projected").agg(F.count(F.lit(1)).alias("n"))
            .select("is_interpolated", "is_projected", label.alias("label"), "n"))


def with_region_names(mart: DataFrame, regions: DataFrame) -> DataFrame:
    names = regions.select("rgn", F.col("rgn_name").alias("_name"))
    return (mart.join(names, "rgn", "left")
            .withColumn("region_name",
                        F.when(F.col("rgn") == NATIONAL_LABEL, F.lit(NATIONAL_NAME)).otherwise(F.col("_name")))
            .select(*MART_COLUMNS, "region_name"))


def area_price_income(joined: DataFrame) -> DataFrame:
    """Median price, income and ratio per middle-layer area and year."""
    rows = joined.where(F.col("rgn").isNotNull() & ~F.col("rgn").startswith("S"))
    out = (rows.groupBy("msoa21", "year")
           .agg(F.count(F.lit(1)).alias("n_transactions"),
                F.percentile("price", 0.5).alias("median_price"),
                F.min("net_income_median").alias("net_income_median"),
                F.bool_and("is_interpolated").alias("is_interpolated")))
    return out.select("msoa21", "year", "n_transactions", "median_price", "net_income_median",
                      safe_ratio(F.col("median_price"), F.col("net_income_median")).alias("ratio"),
                      "is_interpolated")
