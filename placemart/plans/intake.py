"""How many delivered rows each source keeps and loses during staging, and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placemart.functions.casts import to_double
from placemart.plans import crime, income, staging


def _outcomes(source: str, rows: DataFrame, outcome: Column) -> DataFrame:
    return rows.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(source).alias("source"), "outcome", "n")


def _first_of_each(source: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows kept, one per key, and those superseded by them."""
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    counts = sizes.agg(F.count(F.lit(1)).alias("kept"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    return counts.select(F.lit(source).alias("source"), F.inline(F.array(
        F.struct(F.lit("kept").alias("outcome"), F.col("kept").alias("n")),
        F.struct(F.lit("superseded").alias("outcome"), (F.col("rows") - F.col("kept")).alias("n")))))


def intake_losses(sales: DataFrame, certs: DataFrame, postcodes: DataFrame, incidents: DataFrame, survey: DataFrame,
                  area_lookup: DataFrame) -> DataFrame:
    """One row per source and outcome that occurs, from the raw tables: source, outcome, n and share of the source's rows.

    A row has the first outcome that applies; "kept" counts the staged rows."""
    no_postcode = F.coalesce(F.col("postcode") == "", F.lit(True))
    typed = staging.all_certificates(certs).select("postcode", "addr_key")
    latitude = to_double("lat")
    cells = crime.incidents_with_cells(staging.typed_crime(incidents))
    records = income.remap_codes(income.survey_records(survey), area_lookup)
    parts = [
        _outcomes("sales", sales, F.when(~F.col("sale_category").eqNullSafe("A"), "other_category")
                  .when(F.coalesce(F.col("record_status") == "D", F.lit(True)), "deleted").otherwise("kept")),
        _outcomes("certificates", typed.where(no_postcode), F.lit("no_postcode")),
        _first_of_each("certificates", typed.where(~no_postcode), ["postcode", "addr_key"]),
        _outcomes("postcodes", postcodes, F.when(F.coalesce(latitude != 0, F.lit(False)), "kept").otherwise("no_latitude")),
        _outcomes("incidents", cells, F.when(~staging.located(), "no_coordinates").when(F.col("cell_r9").isNull(), "no_cell")
                  .otherwise("kept")),
        _first_of_each("incomes", records, ["msoa_code", "financial_year"]),
    ]
    found = reduce(DataFrame.union, parts).where("n > 0")
    return found.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("source")))
