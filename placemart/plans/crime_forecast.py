"""Incidents expected per small area and month, learned from the area's past."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = 12
PAST = ["last_year", "two_years_before", "long_ago"]


def _number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def monthly_counts(staged: DataFrame) -> DataFrame:
    """Incidents per small area and month, months numbered throughout."""
    return (staged.where(F.col("lsoa_code").isNotNull() & F.col("month").isNotNull())
            .groupBy("lsoa_code", _number(F.col("month")).alias("m")).agg(F.count(F.lit(1)).alias("n")))


def past_rates(counts: DataFrame, start: int) -> DataFrame:
    """Mean monthly incidents of each area in three spans before month ``start``; areas without a past are left out."""
    age = F.lit(start) - F.col("m")
    first = counts.agg(F.min("m")).first()[0] or start
    spans = [(1, 12), (13, 36), (37, max(start - first, 37))]
    return counts.where(F.col("m") < start).groupBy("lsoa_code").agg(*[
        (F.coalesce(F.sum(F.when(age.between(a, b), F.col("n"))), F.lit(0)) / F.lit(float(min(b, max(start - first, a)) - a + 1))).alias(name)
        for name, (a, b) in zip(PAST, spans)])


def learn(counts: DataFrame, first_month: dt.date, years: int = 3) -> PipelineModel:
    """A linear model of an area's monthly incidents in the year after a date, from what came before it.

    It learns from the last ``years`` full years before ``first_month``.
    """
    start = first_month.year * 12 + first_month.month
    rows = []
    for origin in range(start - MONTHS, start - MONTHS * (years + 1), -MONTHS):
        after = (counts.where(F.col("m").between(origin, origin + MONTHS - 1)).groupBy("lsoa_code")
                 .agg((F.sum("n") / F.lit(float(MONTHS))).alias("rate")))
        rows.append(past_rates(counts, origin).join(after, "lsoa_code", "left").select(*PAST, F.coalesce("rate", F.lit(0.0)).alias("rate")))
    # An area without incidents expects none; with this row the model can be learned from the first delivery on.
    rows.append(counts.sparkSession.createDataFrame([(0.0,) * 4], ", ".join(f"{c} double" for c in [*PAST, "rate"])))
    joined = VectorAssembler(inputCols=PAST, outputCol="past")
    line = LinearRegression(featuresCol="past", labelCol="rate", solver="normal", regParam=1e-6)
    return Pipeline(stages=[joined, line]).fit(reduce(DataFrame.union, rows))


def forecast(model: PipelineModel, counts: DataFrame, first_month: dt.date) -> DataFrame:
    """Expected incidents, never negative, of each area in the twelve months from ``first_month`` on."""
    start = first_month.year * 12 + first_month.month
    months = F.explode(F.sequence(F.lit(first_month), F.add_months(F.lit(first_month), MONTHS - 1), F.expr("interval 1 month")))
    return model.transform(past_rates(counts, start)).select(
        "lsoa_code", months.alias("month"), F.greatest("prediction", F.lit(0.0)).alias("expected_incidents"))


def squared_errors(expected: DataFrame, counts: DataFrame, first_month: dt.date) -> DataFrame:
    """One row: mean squared error of the forecast, and of expecting last year's mean again."""
    start = first_month.year * 12 + first_month.month
    rows = (expected.withColumn("m", _number(F.col("month"))).join(counts, ["lsoa_code", "m"], "left")
            .join(past_rates(counts, start).select("lsoa_code", "last_year"), "lsoa_code"))
    real = F.coalesce("n", F.lit(0))
    return rows.agg(F.avg(F.pow(F.col("expected_incidents") - real, 2)).alias("model"),
                    F.avg(F.pow(F.col("last_year") - real, 2)).alias("plain_guess"))
