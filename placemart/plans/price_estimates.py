"""Sale prices estimated by a model that is learned from earlier years."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placemart.plans.price_income import MIN_PRICE
from placemart.session import materialise

#: Attributes with a limited number of values; middle-layer areas, some 7,000, are the most.
CATEGORIES = ["property_type", "old_new", "duration", "rgn", "ladcd", "msoa21", "current_energy_rating", "built_form"]


def _with_attributes(sales: DataFrame) -> DataFrame:
    """Attributes that are never null: a missing value is a category, a missing floor area one of its own."""
    area = F.when(F.col("total_floor_area") > 0, F.log(F.col("total_floor_area").cast("double")))
    return sales.withColumns({f"_{c}": F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("(none)")) for c in CATEGORIES} | {
        "_year": F.col("transfer_year").cast("double"), "_area": F.coalesce(area, F.lit(0.0)),
        "_no_area": area.isNull().cast("double")})


def learn(past: DataFrame, ridge: float = 0.003) -> PipelineModel:
    """A linear model of log prices, from transaction-mart rows before the time of those to be estimated.

    Effects multiply prices, and the year's goes on after the last year
    learned from.  ``ridge`` pulls the effects of rarely seen values to none.
    The model can be saved with ``write()`` and read with ``PipelineModel.load``.
    """
    rows = past.where(F.col("price") > MIN_PRICE).select("transfer_year", "total_floor_area", *CATEGORIES, F.log("price").alias("log_price"))
    number = StringIndexer(inputCols=[f"_{c}" for c in CATEGORIES], outputCols=[f"{c}_number" for c in CATEGORIES], handleInvalid="keep")
    flags = OneHotEncoder(inputCols=number.getOutputCols(), outputCols=[f"{c}_flags" for c in CATEGORIES], handleInvalid="keep")
    joined = VectorAssembler(inputCols=["_year", "_area", "_no_area", *flags.getOutputCols()], outputCol="attributes")
    line = LinearRegression(featuresCol="attributes", labelCol="log_price", regParam=ridge, solver="l-bfgs", maxIter=60)
    return Pipeline(stages=[number, flags, joined, line]).fit(materialise(_with_attributes(rows)))


def estimate(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """``sales`` with ``estimated_price``: positive, never null, and independent of their own prices."""
    return model.transform(_with_attributes(sales)).withColumn("estimated_price", F.exp("prediction")).select(
        *sales.columns, "estimated_price")


def _error(estimated: Column) -> Column:
    return F.percentile(F.abs(F.log(estimated / F.col("price"))), 0.5)


def median_errors(estimated: DataFrame, last_year: DataFrame) -> DataFrame:
    """One row: median error of the estimates, and of guessing the region's median price of ``last_year``.

    An error is the absolute logarithm of estimated over real price."""
    prices = last_year.where(F.col("price") > MIN_PRICE)
    by_region = prices.groupBy(F.coalesce("rgn", F.lit("")).alias("_rgn")).agg(F.percentile("price", 0.5).alias("_guess"))
    overall = prices.agg(F.percentile("price", 0.5)).first()[0]
    rows = estimated.withColumn("_rgn", F.coalesce("rgn", F.lit(""))).join(by_region, "_rgn", "left")
    guess = F.coalesce(F.col("_guess"), F.lit(overall).cast("double"))
    return rows.agg(_error(F.col("estimated_price")).alias("model"), _error(guess).alias("plain_guess"))
