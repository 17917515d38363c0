"""Certificates merged into the buckets of the stored table."""

import pytest
from pyspark.sql import functions as F

from placemart.streaming.incremental import merge_certificates


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_merged_certificates_of_a_bucket_lie_together(spark, fixed_partitions):
    batch = spark.range(3000).select(
        F.concat(F.lit("AB1 "), F.col("id") % 100).alias("postcode"), F.col("id").cast("string").alias("addr_key"),
        F.col("id").cast("string").alias("lmk_key"), F.lit("2020-01-01").cast("date").alias("lodgement_date"),
        F.lit("C").alias("current_energy_rating"), F.lit(50.0).cast("float").alias("total_floor_area"))
    merged = merge_certificates(None, batch)
    placed = merged.select("bucket", F.spark_partition_id().alias("place"))
    places = placed.groupBy("bucket").agg(F.count_distinct("place").alias("n"), F.count(F.lit(1)).alias("rows"))
    assert places.agg(F.max("n"), F.sum("rows")).first()[:] == (1, 3000)
