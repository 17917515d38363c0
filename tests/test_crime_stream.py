"""The incident mart from arriving files."""

import os

from pyspark.sql import functions as F

from placemart.plans import crime, staging
from placemart.sources.tables import REQUIRED_COLUMNS
from placemart.streaming import incremental
from tests.compare import canon_rows


def test_batches_add_up_without_kept_state(spark, tmp_path):
    """Made-up incidents of few places, months and forces, some without a force or small area."""
    n = F.col("id")
    values = {"crime_id": n.cast("string"), "month": F.format_string("2024-%02d", n % 3 + 1), "crime_type": F.lit("Arson"),
              "reported_by": F.when(n % 5 > 0, F.format_string("Force %d", n % 7 % 3)), "latitude": F.lit("51.5"),
              "longitude": F.format_string("-0.%d", n % 2 + 1), "lsoa_code": F.when(n % 4 > 0, F.format_string("E%d", n % 11 % 4))}
    raw = spark.range(400).select(*[values.get(c, F.lit("x")).alias(c) for c in REQUIRED_COLUMNS["crime_reports"]])
    landing, mart, checkpoint = (str(tmp_path / name) for name in ("landing", "mart", "checkpoint"))
    for part in (raw.where("crime_id < 150"), raw.where("crime_id >= 150")):
        part.repartition(2).write.mode("append").parquet(landing)
        incremental.crime_long_stream(spark, landing, raw.schema, mart, checkpoint).awaitTermination()
    assert not os.path.exists(f"{checkpoint}/state")
    expected = crime.crime_mart_long(crime.crime_cells(staging.stage_crime(raw)))
    got = incremental.read_crime_long(spark, mart)
    assert got.columns == expected.columns
    assert canon_rows(got.collect()) == canon_rows(expected.collect())
