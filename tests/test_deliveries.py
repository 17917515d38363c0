"""Raw deliveries, strict and tolerant values, reports and mart files, on rows made up here."""

import json
import logging
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from placemart.functions.casts import money, strict, to_double, to_whole
from placemart.operators.aggregates import category_columns, wide_counts
from placemart.plans import income, jobs, price_income, price_index, reports
from placemart.sources.sinks import write_mart, write_report
from placemart.sources.tables import SourceTables
from tests.conftest import data_dir


def test_only_decimal_numbers_read_as_numbers(spark):
    texts = ["12F", "51.5d", "0x1p3", "NaN", "Infinity", "-inf", "1.2.3", "", " 7.5 ", "-.5", "+3", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in df.select(to_double("v")).collect()] == [None] * 8 + [7.5, -0.5, 3.0, None]
    assert [r[0] for r in df.select(to_whole("v")).collect()][:3] == [None] * 3
    assert [r[0] for r in df.select(money("v")).collect()] == [None] * 8 + [7.5, None, 3.0, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_bad_price_fails_in_any_session(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        good = spark.createDataFrame([("12",), (None,)], "price string")
        assert [r[0] for r in good.select(strict("price", "int")).collect()] == [12, None]
        with pytest.raises(Exception, match="price is no int: 12k"):
            spark.createDataFrame([("12k",)], "price string").select(strict("price", "int")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_any_number_of_types_but_no_shared_column_name(spark):
    types = spark.range(1001).select(F.format_string("type %04d", "id").alias("t"), F.lit(1).alias("k"))
    columns = category_columns(types, "t")
    assert len(columns) == 1001 and columns[-1] == (1001, "type 1000", "type_1000")
    few = types.where("t < 'type 0003'")
    assert wide_counts(few, ["k"], "t", category_columns(few, "t")).first()[1:] == (3, 1, 1, 1)
    with pytest.raises(ValueError, match="both give column name"):
        category_columns(spark.createDataFrame([("a-b",), ("a b",)], "t string"), "t")


def test_years_without_a_link_to_the_first_keep_their_pairs():
    stats = pd.DataFrame({"rgn": "R", "year_from": [2010, 2015], "year_to": [2011, 2016], "n": [4, 3], "sum_change": [0.4, 0.9]})
    found = price_index.solve_index(stats)
    assert found["year"].tolist() == [2010, 2011, 2015, 2016] and found["n_pairs"].tolist() == [4, 4, 3, 3]
    assert found["log_index"].isna().tolist() == [False, False, True, True]
    assert abs(found["log_index"][1] - 0.1) < 1e-12


def test_incident_jobs_report_their_rows(spark, tmp_path, caplog):
    columns = SourceTables(spark, data_dir("sf0.001")).crime_reports.columns
    row = dict.fromkeys(columns) | {"month": "2024-01", "crime_type": "Theft"}
    places = [("-1.5", "52.1"), ("n/a", "52.1"), (None, None), ("0.1", "51.2"), ("500", "95")]
    rows = [tuple((row | {"longitude": x, "latitude": y})[c] for c in columns) for x, y in places]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(str(tmp_path / "crime_reports.parquet"))
    with caplog.at_level(logging.INFO):
        assert jobs.staged_crime(spark, str(tmp_path)).count() == 3
        kept = jobs.crime_cells(spark, str(tmp_path)).count()
    assert "staged-crime: 5 rows read, 3 kept, 2 dropped" in caplog.text
    assert f"crime-cells: 3 rows read, {kept} kept, {3 - kept} dropped" in caplog.text


def test_report_keeps_nulls_and_mart_is_sorted_in_folders(spark, tmp_path):
    write_report(spark.createDataFrame([(1, None)], "a int, b string"), str(tmp_path / "report"))
    part = next(p for p in os.listdir(tmp_path / "report") if p.endswith(".json"))
    assert json.loads((tmp_path / "report" / part).read_text()) == {"a": 1, "b": None}
    mart = spark.range(300).select((F.col("id") % 3 + 2020).alias("year"), (F.lit(300) - F.col("id")).alias("key"))
    write_mart(mart, str(tmp_path / "mart"), "year", ["key"], partitions=2)
    folders = sorted(p for p in os.listdir(tmp_path / "mart") if p.startswith("year="))
    assert folders == ["year=2020", "year=2021", "year=2022"]
    for folder in folders:
        for file in (tmp_path / "mart" / folder).glob("*.parquet"):
            keys = pd.read_parquet(file)["key"].tolist()
            assert keys == sorted(keys)


def test_projected_income_stays_near_the_last_known(spark):
    # A steep line: 2020-2023 at 10,000, 20,000, 30,000 and 40,000 would reach 50,000 in 2024.
    rows = [("R", 2020 + i, 10_000.0 * (i + 1), False) for i in range(4)]
    mart = spark.createDataFrame(rows, "rgn string, year int, median_income double, is_interpolated boolean")
    fit = price_income.line_fit(mart)
    assert abs(fit.first()["slope"] - 10_000) < 1e-6
    prices = spark.createDataFrame([(2024, "R", 300_000.0, 200_000.0, 9)],
                                   "year int, rgn string, median_price double, ftb_proxy_price double, n_transactions long")
    assert abs(price_income.projected(fit, prices).first()["median_income"] - 46_000) < 1e-6


def test_incidents_per_thousand_sales(spark):
    mart = spark.createDataFrame([("a", 2020), ("a", 2020), ("b", 2020), (None, 2020), ("a", 2018)], "cell_r7 string, transfer_year int")
    crime = spark.createDataFrame([("a", 2020, 3), ("a", 2020, 4), ("c", 2020, 9), ("a", None, 5)], "cell_r7 string, year int, crime_count long")
    rows = sorted(map(tuple, reports.crime_rate_near_sales(mart, crime).collect()))
    assert rows == [("a", 2020, 2, 7, 3500.0), ("b", 2020, 1, 0, 0.0)]


def test_income_revisions(spark):
    records = spark.createDataFrame([
        ("Year ending 2018", "old1", 2017, 20000.0), ("Year ending 2018 (Revised)", "new1", 2017, 25000.0),
        ("Year ending 2018", "same", 2017, 100.0), ("Year ending 2018 (Revised)", "same", 2017, 100.0),
        ("Year ending 2018", "once", 2017, 100.0)], "release string, area_code string, financial_year int, income double")
    lookup = spark.createDataFrame([("old1", "new1")], "msoa11cd string, msoa21cd string")
    assert list(map(tuple, income.revision_changes(records, lookup).collect())) == [("new1", 2017, 20000.0, 25000.0, 5000.0, 25.0)]
