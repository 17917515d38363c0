"""Comparable sales, map windows, hotspots and forecasts on rows made up here."""

import datetime as dt
import math
import random

from pyspark.ml import PipelineModel

from placemart.functions.grid import cell_window, curve_position
from placemart.plans import crime_forecast, hotspots, map_lookup

DAY = dt.date(2020, 1, 1)


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6371008.8 * math.asin(math.sqrt(min(h, 1))))


def test_map_windows_read_few_files(spark, tmp_path):
    cells = [f"7:{q}:{r}" for q in range(-20, 20) for r in range(30)]
    rows = [(str(i), "R1" if i % 2 else None, cells[i % len(cells)]) for i in range(6000)] + [(f"x{i}", "R1", "7:0:7") for i in range(2000)]
    rows += [("no cell", "R2", None)]
    mart = spark.createDataFrame(rows, "transaction_id string, rgn string, cell_r7 string")
    folder = str(tmp_path / "map")
    map_lookup.store_for_map(mart, folder)
    requests = map_lookup.busiest_cells(mart)
    assert [tuple(r) for r in requests.collect()] == [("R1", "7:0:7")]
    found = map_lookup.files_of_windows(spark, folder, requests)
    window = {"7:0:7", "7:1:7", "7:-1:7", "7:0:8", "7:0:6", "7:1:6", "7:-1:8"}
    inside = {r[0] for r in rows if r[2] in window}
    assert set(found[0]["window"]) == window and len(inside) / len(rows) <= found[0]["share"] < 0.45
    answer = map_lookup.answer_windows(spark, folder, found)
    assert {r["transaction_id"] for r in answer.collect()} == inside and answer.count() == len(inside)
    assert map_lookup.answer_windows(spark, folder, []).count() == 0


def test_a_stored_map_is_computed_once(spark, tmp_path):
    """With known counts per cell, no row of the mart is computed a second time to cut it into files."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(5000).selectExpr("cast(id as string) transaction_id", "concat('7:', id % 70 - 35, ':3') cell_r7")
    map_lookup.store_for_map(rows.mapInArrow(counted, rows.schema), str(tmp_path / "map"), counts=rows.groupBy("cell_r7").count())
    sizes = [r["rows"] for r in spark.read.parquet(str(tmp_path / "map" / "index")).collect()]
    assert seen.value == sum(sizes) == 5000 and len(sizes) == map_lookup.LEAST_FILES and max(sizes) < 2 * 5000 / len(sizes)


def test_curve_positions_differ(spark):
    cells = spark.createDataFrame([(f"8:{q}:{r}",) for q in range(-9, 9) for r in range(-9, 9)], "cell string")
    assert cells.select(curve_position("cell")).distinct().count() == 18 * 18
    assert cells.select(cell_window("cell").alias("w")).where("size(array_distinct(w)) = 7 AND array_contains(w, cell)").count() == 18 * 18


def test_one_cell_has_no_score(spark):
    long = spark.createDataFrame([(2020, "8:1:1", 5), (2021, "8:1:1", 2), (None, "8:9:9", 2)], "year int, cell_r8 string, crime_count long")
    assert sorted(map(tuple, hotspots.hotspot_significance(long).collect())) == [
        (2020, "8:1:1", 5, 5, None, False), (2021, "8:1:1", 2, 2, None, False)]


def test_forecast_beats_last_year_and_ignores_what_follows(spark, tmp_path):
    random.seed(9)
    rows = [(f"L{a}", dt.date(2019 + m // 12, m % 12 + 1, 1)) for a in range(80) for m in range(90)
            for _ in range(sum(random.random() < 0.1 for _ in range(a % 20)))]
    rows += [("new", dt.date(2025, 8, 1)), ("old", dt.date(2019, 1, 1)), (None, dt.date(2020, 1, 1)), ("L1", None)]
    first = dt.date(2025, 7, 1)
    counts = crime_forecast.monthly_counts(spark.createDataFrame(rows, "lsoa_code string, month date"))
    model = crime_forecast.learn(counts, first)
    model.write().save(str(tmp_path / "model"))
    expected = crime_forecast.forecast(model, counts, first)
    before = crime_forecast.monthly_counts(spark.createDataFrame([r for r in rows if r[1] and r[1] < first], "lsoa_code string, month date"))
    again = crime_forecast.forecast(PipelineModel.load(str(tmp_path / "model")), before, first)
    got = sorted(map(tuple, expected.collect()))
    assert got == sorted(map(tuple, again.collect())) and all(r[2] >= 0 for r in got)
    areas = {r[0] for r in rows if r[0] and r[1] and r[1] < first}
    assert len(got) == 12 * len(areas) and {r[0] for r in got} == areas
    errors = crime_forecast.squared_errors(expected, counts, first).first()
    assert errors["model"] < errors["plain_guess"]
    none = counts.limit(0)
    assert crime_forecast.forecast(crime_forecast.learn(none, first), none, first).count() == 0
