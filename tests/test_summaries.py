"""Medians and overlaps from stored summaries against exact ones."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from placemart.plans import jobs, summaries
from placemart.plans.workspace import Workspace
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rolling_medians_are_near_the_exact_ones(spark, sf):
    root = data_dir(sf)
    prices = defaultdict(list)
    sales = Workspace(spark, root).located_sales.where("price > 10000").select("transfer_date", "price", "msoa21", "ladcd", "rgn").collect()
    month = lambda d: 12 * d.year + d.month - 1
    last = max(month(s[0]) for s in sales)
    for day, price, *codes in sales:
        for end in range(month(day), min(month(day) + 12, last + 1)):
            for kind, code in zip(["msoa", "lad", "rgn", "all"], [*codes, "all"]):
                if code is not None:
                    prices[kind, code, dt.date(end // 12, end % 12 + 1, 1)].append(price)
    found = jobs.rolling_price_medians(spark, root).collect()
    assert len(found) == len(prices)
    for *key, n, median in found:
        exact = prices[tuple(key)]
        assert n == len(exact)
        assert sum(p < median for p in exact) <= 0.52 * n and sum(p > median for p in exact) <= 0.52 * n


def test_a_new_month_leaves_older_summaries_alone(spark, tmp_path):
    folder = str(tmp_path / "prices")
    row = lambda day, price: (dt.date.fromisoformat(day), price, "M1", "L1", None)
    table = lambda rows: spark.createDataFrame(rows, "transfer_date date, price int, msoa21 string, ladcd string, rgn string")
    summaries.store_price_summaries(table([row("2024-01-05", 10), row("2024-02-07", 20), row("2024-02-09", 40)]), folder)
    old = {f: os.stat(tmp_path / "prices" / "month=2024-01-01" / f).st_mtime_ns for f in os.listdir(tmp_path / "prices" / "month=2024-01-01")}
    summaries.store_price_summaries(table([row("2024-02-07", 30), row("2024-03-01", 50)]), folder)
    assert old == {f: os.stat(tmp_path / "prices" / "month=2024-01-01" / f).st_mtime_ns for f in old}
    found = summaries.price_medians(spark, folder, dt.date(2024, 1, 1), dt.date(2024, 3, 1)).collect()
    assert sorted(map(tuple, found)) == [("all", "all", 3, 30.0), ("lad", "L1", 3, 30.0), ("msoa", "M1", 3, 30.0)]


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_place_overlap_is_near_the_exact_one(spark, sf):
    places = defaultdict(set)
    for year, kind, cell in jobs.crime_cells(spark, data_dir(sf)).where("year is not null").select("year", "crime_type", "cell_r9").distinct().collect():
        places[year, kind].add(cell)
    found = {tuple(r[:3]): r[3:] for r in jobs.crime_place_overlap(spark, data_dir(sf)).collect()}
    assert set(found) == {(y, a, b) for y, a in places for z, b in places if y == z and a < b}
    for (year, a, b), (n_a, n_b, both, either, share) in found.items():
        one, two = places[year, a], places[year, b]
        union = len(one | two)
        for got, exact in ((n_a, len(one)), (n_b, len(two)), (either, union)):
            assert abs(got - exact) <= 0.05 * exact
        assert abs(both - len(one & two)) <= 0.05 * union and abs(share - len(one & two) / union) <= 0.05
