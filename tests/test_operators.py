"""Unit and property tests of the operators on small tables built here.

Addresses, postcodes and ids below are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placemart.functions.casts import month_start, to_whole
from placemart.functions.grid import cell_centre, hex_cell, parent_cell
from placemart.functions.similarity import (COUNTED_CHARACTERS, character_counts, common_character_bound,
                                            lcs_lengths, token_sort_scores)
from placemart.functions.text import address_key, clean_text, normalise_postcode, token_sorted
from placemart.operators import linkage
from placemart.operators.blocking import blocked_pairs
from placemart.operators.dedup import latest_per_key
from placemart.plans import crime, staging


def _lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, other in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ch == other else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


# ---------------------------------------------------------------- address keys

@pytest.mark.parametrize("parts,expected", [
    (["unit 7b", "Old Quay Mill"], "UNIT 7B OLD QUAY MILL"),
    ([None, "Pump House", None, "Weir Lane"], "PUMP HOUSE WEIR LANE"),
    (["Nr. 5/6 (rear)", "Dyer's-Yard"], "NR 5 6 REAR DYER S YARD"),
    (["  81 ", " Tannery   Row"], "81 TANNERY ROW"),
    ([None], ""),
])
def test_address_key_of_cleaned_parts(spark, parts, expected):
    df = spark.createDataFrame([tuple(parts)], ", ".join(f"p{i} string" for i in range(len(parts))))
    key = address_key(*[clean_text(f"p{i}") for i in range(len(parts))])
    assert df.select(key).first()[0] == expected


def test_address_key_keeps_edge_space_from_punctuation(spark):
    df = spark.createDataFrame([("(FLAT 3)",)], "a string")
    assert df.select(address_key("a")).first()[0] == " FLAT 3 "


def _raw_sale(tid, saon, paon, street, postcode="ab1  2cd", status="A", category="A"):
    return (tid, "250000", "2020-05-01", postcode, "F", "N", "L", paon, saon, street, None, "TOWN",
            "DISTRICT", "COUNTY", category, status)


def _raw_sales(spark, rows):
    schema = ", ".join(f"{c} string" for c in staging.SALES_SOURCE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_sale_keys_follow_their_rule_for_any_parts(spark):
    rng = random.Random(12)
    characters = "abcXYZ019 '-/.,()&\u00e9\u00a0"
    parts = [[None if rng.random() < 0.2 else "".join(rng.choice(characters) for _ in range(rng.randrange(9))) for _ in range(3)]
             for _ in range(400)]
    raw = _raw_sales(spark, [_raw_sale(str(i), *p) for i, p in enumerate(parts)])
    keys = dict(staging.stage_sales(raw).select("transaction_id", "addr_key").collect())
    for i, given in enumerate(parts):
        flat, house, street = (p if p is None else p.strip(" \u00a0").upper() for p in given)
        joined = " ".join(p for p in (flat or None, house, street) if p is not None)
        expected = ""
        for c in joined:
            c = c if c.isascii() and c.isalnum() else " "
            expected += "" if c == " " and expected.endswith(" ") else c
        assert keys[str(i)] == expected


def test_staging_drops_deletes_other_categories_and_null_status(spark):
    raw = _raw_sales(spark, [
        _raw_sale("{T1}", None, "1", "A ROAD"),
        _raw_sale("{T2}", None, "2", "A ROAD", status="D"),
        _raw_sale("{T3}", None, "3", "A ROAD", status=None),
        _raw_sale("{T4}", None, "4", "A ROAD", category="B"),
        _raw_sale("{T5}", None, "5", "A ROAD", status="C"),
    ])
    kept = sorted(r[0] for r in staging.stage_sales(raw).select("transaction_id").collect())
    assert kept == ["{T1}", "{T5}"]


def test_postcode_first_whitespace_run_only(spark):
    df = spark.createDataFrame([(" ab1  2cd ",), ("AB1\t2CD",), ("AB12CD",), ("A B  C",), (None,)], "p string")
    got = [r[0] for r in df.select(normalise_postcode("p")).collect()]
    assert got == ["AB1 2CD", "AB1 2CD", "AB12CD", "A B  C", None]


def test_clean_text_strips_no_break_spaces(spark):
    df = spark.createDataFrame([("  flat 1 ",)], "t string")
    assert df.select(clean_text("t")).first()[0] == "FLAT 1"


def test_token_sorted(spark):
    df = spark.createDataFrame([(" LOFT B  7 GRANARY ",), ("",)], "k string")
    assert [r[0] for r in df.select(token_sorted("k")).collect()] == ["7 B GRANARY LOFT", ""]


# ---------------------------------------------------------------- casts

def test_tolerant_whole_numbers_round_half_away(spark):
    df = spark.createDataFrame([("67.0",), ("67.5",), (" 5 ",), ("NO DATA!",), ("INVALID!",), (None,), ("1e2",),
                                ("99999999",)], "v string")
    got = [r[0] for r in df.select(to_whole("v", "smallint")).collect()]
    assert got == [67, 68, 5, None, None, None, 100, None]


def test_month_start(spark):
    df = spark.createDataFrame([("2024-03",), (" 2024-03 ",), ("2024-3",), ("2024/03",), (None,), ("",)], "m string")
    got = [r[0] for r in df.select(month_start("m")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None]


# ---------------------------------------------------------------- de-duplication and exact links

def test_latest_certificate_per_key(spark):
    df = spark.createDataFrame([
        ("k4", "QX7 3ZZ", "9 KILN STEPS", None),
        ("k2", "QX7 3ZZ", "9 KILN STEPS", dt.date(2016, 2, 29)),
        ("k3", "QX7 3ZZ", "9 KILN STEPS", dt.date(2016, 2, 29)),
        ("k1", "QX7 3ZZ", "9 KILN STEPS", dt.date(2011, 7, 4)),
        ("m9", "QX8 3ZZ", "9 KILN STEPS", None),
        ("m8", "QX8 3ZZ", "9 KILN STEPS", None),
    ], "lmk_key string, postcode string, addr_key string, lodgement_date date")
    got = sorted(r[0] for r in latest_per_key(df, ["postcode", "addr_key"], "lodgement_date", "lmk_key")
                 .select("lmk_key").collect())
    assert got == ["k2", "m8"]


def _sales(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, postcode string, addr_key string")


def _certificates(spark, rows):
    return spark.createDataFrame(rows, "lmk_key string, postcode string, addr_key string")


def test_blank_keys_link_exactly_and_nulls_do_not(spark):
    sales = _sales(spark, [("blank", "QX3 1AA", ""), ("no key", "QX3 1AA", None), ("no postcode", None, "KILN COTTAGE")])
    certs = _certificates(spark, [("c1", "QX3 1AA", ""), ("c2", "QX3 1AA", None), ("c3", None, "KILN COTTAGE")])
    assert [tuple(r) for r in linkage.exact_links(sales, certs).collect()] == [("blank", "c1", "exact", 1.0)]


def test_cascade_takes_the_closest_address_of_the_postcode(spark):
    certs = _certificates(spark, [("c1", "QX6 2LM", "5 WHARF TERRACE"), ("c2", "QX6 2LM", "5 WHARF TERACE"),
                                  ("c3", "QX6 2LM", "55 QUARRY BANK")])
    sales = _sales(spark, [("same", "QX6 2LM", "5 WHARF TERRACE"), ("typing error", "QX6 2LM", "5 WHARF TERRCE"),
                           ("other house", "QX6 2LM", "GATE LODGE"), ("other postcode", "QX6 2LN", "5 WHARF TERRACE")])
    got = {r[0]: tuple(r)[1:] for r in linkage.link_cascade(sales, certs).collect()}
    score = 200 * _lcs_dp("5 TERRCE WHARF", "5 TERRACE WHARF") / (14 + 15)
    assert got == {"same": ("c1", "exact", 1.0), "typing error": ("c1", "fuzzy", pytest.approx(score)),
                   "other house": (None, "unmatched", None), "other postcode": (None, "unmatched", None)}


def test_fuzzy_ties_go_to_smallest_certificate(spark):
    sales = spark.createDataFrame([("T1", "AB1 2CD", "1 HIGH ROAD")], "transaction_id string, postcode string, addr_key string")
    certs = spark.createDataFrame([("E9", "AB1 2CD", "1 HIGH ROADS"), ("E3", "AB1 2CD", "1 HIGH ROADX")],
                                  "lmk_key string, postcode string, addr_key string")
    row = linkage.link_cascade(sales, certs).first()
    assert (row["match_type"], row["lmk_key"]) == ("fuzzy", "E3")


# ---------------------------------------------------------------- similarity score

_ADDRESS_TEXT = st.text(alphabet="AB12 FLATROD", max_size=90)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(_ADDRESS_TEXT, _ADDRESS_TEXT), min_size=1, max_size=20))
def test_batch_lcs_equals_dynamic_programming(pairs):
    left = [a for a, _ in pairs]
    right = [b for _, b in pairs]
    assert list(lcs_lengths(left, right)) == [_lcs_dp(a, b) for a, b in pairs]


def test_scores_of_empty_and_null_strings():
    got = token_sort_scores(pd.Series(["", "ABC", None]), pd.Series(["", "", "ABC"]))
    assert got[0] == 100.0 and got[1] == 0.0 and pd.isna(got[2])


def test_common_character_bound_never_below_lcs(spark):
    rng = random.Random(7)
    alphabet = COUNTED_CHARACTERS[:8] + "é-"
    rows = [("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))),
             "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30)))) for _ in range(300)]
    df = spark.createDataFrame(rows, "a string, b string")
    df = df.select("a", "b", *character_counts("a", "ca"), *character_counts("b", "cb"))
    bounds = [r[0] for r in df.select(common_character_bound("ca", "cb")).collect()]
    for (a, b), bound in zip(rows, bounds):
        assert _lcs_dp(a, b) <= bound <= min(len(a), len(b))


def test_common_character_bound_takes_few_columns_and_holds_repeats(spark):
    """Characters repeated more often than the bits hold still count."""
    assert len(character_counts("a", "ca")) <= 5
    df = spark.createDataFrame([("A" * 20 + "é" * 9, "A" * 15 + "é" * 9)], "a string, b string")
    df = df.select(*character_counts("a", "ca"), *character_counts("b", "cb"))
    assert df.select(common_character_bound("ca", "cb")).first()[0] == 24


def test_chunked_blocks_give_every_pair_once(spark):
    left = spark.createDataFrame([(f"P{i % 3}", f"L{i}") for i in range(60)], "block string, lid string")
    right = spark.createDataFrame([(f"P{i % 2}", f"R{i}") for i in range(50)] + [(None, "RX")],
                                  "block string, rid string")
    pairs = blocked_pairs(left, right, "block", "lid", "rid", chunk_rows=4)
    got = sorted((r[0], r[1]) for r in pairs.select("lid", "rid").collect())
    plain = sorted((r[0], r[1]) for r in left.join(right, "block").select("lid", "rid").collect())
    assert got == plain
    # Given sizes may overstate the blocks (or miss one); the pairs stay the same.
    sizes = spark.createDataFrame([("P0", 90, 7), ("P1", 3, 60)], "block string, _nl long, _nr long")
    bounded = blocked_pairs(left, right, "block", "lid", "rid", chunk_rows=4, sizes=sizes)
    assert sorted((r[0], r[1]) for r in bounded.select("lid", "rid").collect()) == plain


# ---------------------------------------------------------------- grid

def test_cells_null_for_missing_or_out_of_range_points(spark):
    df = spark.createDataFrame([(None, -0.1), (51.5, None), (95.0, 0.0), (51.5, 181.0), (51.5, -0.1)],
                               "lat double, lon double")
    got = [r[0] for r in df.select(hex_cell("lat", "lon", 8)).collect()]
    assert got[:4] == [None, None, None, None] and got[4].startswith("8:")


def test_cell_centre_maps_back_and_parent_is_near(spark):
    rng = random.Random(3)
    points = [(50 + 8 * rng.random(), -6 + 8 * rng.random()) for _ in range(2000)]
    df = spark.createDataFrame(points, "lat double, lon double").select(
        hex_cell("lat", "lon", 9).alias("c9"), hex_cell("lat", "lon", 8).alias("c8"))
    lat, lon = cell_centre("c9", 9)
    df = df.select("c8", "c9", hex_cell(lat, lon, 9).alias("back"), parent_cell("c9", 9, 8).alias("parent"))
    for c8, c9, back, parent in df.collect():
        assert back == c9
        _, q1, r1 = map(int, c8.split(":"))
        _, q2, r2 = map(int, parent.split(":"))
        assert max(abs(q1 - q2), abs(r1 - r2), abs((q1 + r1) - (q2 + r2))) <= 1


# ---------------------------------------------------------------- incidents

def test_incident_marts_equal_a_plain_count(spark):
    """Random incidents over several places, months and types, some without any of them."""
    rng = random.Random(21)
    columns = ["crime_id", "month", "reported_by", "falls_within", "longitude", "latitude", "location", "lsoa_code",
               "lsoa_name", "crime_type", "last_outcome_category", "context"]
    months = {"2022-11": (2022, 11), "2023-01": (2023, 1), "2023-02\t": (2023, 2), "2023/01": None, None: None}
    kinds = {"Arson": "arson", "Bike theft ": "bike_theft", "Drink/drugs": "drink_drugs", "Noise-late": "noise_late"}
    places = [("-1.25", "52.5"), ("-3.5", "55.0"), (" 0.5", "51.0 "), ("-1.25", ""), (None, "52.5"), ("east", "52.5")]
    rows, long, wide = [], Counter(), Counter()
    for i in range(500):
        month, kind, place = rng.choice(list(months)), rng.choice(list(kinds)), rng.choice(places)
        rows.append((str(i), month, "North", "North", *place, "street", "E01", "area", kind, None, None))
        if place in places[:3]:
            long[place, months[month], kind.strip()] += 1
            wide[place, months[month], kinds[kind]] += 1
            wide[place, months[month], "total_crimes"] += 1
    staged = staging.stage_crime(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    assert staged.count() == sum(long.values())
    cells = crime.crime_cells(staged)
    place_of = {r["cell_r9"]: next(p for p in places[:3] if abs(float(p[0]) - r["longitude"]) < 1e-9)
                for r in cells.select("cell_r9", "longitude").distinct().collect()}
    when = lambda r: r["month_date"] and (r["month_date"].year, r["month_date"].month)
    found = {(place_of[r["cell_r9"]], when(r), r["crime_type"]): r["crime_count"] for r in crime.crime_mart_long(cells).collect()}
    assert found == long
    for r in crime.crime_mart_wide(cells).collect():
        for column in [*kinds.values(), "total_crimes"]:
            assert r[column] == wide[place_of[r["cell_r9"]], when(r), column]


# ---------------------------------------------------------------- repeat sales

def test_repeat_sales_predecessor_across_and_within_months(spark):
    from placemart.plans import reports

    rng = random.Random(11)
    rows = []
    for i in range(300):
        address = "1 HOT ROAD" if i % 3 else f"{i} OTHER ROAD"
        day = dt.date(2015, 1, 1) + dt.timedelta(days=rng.randint(0, 2000))
        rows.append((f"T{i:04d}", 100_000 + i, day, "AB1 2CD", address))
    rows.append(("T9999", 5, dt.date(2016, 2, 2), "AB1 2CD", "1 HOT ROAD"))
    sales = spark.createDataFrame(rows, "transaction_id string, price int, transfer_date date, postcode string, "
                                        "addr_key string")
    got = {r["transaction_id"]: (r["prev_transaction_id"], r["prev_price"], r["months_between"])
           for r in reports.repeat_sales(sales).collect()}
    expected = {}
    by_address = {}
    for row in sorted(rows, key=lambda r: (r[4], r[2], r[0])):
        prev = by_address.get(row[4])
        if prev is not None:
            months = (row[2].year * 12 + row[2].month) - (prev[2].year * 12 + prev[2].month)
            expected[row[0]] = (prev[0], prev[1], months)
        by_address[row[4]] = row
    assert got == expected


# ---------------------------------------------------------------- pre-flight

def test_preflight_names_missing_table_and_column(spark, tmp_path):
    from placemart.sources.tables import MissingInputError, REQUIRED_COLUMNS, preflight

    root = str(tmp_path)
    with pytest.raises(MissingInputError, match="input table msoa_lookup not found"):
        preflight(spark, root, ["msoa_lookup"])
    spark.createDataFrame([("E02000001",)], "msoa11cd string").write.parquet(f"{root}/msoa_lookup.parquet")
    with pytest.raises(MissingInputError, match="msoa_lookup lacks required column.*msoa21cd"):
        preflight(spark, root, ["msoa_lookup"])
    spark.createDataFrame([("E02000001", "E02000002")], "msoa11cd string, msoa21cd string").write.mode(
        "overwrite").parquet(f"{root}/msoa_lookup.parquet")
    assert preflight(spark, root, ["msoa_lookup"]).first()["n_required"] == len(REQUIRED_COLUMNS["msoa_lookup"])


# ---------------------------------------------------------------- repeat-sales index

def test_repeat_sales_index_equals_least_squares_over_pairs(spark):
    import numpy as np
    from placemart.plans import price_index

    rng = random.Random(5)
    true_log = {2010 + i: 0.05 * i + (0.02 if i % 3 == 0 else 0.0) for i in range(8)}
    rows = []
    for i in range(400):
        y1, y2 = sorted(rng.sample(range(2010, 2018), 2))
        p1 = 100_000 + rng.randint(0, 50_000)
        p2 = int(p1 * np.exp(true_log[y2] - true_log[y1] + rng.gauss(0, 0.03)))
        postcode = "AB1 2CD" if i % 2 else "ZZ9 9ZZ"
        rows.append((postcode, dt.date(y2, 6, 1), p2, dt.date(y1, 3, 1), p1))
    rows.append(("AB1 2CD", dt.date(2012, 6, 1), 0, dt.date(2011, 1, 1), 5))        # unusable price
    rows.append(("AB1 2CD", dt.date(2012, 6, 1), 90_000, dt.date(2012, 1, 1), 80_000))  # same year
    pairs = spark.createDataFrame(rows, "postcode string, transfer_date date, price int, prev_date date, prev_price int")
    postcodes = spark.createDataFrame([("AB1 2CD", "R1"), ("ZZ9 9ZZ", "R2")], "postcode string, rgn string")
    got = {(r["rgn"], r["year"]): r["log_index"] for r in price_index.repeat_sales_index(pairs, postcodes).collect()}
    for rgn, postcode in (("R1", "AB1 2CD"), ("R2", "ZZ9 9ZZ")):
        mine = [r for r in rows[:400] if r[0] == postcode]
        years = sorted({r[3].year for r in mine} | {r[1].year for r in mine})
        design = np.zeros((len(mine), len(years)))
        for n, r in enumerate(mine):
            design[n, years.index(r[3].year)] -= 1
            design[n, years.index(r[1].year)] += 1
        target = np.log(np.array([r[2] / r[4] for r in mine]))
        beta = np.linalg.lstsq(design[:, 1:], target, rcond=None)[0]
        expected = dict(zip(years, [0.0, *beta]))
        assert {y: got[(rgn, y)] for y in years} == pytest.approx(expected, abs=1e-9)
        assert got[(rgn, years[-1])] == pytest.approx(true_log[years[-1]] - true_log[years[0]], abs=0.02)


def test_repeat_sales_index_runs_on_sample_tables(spark):
    import os

    from placemart.plans import jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = jobs.repeat_sales_index(spark, root).collect()
    assert rows and all(r["price_index"] > 0 for r in rows)
    firsts = {}
    for r in rows:
        firsts.setdefault(r["rgn"], []).append((r["year"], r["price_index"]))
    for values in firsts.values():
        assert min(values)[1] == pytest.approx(100.0)


# ---------------------------------------------------------------- certificate upsert

def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    import os

    from placemart.streaming import incremental

    schema = ("postcode string, addr_key string, lmk_key string, lodgement_date date, "
              "current_energy_rating string, total_floor_area float")
    first = spark.createDataFrame(
        [(f"AB{i} 1CD", "1 HIGH ROAD", f"L{i}", dt.date(2020, 1, 1), "C", 50.0) for i in range(40)], schema)
    target = str(tmp_path / "table")
    merged = incremental.merge_certificates(incremental._current_buckets(spark, target, 0), first)
    merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/version=0")
    second = spark.createDataFrame([("AB3 1CD", "1 HIGH ROAD", "N3", dt.date(2021, 1, 1), "B", 55.0),
                                    ("AB3 1CD", "1 HIGH ROAD", "N4", dt.date(2019, 1, 1), "A", 60.0)], schema)
    merged = incremental.merge_certificates(incremental._current_buckets(spark, target, 1), second)
    merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/version=1")
    assert len([d for d in os.listdir(f"{target}/version=1") if d.startswith("bucket=")]) == 1
    current = {r["postcode"]: r["lmk_key"] for r in incremental.read_certificates_current(spark, target).collect()}
    assert len(current) == 40 and current["AB3 1CD"] == "N3" and current["AB7 1CD"] == "L7"
