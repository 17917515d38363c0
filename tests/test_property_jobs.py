"""Survey incomes, corrected sales, property numbers and spread medians on small tables.

All rows are made up for the tests."""

import datetime as dt
import random
import statistics

from placemart.operators.aggregates import spread_median
from placemart.plans import crime, income, property_numbers, staging, transactions


def _cells(spark, rows):
    """Sheet rows given as (release, sheet, row number, area code, name, income)."""
    cells = [(r, s, n, code, name, None, None, None, None, value) for r, s, n, code, name, value in rows]
    return spark.createDataFrame(cells, "release string, sheet string, row_no int, " + ", ".join(f"c{i} string" for i in range(7)))


def test_survey_takes_the_preferred_sheet_and_turns_weekly_values_to_annual(spark):
    release = "Incomes, financial year ending March 2020"
    cells = _cells(spark, [
        (release, "Total annual income", 0, "MSOA code", None, None),
        (release, "Total annual income", 1, "E02000901", "Tarn", "90000"),
        (release, "Net weekly income", 0, "E02000901", "above the header", "1"),
        (release, "Net weekly income", 2, " MSOA Code ", None, None),
        (release, "Net weekly income", 3, "E02000901", "Tarn", "£1,000"),
        (release, "Net weekly income", 4, "W02000902", "Fell", "500"),
        (release, "Net weekly income", 5, "E02000903", "no value", "-"),
        (release, "Net weekly income", 6, "Total", "no area", "700"),
    ])
    lookup = spark.createDataFrame([("E02000901", "E02000999")], "msoa11cd string, msoa21cd string")
    postcodes = spark.createDataFrame([("E02000999", "E07000002", "E12000001"), ("E02000999", "E07000001", "E12000001")],
                                      "msoa21 string, ladcd string, rgn string")
    staged = income.stage_income(income.survey_records(cells), lookup, postcodes)
    rows = {r["msoa_code"]: (r["ladcd"], r["rgn"], r["net_income_median"], r["financial_year"]) for r in staged.collect()}
    assert rows == {"E02000999": ("E07000001", "E12000001", 52000.0, 2019), "W02000902": (None, None, 26000.0, 2019)}


def test_missing_years_lie_on_a_line_between_known_ones(spark):
    known = spark.createDataFrame([("a", 2015, 20000.0), ("a", 2018, 26000.0), ("b", 2015, 30000.0)],
                                  "msoa_code string, financial_year int, net_income_mean double")
    staged = known.selectExpr("*", "net_income_mean AS net_income_median", "'L' AS ladcd", "'R' AS rgn")
    filled = [(r["financial_year"], round(r["net_income_median"])) for r in income.fill_income_gaps(staged).collect()
              if r["is_interpolated"]]
    assert sorted(filled) == [(2016, 22000), (2017, 24000)]


def test_property_numbers_come_before_addresses(spark):
    links = spark.createDataFrame([("s1", "c1", "exact", 1.0), ("s2", None, "unmatched", None), ("s3", "c3", "fuzzy", 90.0)],
                                  "transaction_id string, lmk_key string, match_type string, match_score double")
    certs = spark.createDataFrame([("c1", 7, None), ("c2", 10, dt.date(2015, 1, 1)), ("b2", 10, None), ("c5", 11, None),
                                   ("c6", 11, None), ("c3", None, None)], "lmk_key string, uprn long, lodgement_date date")
    numbers = spark.createDataFrame([("s1", 10), ("s2", 11), ("s3", 99), ("elsewhere", 7)], "transaction_id string, uprn long")
    first = {r[0]: tuple(r)[1:] for r in property_numbers.number_first_links(links, certs, numbers).collect()}
    assert first == {"s1": ("c2", "uprn", 1.0), "s2": ("c5", "uprn", 1.0), "s3": ("c3", "fuzzy", 90.0)}
    found = {r[0]: tuple(r)[1:] for r in property_numbers.address_link_accuracy(links, certs, numbers).collect()}
    assert found == {"exact": (None, 1, 0, 1, 0, 1, 0.0), "unmatched": (None, 1, 0, 0, 0, 1, None),
                     "fuzzy": (90, 1, 0, 0, 1, 0, None)}


def test_spread_median_is_exact(spark):
    draw = random.Random(3)
    groups = {key: [draw.gauss(50, size) for _ in range(size)] for key, size in (("a", 1), ("b", 2), ("c", 301), (None, 40))}
    groups["same"] = [4.25] * 6
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values] + [("a", None)], "k string, v double")
    got = {r["k"]: (r["n"], round(r["median"], 9)) for r in spread_median(rows, ["k"], "v").collect()}
    assert got == {k: (len(v), round(statistics.median(v), 9)) for k, v in groups.items()}


def test_incident_coverage_of_no_incidents_is_one_row(spark):
    columns = ", ".join(f"{c} {t}" for c, t in {
        "crime_id": "string", "month": "date", "year": "int", "crime_type": "string", "force": "string",
        "lsoa_code": "string", "latitude": "double", "longitude": "double"}.items())
    assert [tuple(r) for r in crime.delivery_coverage(spark.createDataFrame([], columns)).collect()] == [
        (None, 0, 0, None, None, None, None)]
    month = [dt.date(2022, 11, 1), dt.date(2023, 2, 1), None]
    rows = [("i", m, None, "t", "North", None, 52.0, -1.0) for m in month] + [("i", dt.date(2023, 1, 1), None, "t", "South", None, 999.0, 0.0)]
    got = {r["force"]: (r["n_incidents"], r["n_with_cell"], r["n_missing_months"])
           for r in crime.delivery_coverage(spark.createDataFrame(rows, columns)).collect()}
    assert got == {"North": (3, 3, 2), "South": (1, 0, 0), None: (4, 3, 1)}


def test_energy_details_can_join_the_mart():
    assert not set(transactions.ENERGY_DETAILS) & set(transactions.MART_COLUMNS)
    assert set(transactions.ENERGY_DETAILS) <= set(staging.STAGED_CERT_COLUMNS)
