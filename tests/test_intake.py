"""Intake counts against the staged tables and the raw rows."""

import pytest

from placemart.plans import jobs
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_delivered_row_has_one_outcome(spark, sf):
    root = data_dir(sf)
    found = {(r["source"], r["outcome"]): (r["n"], r["share"]) for r in jobs.intake_losses(spark, root).collect()}
    staged = {"sales": jobs.staged_sales, "certificates": jobs.staged_certificates, "postcodes": jobs.staged_postcodes,
              "incidents": jobs.crime_cells, "incomes": jobs.staged_income}
    for source, job in staged.items():
        assert found[source, "kept"][0] == job(spark, root).count()
        assert abs(sum(share for (name, _), (_, share) in found.items() if name == source) - 1) < 1e-9
    for source, table in (("sales", "price_paid"), ("certificates", "energy_certs"), ("postcodes", "postcode_dir"), ("incidents", "crime_reports")):
        assert sum(n for (name, _), (n, _) in found.items() if name == source) == duck(root, f"SELECT count(*) FROM {table}")[1][0][0]
    _, rows = duck(root, "SELECT count_if(sale_category IS DISTINCT FROM 'A'), "
                         "count_if(sale_category = 'A' AND coalesce(record_status, 'D') = 'D') FROM price_paid")
    assert rows[0] == tuple(found.get(("sales", o), (0,))[0] for o in ("other_category", "deleted"))
