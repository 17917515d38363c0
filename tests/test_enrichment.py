"""Links, certificates and places reach sales through their addresses."""

from pyspark.sql import functions as F

from placemart.operators import linkage
from placemart.plans import staging, transactions
from placemart.plans.batch import STEPS
from placemart.plans.workspace import Workspace
from tests.compare import canon_rows


def enriched(spark, sales):
    """Made-up sales (id, postcode, address key) with two certificates and one place."""
    ws = Workspace(spark, "")
    rows = spark.createDataFrame(sales, "transaction_id string, postcode string, addr_key string")
    ws.__dict__["staged_sales"] = rows.select(*[c if c in rows.columns else F.lit(None).cast(
        "date" if c == "transfer_date" else "string").alias(c) for c in staging.STAGED_SALES_COLUMNS])
    certs = spark.createDataFrame([("AB1 2CD", "1 HIGH STREET", "c1"), ("AB1 2CD", "9 LOW ROAD", "c2")], "postcode string, addr_key string, lmk_key string")
    ws.__dict__["staged_certificates"] = certs.select("*", *[
        F.lit(None).cast("date" if c == "lodgement_date" else "string").alias(c)
        for c in transactions.CERTIFICATE_COLUMNS if c not in certs.columns])
    ws.__dict__["staged_postcodes"] = spark.createDataFrame([("AB1 2CD", "R1"), ("ZZ1 1ZZ", "R2")], "postcode string, rgn string").select(
        "*", *[F.lit(None).cast("double").alias(c) for c in ("lat", "lon", "imd_rank")],
        *[F.lit(None).cast("string").alias(c) for c in ("oa21", "lsoa21", "msoa21", "ladcd", "ctry")])
    return ws


def test_links_are_stored_once_per_address(spark):
    ws = enriched(spark, [(str(i), "AB1 2CD", "1 HIGH STREET") for i in range(300)])
    assert ws.enriched_sales.where("lmk_key = 'c1' and match_type = 'exact' and rgn = 'R1'").count() == 300
    assert ws.address_links.count() == 1


def test_rows_of_one_transaction_share_its_link_but_not_their_place(spark):
    """A correction may change the address; the link is that of the smallest one."""
    ws = enriched(spark, [("moved", "AB1 2CD", "9 LOW ROAD"), ("moved", "ZZ1 1ZZ", "5 MILL LANE"), ("moved", None, ""),
                          ("near", "AB1 2CD", "1 HIGH STRET"), ("none", None, "1 HIGH STREET"), ("far", "ZZ1 1ZZ", "7 MILL LANE")])
    got = sorted(tuple(r) for r in ws.enriched_sales.select("transaction_id", F.coalesce("postcode", F.lit("-")), "lmk_key", "match_type", "rgn").collect())
    assert got == [("far", "ZZ1 1ZZ", None, "unmatched", "R2"), ("moved", "-", "c2", "exact", None), ("moved", "AB1 2CD", "c2", "exact", "R1"),
                   ("moved", "ZZ1 1ZZ", "c2", "exact", "R2"), ("near", "AB1 2CD", "c1", "fuzzy", "R1"), ("none", "-", None, "unmatched", None)]
    by_id = {r[0]: tuple(r)[1:3] for r in ws.links.collect()}
    assert by_id == {i: (key, kind) for i, _, key, kind, _ in got}
    assert ws.links.columns == linkage.LINK_COLUMNS


def staged(spark):
    """Made-up sales with untidy addresses, as staged."""
    ws = enriched(spark, [])
    rows = [("a", " Flat 1 ", "12", "High Street (East)", "2024-03-05"), ("b", "", "1", "high street", "2023-01-02"), ("c", None, None, None, "2023-12-31")]
    raw = spark.createDataFrame(rows, "transaction_id string, saon string, paon string, street string, transfer_date string")
    given = {"price": "250000", "postcode": "AB1 2CD", "sale_category": "A", "record_status": "A"}
    ws.__dict__["staged_sales"] = staging.stage_sales(raw.select("*", *[
        F.lit(given.get(c, "x")).alias(c) for c in staging.SALES_SOURCE_COLUMNS if c not in raw.columns]))
    return ws


def test_mart_rows_move_without_derived_columns(spark):
    ws = staged(spark)
    moved = transactions.without_derived(ws.enriched_sales)
    assert not {"addr_key", "transfer_month", "cert_before_sale", "cell_r7"} & set(moved.columns)
    got = transactions.finished_mart(moved)
    assert got.dtypes == ws.transactions_mart.dtypes
    assert canon_rows(got.collect()) == canon_rows(ws.transactions_mart.collect())


def test_batch_adds_cells_after_rows_have_moved(spark):
    ws = staged(spark)
    step = next(s for s in STEPS if s.name == "transactions_mart")
    moved = step.build(ws)
    assert "cell_r7" not in moved.columns and step.finish(moved).columns == transactions.MART_COLUMNS
