"""Linkage work follows the number of addresses, not that of sales."""

from pyspark.sql import functions as F

from placemart.operators import linkage
from placemart.operators.blocking import blocked_pairs
from placemart.plans.workspace import Workspace


def test_postcodes_are_split_by_addresses_not_by_sales(spark, monkeypatch):
    """However often the homes of a postcode are sold, its certificates are copied no more."""
    split = []

    def recorded(left, right, block, left_id, right_id, chunk_rows, partitions=None, sizes=None):
        if sizes is None:
            sizes = left.groupBy(block).agg(F.count(F.lit(1)).alias("_nl"))
        split.append((sizes.agg(F.max("_nl")).first()[0], left.agg(F.count(F.lit(1))).first()[0]))
        return blocked_pairs(left, right, block, left_id, right_id, chunk_rows, partitions)

    monkeypatch.setattr(linkage, "blocked_pairs", recorded)
    ws = Workspace(spark, "")
    ws.__dict__["staged_sales"] = spark.range(500).select(
        F.col("id").cast("string").alias("transaction_id"), F.lit("AB1 2CD").alias("postcode"), F.lit("1 HIGH STRET").alias("addr_key"))
    ws.__dict__["staged_certificates"] = spark.createDataFrame([("AB1 2CD", "1 HIGH STREET", "c")], "postcode string, addr_key string, lmk_key string")
    ws.src._cache.update(price_paid=ws.staged_sales, energy_certs=ws.staged_certificates.withColumnRenamed("postcode", "POSTCODE"))
    assert ws.links.where("match_type = 'fuzzy' and lmk_key = 'c'").count() == 500
    assert split == [(1, 1)]
