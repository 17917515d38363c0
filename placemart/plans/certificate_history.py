"""The certificate that was in force when a home was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AT_SALE = {"lmk_key": "lmk_key_at_sale", "lodged": "lodged_at_sale", "current_energy_rating": "rating_at_sale",
           "current_energy_efficiency": "efficiency_at_sale", "total_floor_area": "floor_area_at_sale"}


def rating_at_sale(sales: DataFrame, links: DataFrame, latest: DataFrame, history: DataFrame) -> DataFrame:
    """Each staged sale with the last certificate lodged on or before its date.

    ``links`` lead from addresses (``linkage.address_links``) to certificates of
    ``latest``; a transaction has the link of its first address, as in
    ``linkage.left_keys``.  ``history`` has all typed certificates, superseded
    ones included.  A home's certificates share
    address or property number with the linked one.  Of certificates lodged on
    one day the smallest key counts, so a home has at most one a day, and its
    whole history fits in one array that its sales search.
    """
    entry = F.struct(F.col("lodgement_date").alias("lodged"), *[c for c in AT_SALE if c != "lodged"])
    dated = history.where(F.col("lodgement_date").isNotNull()).select(
        "postcode", "addr_key", "uprn", "lodgement_date", entry.alias("entry"))

    def by(keys: list[str], name: str) -> DataFrame:
        daily = dated.dropna(subset=keys).groupBy(*keys, "lodgement_date").agg(F.min("entry").alias("entry"))
        return daily.groupBy(*keys).agg(F.collect_list("entry").alias(name))

    linked = latest.select("lmk_key", "postcode", "addr_key", "uprn").join(
        links.where(F.col("lmk_key").isNotNull()).select("lmk_key").distinct(), "lmk_key")
    homes = (linked.join(by(["postcode", "addr_key"], "same_address"), ["postcode", "addr_key"], "left")
             .join(by(["uprn"], "same_number"), "uprn", "left")
             .select("lmk_key", F.concat(F.coalesce("same_address", F.array()), F.coalesce("same_number", F.array())).alias("history")))
    # Histories reach the sales through their address, so that no link per sale is stored or moved.
    address = ["postcode", "addr_key"]
    described = links.where(F.col("lmk_key").isNotNull()).select(*address, "lmk_key").join(homes, "lmk_key", "left")
    rows = Window.partitionBy("transaction_id").orderBy(*[F.col(c).asc_nulls_last() for c in address])
    sold = sales.select("transaction_id", "transfer_date", "price", *[F.first(c).over(rows).alias(c) for c in address]).join(
        described, address, "left")
    earlier = sold.withColumn("history", F.filter("history", lambda c: c["lodged"] <= F.col("transfer_date")))
    last = F.array_max(F.transform("history", lambda c: c["lodged"]))
    found = earlier.withColumn("last", last).withColumn(
        "found", F.array_min(F.filter("history", lambda c: c["lodged"] == F.col("last"))))
    return found.select("transaction_id", "transfer_date", "price", "lmk_key",
                        *[F.col("found")[c].alias(name) for c, name in AT_SALE.items()])
