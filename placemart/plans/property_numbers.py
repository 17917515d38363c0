"""Links through known property numbers, and what they say about links through addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemart.functions.casts import safe_ratio
from placemart.operators.dedup import latest_per_key


def known_numbers(sale_numbers: DataFrame) -> DataFrame:
    """One property number per transaction that has one."""
    return sale_numbers.groupBy("transaction_id").agg(F.min("uprn").alias("uprn")).where(F.col("uprn").isNotNull())


def number_first_links(address_links: DataFrame, certs: DataFrame, sale_numbers: DataFrame) -> DataFrame:
    """The link of each sale, by property number where a certificate has the same one, else by address.

    The latest certificate of a number wins, undated ones last, ties to the
    smallest key.  The postcode plays no part in it."""
    numbered = certs.where(F.col("uprn").isNotNull()).select("uprn", "lodgement_date", F.col("lmk_key").alias("_key"))
    latest = latest_per_key(numbered, ["uprn"], "lodgement_date", "_key").select("uprn", "_key")
    by_number = known_numbers(sale_numbers).join(latest, "uprn").select("transaction_id", "_key")
    found = F.col("_key").isNotNull()
    return address_links.join(by_number, "transaction_id", "left").select(
        "transaction_id", F.coalesce("_key", "lmk_key").alias("lmk_key"),
        F.when(found, "uprn").otherwise(F.col("match_type")).alias("match_type"),
        F.when(found, 1.0).otherwise(F.col("match_score")).alias("match_score"))


def address_link_accuracy(address_links: DataFrame, certs: DataFrame, sale_numbers: DataFrame) -> DataFrame:
    """How often address links lead to the right property, per match type and whole score.

    Counts sales with a known number.  ``n_missed`` are those not linked rightly
    although a certificate with their number exists."""
    numbers = certs.select("lmk_key", F.col("uprn").alias("_linked"))
    certified = certs.where(F.col("uprn").isNotNull()).select("uprn", F.lit(True).alias("_certified")).distinct()
    rows = (address_links.join(known_numbers(sale_numbers), "transaction_id")
            .join(numbers, "lmk_key", "left").join(certified, "uprn", "left"))
    linked = F.col("match_type") != "unmatched"
    right = linked & F.coalesce(F.col("_linked") == F.col("uprn"), F.lit(False))
    # Scores are fractions with small denominators, so the margin only undoes rounding errors.
    whole = F.when(F.col("match_type") == "fuzzy", F.floor(F.col("match_score") + 1e-6).cast("int"))
    counts = rows.groupBy("match_type", whole.alias("score_from")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.count_if(right).alias("n_right"),
        F.count_if(linked & (F.col("_linked") != F.col("uprn"))).alias("n_wrong"),
        F.count_if(linked & F.col("_linked").isNull()).alias("n_unknown"),
        F.count_if(~right & F.col("_certified")).alias("n_missed"))
    return counts.withColumn("share_right", safe_ratio(F.col("n_right"), F.col("n_right") + F.col("n_wrong")))


def link_error(links: DataFrame, certs: DataFrame, sale_numbers: DataFrame) -> float | None:
    """Share of wrong and missed links, as one minus their harmonic mean of precision and recall; null without any."""
    counts = address_link_accuracy(links, certs, sale_numbers).agg(*[F.sum(c) for c in ("n_right", "n_wrong", "n_missed")]).first()
    right, wrong, missed = (c or 0 for c in counts)
    return 1 - 2 * right / (2 * right + wrong + missed) if right + wrong + missed else None
