"""Record linkage between two address sources.

The cascade links each left record (a sale) to at most one right record (a
certificate): first by an exact (block, key) match, then, for the rest, by the
best token-sort similarity within the same block at or above a threshold, and
marks everything else unmatched.  Scores use two scales, 1.0 for exact links
and threshold..100 for fuzzy ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemart.functions.similarity import character_counts, common_character_bound, token_sort_score
from placemart.functions.text import token_sorted
from placemart.operators.blocking import DEFAULT_CHUNK_ROWS, blocked_pairs
from placemart.operators.dedup import keep_first
from placemart.session import materialise

LINK_COLUMNS = ["transaction_id", "lmk_key", "match_type", "match_score"]
DEFAULT_THRESHOLD = 85.0


def left_keys(sales: DataFrame, left_id: str = "transaction_id") -> DataFrame:
    """One (id, postcode, addr_key) row per distinct left id."""
    rows = sales.select(left_id, "postcode", "addr_key")
    return keep_first(rows, [left_id], [F.col("postcode").asc_nulls_last(), F.col("addr_key").asc_nulls_last()])


def exact_links(keys: DataFrame, certs: DataFrame) -> DataFrame:
    """Left ids whose (postcode, addr_key) equals a certificate's exactly.

    Blank keys match each other; nulls never match.  Certificates are unique per
    (postcode, addr_key), so each id gets at most one row.
    """
    right = certs.select("postcode", "addr_key", "lmk_key")
    return (keys.join(right, ["postcode", "addr_key"], "inner")
            .select("transaction_id", "lmk_key",
                    F.lit("exact").alias("match_type"), F.lit(1.0).alias("match_score")))


def unlinked(keys: DataFrame, links: DataFrame) -> DataFrame:
    """Left rows without a link (anti-join on the id)."""
    return keys.join(links.select("transaction_id"), "transaction_id", "left_anti")


def scored_address_pairs(
    open_keys: DataFrame,
    certs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """(postcode, addr_key, lmk_key, cert_key, score) for every distinct open address and
    certificate of the same postcode whose similarity is at least ``threshold``.

    Addresses are scored once, however many sales share them.  They and the
    certificates' addresses are stored first, so that large postcodes are split
    by what is really paired: sales grow without end, the addresses of a
    postcode do not.
    """
    named = F.col("postcode").isNotNull() & F.col("addr_key").isNotNull()
    left = materialise(open_keys.where(named).select("postcode", "addr_key").distinct())
    right = materialise(certs.where(named).select("postcode", "addr_key", "lmk_key"))
    return _scored(left, right, threshold, chunk_rows)


def _scored(left: DataFrame, right: DataFrame, threshold: float, chunk_rows: int) -> DataFrame:
    """Scored pairs of stored, distinct addresses and stored certificates.

    Token sorting and an exact bound run natively before the Python scorer: a
    common subsequence uses each character at most as often as the rarer side
    has it, so ``200*sum(min(count_a(c), count_b(c)))/(la+lb)`` bounds the score
    and drops hopeless pairs without scoring them.
    """
    addresses = left.withColumn("_a", token_sorted("addr_key"))
    addresses = addresses.select("*", F.length("_a").alias("_la"), *character_counts("_a", "_ca"))
    candidates = right.withColumnRenamed("addr_key", "cert_key").withColumn("_b", token_sorted("cert_key"))
    candidates = candidates.select("*", F.length("_b").alias("_lb"), *character_counts("_b", "_cb"))
    pairs = blocked_pairs(addresses, candidates, "postcode", "addr_key", "lmk_key", chunk_rows)
    common = common_character_bound("_ca", "_cb")
    bound = F.lit(200.0) * common >= F.lit(float(threshold)) * (F.col("_la") + F.col("_lb"))
    scored = (pairs.where(bound)
              .withColumn("score", token_sort_score(F.col("_a"), F.col("_b")))
              .where(F.col("score") >= float(threshold)))
    return scored.select("postcode", "addr_key", "lmk_key", "cert_key", "score")


def fuzzy_best(open_keys: DataFrame, scored_pairs: DataFrame) -> DataFrame:
    """Best certificate per open left id: highest score, ties to the smallest lmk_key."""
    best = keep_first(scored_pairs, ["postcode", "addr_key"],
                      [F.col("score").desc(), F.col("lmk_key").asc()])
    return (open_keys.join(best, ["postcode", "addr_key"], "inner")
            .select("transaction_id", "lmk_key",
                    F.lit("fuzzy").alias("match_type"), F.col("score").alias("match_score")))


def candidate_pairs(open_keys: DataFrame, scored_pairs: DataFrame) -> DataFrame:
    """Every (open left id, certificate) pair at or above the threshold."""
    return (open_keys.join(scored_pairs, ["postcode", "addr_key"], "inner")
            .select("transaction_id", "lmk_key", "postcode", "score"))


def address_links(
    addresses: DataFrame,
    certs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """The match cascade by address: exact, else best fuzzy, else unmatched.

    One row per distinct (postcode, addr_key) of ``addresses``, neither null,
    with the certificate's id and address key (``cert_key``).  A link depends on
    the address alone, so this is all there is to compute, however often a home is sold.
    """
    address = ["postcode", "addr_key"]
    right = materialise(certs.select(*address, "lmk_key").dropna(subset=address))
    tried = materialise(addresses.select(*address).dropna().distinct()
                        .join(right.withColumn("_exact", F.lit(True)), address, "left"))
    exact = tried.where("_exact").select(*address, "lmk_key", F.col("addr_key").alias("cert_key"),
                                         F.lit("exact").alias("match_type"), F.lit(1.0).alias("match_score"))
    rest = tried.where("_exact is null").select(*address)
    best = keep_first(_scored(rest, right, threshold, chunk_rows), address, [F.col("score").desc(), F.col("lmk_key").asc()])
    kind = F.when(F.col("lmk_key").isNotNull(), F.lit("fuzzy")).otherwise(F.lit("unmatched"))
    return exact.unionByName(rest.join(best, address, "left").select(
        *address, "lmk_key", "cert_key", kind.alias("match_type"), F.col("score").alias("match_score")))


def link_cascade(
    keys: DataFrame,
    certs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    known: DataFrame | None = None,
) -> DataFrame:
    """Exactly one link row per left id: exact, else best fuzzy, else unmatched.

    Each id takes the link of its address; ``known`` gives these
    (``address_links``) where they are stored already.
    """
    if known is None:
        keys = materialise(keys.select("transaction_id", "postcode", "addr_key"))
        known = address_links(keys, certs, threshold, chunk_rows)
    return keys.join(known, ["postcode", "addr_key"], "left").select(
        "transaction_id", "lmk_key", F.coalesce("match_type", F.lit("unmatched")).alias("match_type"), "match_score")
