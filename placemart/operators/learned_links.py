"""Links between two address sources by agreement weights that the records themselves teach.

Pairs of one postcode either show the same home or not.  Each comparison (house
and flat numbers, names of the building, street, kind of home) has a chance
for each of its outcomes among either sort of pair.  Expectation maximisation
finds these chances and the share of true pairs from the number of pairs per
combination of outcomes alone (Fellegi and Sunter, 1969), so no pair is
labelled and no threshold is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placemart.operators.dedup import keep_first

_LEVELS = ["same", "one off", "differ"]
#: Comparisons and their outcomes, agreement first.  A name says more about a home without a number, so it is compared apart.
COMPARISONS = {"numbers": ["equal", "none", "differ"], "names": _LEVELS, "house_name": _LEVELS, "road": _LEVELS, "kind": ["same", "differ"]}
# A word stands for another if one letter differs, or if it is a short form: the first and the last letter, or the beginning.
_LIKE = "levenshtein({a}, {b}, 1) >= 0 OR length({b}) <= 4 AND left({a}, 1) = left({b}, 1) AND (right({a}, 1) = right({b}, 1) OR startswith({a}, {b}))"


def _words(text: Column, numbers: bool) -> Column:
    """Tokens with a digit, or those without."""
    return F.filter(F.split(text, " "), lambda w: (w != "") & (w.rlike("[0-9]") == numbers))


def address_parts(text: str) -> list[Column]:
    """Sorted numbers of an address, as one text, and its words."""
    return [F.array_join(F.array_sort(_words(F.col(text), True)), " ").alias("numbers"), _words(F.col(text), False).alias("words")]


def _missing(words: str) -> Column:
    """How many of ``words`` have no counterpart in the certificate's address, spaces aside."""
    like = _LIKE.format(a="a", b="b")
    return F.expr(f"size(filter({words}, a -> NOT exists(cert_words, b -> {like}) AND NOT contains(array_join(cert_words, ''), a)))")


def _level(missing: Column) -> Column:
    return F.when(missing == 0, "same").when(missing == 1, "one off").otherwise("differ")


def compared_pairs(sales: DataFrame, certs: DataFrame) -> DataFrame:
    """Pairs of a distinct sale address and a certificate with equal postcode and numbers, with their outcomes.

    ``sales``: postcode, addr_key, street, property_type; ``certs`` are staged
    certificates.  What one side lacks is not compared (null).  Pairs whose
    numbers differ are taken for different homes: they are never formed, only
    counted (``pattern_counts``).
    """
    left = sales.select("postcode", "addr_key", "street", "property_type").distinct().select(
        "*", *address_parts("addr_key"), _words(F.regexp_replace(F.coalesce("street", F.lit("")), "[^A-Z0-9 ]", " "), False).alias("street_words"))
    left = left.withColumn("name_words", F.array_except("words", "street_words"))
    right = certs.select("postcode", F.col("addr_key").alias("cert_key"), "lmk_key", F.col("property_type").alias("cert_type"),
                         *address_parts("addr_key")).withColumnRenamed("words", "cert_words")
    names, street, named = _missing("name_words"), _missing("street_words"), F.size("name_words") > 0
    flat = F.when(F.col("property_type") == "F", True).when(F.col("property_type").isin("D", "S", "T"), False)
    cert_flat = F.when(F.col("cert_type").isin("FLAT", "MAISONETTE"), True).when(F.col("cert_type").isin("HOUSE", "BUNGALOW"), False)
    return left.join(right, ["postcode", "numbers"]).select(
        "postcode", "addr_key", "street", "property_type", "lmk_key",
        F.when(F.col("numbers") == "", "none").otherwise("equal").alias("numbers"),
        F.when(named & (F.col("numbers") != ""), _level(names)).alias("names"),
        F.when(named & (F.col("numbers") == ""), _level(names)).alias("house_name"),
        F.when(F.size("street_words") > 0, _level(street)).alias("road"),
        F.when(flat == cert_flat, "same").when(flat != cert_flat, "differ").alias("kind"))


def pattern_counts(pairs: DataFrame, sales: DataFrame, certs: DataFrame) -> list[tuple[dict, float]]:
    """Number of pairs per combination of outcomes: at most one entry per combination."""
    counts = [({c: r[c] for c in COMPARISONS if r[c]}, float(r["count"])) for r in pairs.groupBy(*COMPARISONS).count().collect()]
    # Within a postcode, hashes tell addresses apart well enough to count them, and move less than their text.
    parts = [F.coalesce(c, F.lit("\0")) for c in ("addr_key", "street", "property_type")]
    addresses = sales.select("postcode", F.xxhash64(*parts).alias("address")).distinct()
    both = (addresses.groupBy("postcode").agg(F.count(F.lit(1)).alias("a"))
            .join(certs.groupBy("postcode").agg(F.count(F.lit(1)).alias("b")), "postcode"))
    total = float(both.agg(F.sum(F.col("a").cast("double") * F.col("b"))).first()[0] or 0)
    return counts + [({"numbers": "differ"}, max(total - sum(n for _, n in counts), 0.0))]


def learn_weights(counts: list[tuple[dict, float]], rounds: int = 200) -> dict:
    """Chances of each outcome among true ("same") and other pairs, and the share of true ones.

    A comparison that a combination leaves out plays no part in it.  Half a
    pair is added to every outcome, so that none is impossible.
    """
    total = sum(n for _, n in counts)
    agreeing = sum(n for p, n in counts if p["numbers"] != "differ")
    start = lambda first: {c: {o: (first if i == 0 else (1 - first) / (len(outcomes) - 1)) for i, o in enumerate(outcomes)}
                           for c, outcomes in COMPARISONS.items()}
    model = {"share": min(max(0.5 * agreeing / total, 1e-9), 0.5) if total else 0.5, "same": start(0.9), "other": start(0.2)}
    for _ in range(rounds if total else 0):
        weighted = [(p, n, 0.0 if p["numbers"] == "differ" else odds(model, p) / (1 + odds(model, p))) for p, n in counts]
        true = sum(n * w for _, n, w in weighted)
        chances = {}
        for kind in ("same", "other"):
            chances[kind] = {}
            for c, outcomes in COMPARISONS.items():
                sums = {o: 0.5 + sum(n * (w if kind == "same" else 1 - w) for p, n, w in weighted if p.get(c) == o) for o in outcomes}
                chances[kind][c] = {o: v / sum(sums.values()) for o, v in sums.items()}
        model = {"share": min(max(true / total, 1e-12), 1 - 1e-12), **chances}
    return model


def odds(model: dict, outcomes: dict) -> float:
    """Odds that a pair with these outcomes shows one home."""
    result = model["share"] / (1 - model["share"])
    for c, o in outcomes.items():
        result *= model["same"][c][o] / model["other"][c][o]
    return result


def weight_table(spark, model: dict) -> DataFrame:
    """The learned chances as rows, to be stored: comparison, outcome, same, other; the share of true pairs comes first."""
    rows = [("pair", "", model["share"], 1 - model["share"])]
    rows += [(c, o, model["same"][c][o], model["other"][c][o]) for c, outcomes in COMPARISONS.items() for o in outcomes]
    return spark.createDataFrame(rows, "comparison string, outcome string, same double, other double")


def stored_weights(table: DataFrame) -> dict:
    """The model of a table written from ``weight_table``."""
    model: dict = {"same": {}, "other": {}}
    for r in table.collect():  # one row per outcome
        if r["comparison"] == "pair":
            model["share"] = r["same"]
        else:
            for kind in ("same", "other"):
                model[kind].setdefault(r["comparison"], {})[r["outcome"]] = r[kind]
    return model


def best_links(keys: DataFrame, certs: DataFrame, pairs: DataFrame, model: dict) -> DataFrame:
    """One row per sale: its best certificate, if more likely than not, and the estimated chance that it is the right one.

    A home can have several certificates under differently written addresses,
    so candidates don't compete: each has its own chance.  Ties go to the
    smallest key.  Without a candidate of the postcode the chance is 0.
    """
    ratio = F.lit(model["share"] / (1 - model["share"]))
    for c, outcomes in COMPARISONS.items():
        table = F.create_map(*[F.lit(v) for o in outcomes for v in (o, model["same"][c][o] / model["other"][c][o])])
        ratio = ratio * F.coalesce(table[F.col(c)], F.lit(1.0))
    address = ["postcode", "addr_key", "street", "property_type"]
    scored = pairs.select(*address, "lmk_key", ratio.alias("odds"))
    best = scored.groupBy(*address).agg(F.min(F.struct((-F.col("odds")).alias("less"), "lmk_key")).alias("best"))
    best = best.select(*[F.col(c).alias(f"_{c}") for c in address], F.col("best.lmk_key").alias("lmk_key"),
                       (F.col("best.less") / (F.col("best.less") - 1)).alias("chance"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in address]
    unlikely = odds(model, {"numbers": "differ"})
    covered = certs.select("postcode").distinct().withColumn("covered", F.lit(unlikely / (1 + unlikely)))
    chance = F.coalesce("chance", "covered", F.lit(0.0))
    return keys.join(best, same, "left").join(covered, "postcode", "left").select(
        "transaction_id", F.when(chance >= 0.5, F.col("lmk_key")).alias("lmk_key"), chance.alias("probability"))


def sale_addresses(sales: DataFrame) -> DataFrame:
    """One address per transaction."""
    columns = ["postcode", "addr_key", "street", "property_type"]
    return keep_first(sales.select("transaction_id", *columns), ["transaction_id"], [F.col(c).asc_nulls_last() for c in columns])
