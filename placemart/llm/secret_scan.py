"""Secret scans with an incremental ledger of text versions.

Every text is addressed by its content.  The ledger remembers which contents
were scanned under which version of the rules and what was found, so a run
scans each new content once, however many documents or versions carry it, and
joins the findings back to all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the secret, and its least length.  An
#: assignment with too short a value still uses up its text, so that length is
#: checked after matching.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
)
#: Part of the ledger's key: change it with the rules, and every text is scanned again.
RULE_VERSION = "1"
KINDS = tuple(kind for kind, *_ in RULES)


def content_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_secrets(texts: DataFrame) -> DataFrame:
    """All secrets of a table of ``blob`` and ``text``: blob, kind, start and end.

    Positions count code points from 0, the end exclusive.  A match starts
    after all text before it, which is the sum of the lengths of the matches
    and of the parts between them."""
    rules = [F.when(F.col("text").rlike(pattern), F.struct(
        F.lit(kind).alias("kind"), F.lit(least).alias("least"),
        F.arrays_zip(F.split("text", pattern, -1).alias("gap"),
                     F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                     F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("value")).alias("parts")))
        for kind, pattern, group, least in RULES]
    found = texts.select("blob", F.explode(F.array_compact(F.array(*rules))).alias("rule"))
    parts = found.select("blob", "rule.kind", "rule.least", F.posexplode("rule.parts").alias("nth", "part")).select(
        "blob", "kind", "least", "nth", F.length("part.gap").alias("gap"), F.length("part.match").alias("size"),
        F.length("part.value").alias("value"))
    upto = Window.partitionBy("blob", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(upto)
    return parts.withColumn("end", end).where("value >= least").select(
        "blob", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def scan(versions: DataFrame, ledger: str, rule_version: str = RULE_VERSION, text_col: str = "text") -> DataFrame:
    """Scan the contents that ``ledger`` has not seen under these rules, and record them there.

    Returns the findings of this rule version for all contents so far: blob,
    kind, start, end.  ``ledger`` is a folder on shared storage; it is made on
    first use.  Findings are written before the contents count as scanned, so
    a run that breaks off is repeated, not lost.  Null texts count as empty.
    """
    spark = versions.sparkSession
    scanned, findings = f"{ledger}/scanned", f"{ledger}/findings"
    none = spark.createDataFrame([], "blob string, rule_version string")
    none.write.mode("append").parquet(scanned)
    seen = spark.read.schema(none.schema).parquet(scanned).where(F.col("rule_version") == rule_version)
    texts = versions.select(content_id(F.col(text_col)).alias("blob"), F.coalesce(text_col, F.lit("")).alias("text"))
    unseen = texts.dropDuplicates(["blob"]).join(seen, "blob", "left_anti")
    version = F.lit(rule_version).alias("rule_version")
    find_secrets(unseen).select("*", version).write.mode("append").parquet(findings)
    ids = texts.select("blob").distinct().join(seen, "blob", "left_anti")
    ids.select("blob", version).write.mode("append").parquet(scanned)
    return (spark.read.schema("blob string, kind string, start long, end long, rule_version string").parquet(findings)
            .where(F.col("rule_version") == rule_version).drop("rule_version").distinct())


def spans_by_content(findings: DataFrame) -> DataFrame:
    """One row per content with findings: the number of each kind, and its spans by start, then kind."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return findings.groupBy("blob").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS],
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("found"))


def redact(docs: DataFrame, findings: DataFrame, mask: str = "[secret]", text_col: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; other rows and columns stay as they are."""
    text = F.col("doc")[text_col]
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def replace(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        overlaps = span["start"] < done["at"]
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"),
                        F.when(overlaps, done["out"]).otherwise(F.concat(done["out"], between, F.lit(mask))).alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    clean = F.when(F.col("found").isNull(), text).otherwise(F.aggregate("found", start, replace, finish))
    rows = docs.select(F.struct("*").alias("doc"), content_id(F.col(text_col)).alias("blob"))
    joined = rows.join(spans_by_content(findings).select("blob", "found"), "blob", "left")
    return joined.select(*[(clean if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
