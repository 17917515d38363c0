"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are compared without ASCII white space.  Only documents that share both
length and prefix with another have their whole content hashed and compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def without_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _keyed(docs: DataFrame, id_col: str, text_col: str, prefix: int) -> DataFrame:
    """Each row as ``doc``, with its id, stripped text and the two cheap keys."""
    body = F.col("body")
    return (docs.select(F.struct("*").alias("doc"))
            .select("doc", F.col("doc")[id_col].cast("long").alias("doc_id"),
                    F.coalesce(F.length(F.col("doc")[text_col]), F.lit(0)).alias("chars"),
                    without_space(F.col("doc")[text_col]).alias("body"))
            .withColumns({"size": F.length(body), "head": F.xxhash64(F.substring(body, 1, prefix))}))


def _suspects(keyed: DataFrame) -> DataFrame:
    """Length and prefix hash of every group that is still larger than one document."""
    lengths = keyed.groupBy("size").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    heads = keyed.select("size", "head").join(lengths, "size", "left_semi")
    return heads.groupBy("size", "head").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("size", "head")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 64,
                     digest_all: bool = False) -> DataFrame:
    """For each row the document that stays for its text.

    Columns: doc_id, keep_id, group_size, kept and text_sha256 (of the text
    without white space, in lower-case hex; null for documents told apart
    earlier unless ``digest_all``).  Of equal texts the one with most characters
    stays, then the smallest id.  Null counts as empty.  Null ids lose to all
    others; rows that repeat both id and text share their fate.
    """
    keyed = _keyed(docs, id_col, text_col, prefix)
    marked = keyed.join(_suspects(keyed).withColumn("shared", F.lit(True)), ["size", "head"], "left")
    digest = F.sha2("body", 256)
    rows = marked.select("doc_id", "chars", "shared",
                         (digest if digest_all else F.when(F.col("shared"), digest)).alias("text_sha256"))
    groups = rows.where("shared").groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("chars", F.bitwise_not("doc_id").alias("last"))).alias("best"))
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.bitwise_not(F.col("best.last")))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 64) -> DataFrame:
    """The rows of ``docs`` without exact duplicates: one whole row stays for each text.

    The choice is that of ``exact_duplicates``; of rows that repeat both id and
    text one stays."""
    keyed = _keyed(docs, id_col, text_col, prefix)
    suspects = _suspects(keyed)
    alone = keyed.join(suspects, ["size", "head"], "left_anti").select("doc.*")
    best = F.max_by("doc", F.struct("chars", F.bitwise_not("doc_id")))
    several = (keyed.join(suspects, ["size", "head"], "left_semi").groupBy(F.sha2("body", 256).alias("digest"))
               .agg(best.alias("doc")).select("doc.*"))
    return alone.union(several)
