"""Each corpus operator applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemart.llm import (exact_dedup, near_dedup, neighbours, packing, phrases, pieces, quality, repeated_passages,
                           secret_scan, sharding, warc)
from placemart.llm.storage import stored
from placemart.session import new_scratch_folder

#: Shards of a training corpus that a job of 64 readers takes.
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1,024 tokens."""
    return packing.pack(documents(spark, root))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score per document, learned from two thirds of the labelled ones.

    The held-out third, chosen by a checksum of the id, measures the model."""
    stats = stored(quality.with_statistics(documents(spark, root)), "statistics")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~quality.held_out(F.col("doc_id")))
    scores = quality.score(stats, quality.fit(quality.labelled_statistics(stats, labels)))
    return scores.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its exact text."""
    table = pieces.read_pieces()
    docs = documents(spark, root)
    return pieces.encode(docs, table, check=True)


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to their shards, and the shard that each is found in."""
    docs, folder = documents(spark, root), new_scratch_folder(spark, "shards")
    sharding.write_shards(docs, folder, SHARDS)
    return spark.read.schema(docs.select("doc_id").schema.add("shard", "string")).parquet(folder)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links of at least 85 % shared five-word shingles."""
    return near_dedup.near_duplicates(documents(spark, root)).drop("text_id")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and hexadecimal keys per document, scanned once per distinct text."""
    docs = documents(spark, root)
    found = secret_scan.spans_by_content(secret_scan.scan(docs, new_scratch_folder(spark, "ledger")))
    spans = F.concat_ws(",", F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    found = found.select("blob", *[f"n_{kind}" for kind in secret_scan.KINDS], spans.alias("spans"))
    rows = docs.select("doc_id", secret_scan.content_id(F.col("text")).alias("blob")).join(found, "blob", "left")
    text = F.coalesce("spans", F.lit(""))
    return rows.select("doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS],
                       F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each text, white space aside, with the text's digest."""
    return exact_dedup.exact_duplicates(documents(spark, root), digest_all=True)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as WARC archives, repeated payloads as revisits, and read back.

    Pages above 16 KiB are cut into segments."""
    folder = new_scratch_folder(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder, segment=16 << 10, chunk=4 << 10)
    return warc.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 35 or more words that repeat anywhere, as a digest and counts."""
    kept = repeated_passages.without_repeats(documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def top_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 word pairs and triples of each language whose parts most belong together."""
    return phrases.collocations(documents(spark, root))
