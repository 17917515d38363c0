"""Continuous versions of the staging and mart jobs with Structured Streaming.

* ``stage_sales_stream``: raw sale files arriving in a landing folder are
  staged by the batch rules and appended to the staged table.  The file sink
  and the checkpoint together give exactly-once output across restarts.
* ``crime_long_stream``: the incident count mart kept current by the counts of
  each micro-batch (per group, force and small area), stored in a folder named
  by the batch id; a retried batch overwrites its own folder.  The current mart
  adds them up, so late rows for old months update their old groups, and the
  work of a batch grows with its own rows, not with all groups seen so far.
* ``certificates_upsert_stream``: arriving certificate batches are staged and
  merged into a latest-per-address table kept in postcode-hash buckets.  Each
  batch rewrites only the buckets its rows fall in, as a new version named by
  its batch id; the current table is the newest version of every bucket.  The
  merge keeps the same row whatever the split and order of batches, and a
  replayed batch rewrites its own version from the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException
from pyspark.sql.types import StructType

from placemart.operators.dedup import latest_per_key
from placemart.plans import crime, staging

UPSERT_COLUMNS = ["postcode", "addr_key", "lmk_key", "lodgement_date", "current_energy_rating",
                  "total_floor_area"]


def _source(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def stage_sales_stream(spark: SparkSession, landing: str, schema: StructType, target: str, checkpoint: str,
                       files_per_trigger: int = 1) -> StreamingQuery:
    """Stage every sale file that has arrived and append it to ``target``; returns
    once all files present at start are processed."""
    staged = staging.stage_sales(_source(spark, landing, schema, files_per_trigger))
    return (staged.writeStream.format("parquet").outputMode("append")
            .option("path", target).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def crime_long_stream(spark: SparkSession, landing: str, schema: StructType, target: str, checkpoint: str,
                      files_per_trigger: int = 1) -> StreamingQuery:
    """Maintain the long incident mart from incident files arriving in ``landing``."""
    cells = crime.crime_cells(staging.stage_crime(_source(spark, landing, schema, files_per_trigger)))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        crime.partial_counts(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return (cells.writeStream.foreachBatch(write_counts)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_crime_long(spark: SparkSession, target: str) -> DataFrame:
    """Current incident mart: the stored counts of all batches, added up."""
    return crime.merged_counts(spark.read.parquet(target))


# Number of postcode-hash buckets of the latest-certificate table; a batch
# rewrites only the buckets it touches.
UPSERT_BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64(F.col("postcode")), F.lit(UPSERT_BUCKETS)).cast("int")


def _current_buckets(spark: SparkSession, target: str, before: int) -> DataFrame | None:
    """Rows of the newest version below ``before`` of every bucket, with their bucket."""
    try:
        versions = spark.read.parquet(target)
    except AnalysisException as error:
        # A missing or empty folder: nothing is written yet.  Anything else must
        # stop the merge, which would otherwise replace stored rows.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    older = versions.where(F.col("version") < before)
    newest = older.groupBy("bucket").agg(F.max("version").alias("version"))
    if newest.isEmpty():
        return None
    # One row per bucket: small by construction, so it is broadcast to prune the scan.
    return older.join(F.broadcast(newest), ["bucket", "version"]).drop("version")


def merge_certificates(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge staged certificates into the stored table by (postcode, addr_key):
    the later lodgement date wins, a null date never beats a dated row, and
    equal dates (two nulls count as equal) go to the smaller lmk_key.  Only the
    buckets that the batch touches are read and returned, each in one partition,
    so that it is written as one file."""
    rows = batch.select(*UPSERT_COLUMNS).withColumn("bucket", _bucket())
    if current is not None:
        touched = rows.select("bucket").distinct()
        kept = current.select(*UPSERT_COLUMNS, "bucket").join(F.broadcast(touched), "bucket", "left_semi")
        rows = kept.unionByName(rows)
    return latest_per_key(rows.repartition("bucket"), ["bucket", "postcode", "addr_key"], "lodgement_date", "lmk_key")


def certificates_upsert_stream(spark: SparkSession, landing: str, schema: StructType, target: str,
                               checkpoint: str, files_per_trigger: int = 1) -> StreamingQuery:
    """Merge certificate files arriving in ``landing`` into the bucketed table at ``target``."""
    typed = staging.typed_certificates(_source(spark, landing, schema, files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merged = merge_certificates(_current_buckets(spark, target, batch_id), batch)
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/version={batch_id}")

    return (typed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_certificates_current(spark: SparkSession, target: str) -> DataFrame:
    current = _current_buckets(spark, target, before=2**62)
    if current is None:
        raise FileNotFoundError(f"no merged certificate table at {target}")
    return current.select(*UPSERT_COLUMNS)
