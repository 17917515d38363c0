"""Spark session defaults and the shared scratch location for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, ANSI casts (a bad strict cast fails
# the job), adaptive execution for runtime re-planning and skew splitting, and
# full-width CSV parsing so that malformed lines are detected the same way
# whatever columns a query reads.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "placemart",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides, and size
    ``shuffle_partitions`` so one partition stays well inside executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    This is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a private temporary folder; a cluster session
    without it is an error, because a machine-local folder is not visible to
    other executors and is lost with them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "written tables survive the loss of an executor"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="placemart-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the scratch root for one run."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared scratch folder and read it back.

    Used for tables that later plans read several times, such as the link
    table: later plans read only the columns they need, and a lost executor
    re-reads stored files instead of replaying the whole linkage.
    """
    path = new_scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
