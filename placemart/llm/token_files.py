"""Token counts of the documents in flat token files.

Such a file holds nothing but fixed-width token ids, with an end-of-document id
after each document and no index.  Files are cut into blocks of any size; a
task searches its blocks for the end id all at once, and a scan over the blocks'
last ends gives each block the place where its first document began.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placemart.llm.storage import stored


def read_range(uri: str, start: int, size: int) -> bytes:
    """Bytes of a file in any store that Arrow reads."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    with store.open_input_file(path) as file:
        return file.read_at(size, start)


def document_lengths(spark: SparkSession, folder: str, end_id: int, token_bytes: int = 2,
                     block_tokens: int = 4 << 20) -> DataFrame:
    """One row per document of the token files in ``folder``.

    Columns: file, document (its number there, from 0), start (in tokens),
    tokens (without the end id) and complete (false for tokens after the last
    end id).  Ids are little-endian and unsigned.  An end id right after
    another closes an empty document; an empty file holds none.  A file whose
    size is no multiple of ``token_bytes`` fails the job.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .select(F.col("path").alias("file"), F.col("length").alias("bytes")).where("bytes > 0"))
    size = block_tokens * token_bytes
    last = F.floor((F.col("bytes") - 1) / size)
    blocks = files.select("file", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["bytes"] % token_bytes:
                    raise ValueError(f"{row['file']} ends within a token")
                ids = np.frombuffer(read_range(row["file"], row["block"] * size, size), f"<u{token_bytes}")
                ends = np.flatnonzero(ids == end_id) + row["block"] * block_tokens
                if row["block"] == (row["bytes"] - 1) // size and (not len(ids) or ids[-1] != end_id):
                    ends = np.append(ends, row["bytes"] // token_bytes)  # the file's end closes what is left
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * n, pa.string()), pa.array([row["block"]] * n, pa.int64()),
                     pa.array(np.arange(n)), pa.array(ends),
                     pa.array(np.append(-1, ends[:-1])[:n], mask=np.arange(n) == 0),
                     pa.array(ends < row["bytes"] // token_bytes)],
                    names=["file", "block", "nth", "end", "before", "complete"])

    spread = blocks.repartition("file", "block")
    # Stored, so that files are searched once and the join below knows which side is the small one.
    ends = stored(spread.mapInArrow(search, "file string, block long, nth long, end long, before long, complete boolean"), "ends")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy("file", "block").agg(F.max("end").alias("last"), F.count(F.lit(1)).alias("n")).select(
        "file", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carry"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"))
    start = F.coalesce("before", "carry") + 1
    return ends.join(carried, ["file", "block"]).select(
        "file", (F.col("documents") + F.col("nth")).alias("document"), start.alias("start"),
        (F.col("end") - start).alias("tokens"), "complete")
