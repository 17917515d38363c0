"""Delivered CSV files of any size, read by many tasks without losing a record.

A line break inside quotes does not end a record, so a task that starts in the
middle of a file cannot tell where records begin.  A first pass counts the
quotes in each block of each file; their running parity says whether a block
starts inside quotes.  The second pass cuts records outside quotes only.  Pieces
of records that cross a block's edge are put together afterwards; there are at
most two per block.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placemart.session import materialise

log = logging.getLogger(__name__)

#: Longest record in characters.  A longer one means that a quote is never closed.
LONGEST_RECORD = 16 << 20

#: Per (file, block start): whether the block begins inside quotes, and the file's header number.
Blocks = dict[tuple[str, int], tuple[int, int]]


def _lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    return reader.text(folder).select("value", F.col("_metadata.file_path").alias("file"),
                                      F.col("_metadata.file_block_start").alias("block"))


def _survey(lines: DataFrame, columns: Sequence[str] | None) -> tuple[Blocks, list[str], list[list[str]]]:
    """The blocks, the header lines and their column names.

    One short row per file block reaches the driver, which lists these blocks to schedule them anyway."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    first = F.min_by(F.when(F.col("block") == 0, F.col("value")), "nth")
    found = lines.withColumn("nth", F.monotonically_increasing_id()).groupBy("file", "block").agg(F.sum(quotes).alias("quotes"), first.alias("first")).collect()
    blocks: Blocks = {}
    headers: dict[str, int] = {}
    file, inside, header = None, 0, 0
    for row in sorted(found, key=lambda r: (r["file"], r["block"])):
        if row["file"] != file:
            file, inside = row["file"], 0
            header = 0 if columns else headers.setdefault(row["first"], len(headers))
        blocks[row["file"], row["block"]] = inside, header
        inside = (inside + row["quotes"]) % 2
    if columns:
        return blocks, [], [list(columns)]
    return blocks, list(headers), [next(csv.reader([h.lstrip("\ufeff").rstrip("\r")])) for h in headers]


def _parsed(records: Sequence[str], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    """Records as columns by name; those with too few or too many fields are counted in a row of their own."""
    from pyarrow import csv as arrow_csv

    skipped = []
    data = "\n".join(records).encode()
    text = {name: pa.string() for name in names}
    if data.strip(b"\r\n"):
        table = arrow_csv.read_csv(
            pa.BufferReader(data), arrow_csv.ReadOptions(column_names=names, use_threads=False, block_size=len(data) + 1),
            arrow_csv.ParseOptions(newlines_in_values=True, invalid_row_handler=lambda r: skipped.append(1) or "skip"),
            arrow_csv.ConvertOptions(column_types=text, null_values=[""], strings_can_be_null=True)).combine_chunks()
    else:
        table = pa.table({name: pa.array([], pa.string()) for name in names})
    rows = table.num_rows
    columns = [pa.concat_arrays([*table.column(f.name).chunks, pa.nulls(1, f.type)]) if f.name in names else pa.nulls(rows + 1, f.type)
               for f in schema]
    columns[schema.get_field_index("_skipped")] = pa.array([None] * rows + [len(skipped)], pa.int64())
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def read_delivered_csv(spark: SparkSession, folder: str, columns: Sequence[str] | None = None,
                       pattern: str = "*") -> DataFrame:
    """All records of the CSV files below ``folder``, at any depth, as text columns.

    ``pattern`` selects files by name, such as ``certificates.csv`` where others lie beside them.

    With ``columns`` the files have no header line and hold these columns in
    this order.  Else each file begins with one; columns go by name, and those
    that a file lacks are null.  Quotes follow RFC 4180: a field with a comma,
    quote or line break is quoted, with quotes doubled; a quote that is never
    closed fails the job.  Empty fields are null.  Records with too few or too
    many fields are skipped, and their number is logged.  The files are parsed
    once, into the shared scratch folder.  No file, or a missing folder, fails.
    """
    lines = _lines(spark, folder, pattern)
    blocks, headers, names = _survey(lines, columns)
    if not blocks:
        raise FileNotFoundError(f"no CSV file with any line in {folder}")
    every = list(dict.fromkeys(name for group in names for name in group))
    piece = [("_file", pa.string()), ("_block", pa.int64()), ("_tail", pa.int64()), ("_text", pa.string())]
    schema = pa.schema([*((name, pa.string()) for name in every), ("_skipped", pa.int64()), *piece])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, inside, header, held, head = None, 0, 0, [], False

        def edge() -> pa.RecordBatch:
            row = {"_file": place[0], "_block": place[1], "_tail": int(not head), "_text": "\n".join(held)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            files, starts = batch.column("file").dictionary_encode(), batch.column("block").to_numpy()
            file = files.indices.to_numpy()
            new = np.flatnonzero(np.append(True, (file[1:] != file[:-1]) | (starts[1:] != starts[:-1])))
            for a, b in zip(new.tolist(), [*new[1:].tolist(), batch.num_rows]):
                here = files.dictionary[int(file[a])].as_py(), int(starts[a])
                if here != place:
                    if held:
                        yield edge()
                    if here not in blocks:
                        raise RuntimeError(f"{here[0]} was cut otherwise in the first pass; run the job again")
                    place, held = here, []
                    inside, header = blocks[here]
                    head = bool(inside)
                values = batch.column("value").slice(a, b - a)
                after = (inside + np.cumsum(pc.count_substring(values, '"').to_numpy())) % 2
                before = np.append(inside, after[:-1])
                inside = int(after[-1])
                several = (before | after).astype(bool)
                records = values.filter(pa.array(~several)).to_pylist()
                for at, text in zip(np.flatnonzero(several).tolist(), values.filter(pa.array(several)).to_pylist()):
                    held.append(text)
                    if not after[at]:
                        if head:
                            yield edge()
                        else:
                            records.append("\n".join(held))
                        held, head = [], False
                if sum(map(len, held)) > LONGEST_RECORD:
                    raise ValueError(f"a quote is never closed in {place[0]}")
                if headers and place[1] == 0:
                    records = [r for r in records if r != headers[header]]
                yield _parsed(records, names[header], schema)
        if held:
            yield edge()

    fields = ", ".join(f"`{f.name}` {'long' if f.type == pa.int64() else 'string'}" for f in schema)
    landed = materialise(lines.mapInArrow(cut, fields))
    # A tail opens a record; the heads of the following blocks continue it.
    order = Window.partitionBy("_file").orderBy("_block", "_tail")
    pieces = landed.where("_text is not null").select(
        "_file", "_text", "_block", "_tail", F.sum("_tail").over(order).alias("_record"))
    text = F.array_join(F.array_sort(F.collect_list(F.struct("_block", "_tail", "_text")))["_text"], "\n")
    whole = pieces.groupBy("_file", "_record").agg(text.alias("value"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, value in zip(batch.column("_file").to_pylist(), batch.column("value").to_pylist()):
                if value.count('"') % 2 or len(value) > LONGEST_RECORD:
                    raise ValueError(f"a quote is never closed in {file}")
                yield _parsed([value], names[blocks[file, 0][1]], schema)

    rows = landed.where("_text is null").union(materialise(whole.mapInArrow(parse, fields)))
    skipped = rows.agg(F.sum("_skipped")).first()[0]
    log.log(logging.WARNING if skipped else logging.INFO, "%s: %d malformed records were skipped", folder, skipped)
    return rows.where("_skipped is null").select(*[F.col(f"`{name}`") for name in every])
