"""Web pages as WARC archives: written with revisits, segments and chunked framing, and read back.

Spark's text writer puts each record on a "line" that ends with the blank lines
a WARC record ends with, so archives are committed like any other table.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placemart.llm.storage import stored

RECORD_END = "\r\n\r\n"


def _lines(*fields: Column | str | None) -> Column:
    """Header lines and the empty line after them; null fields are left out."""
    return F.concat(F.concat_ws("\r\n", *[F.lit(f) if isinstance(f, str) else f for f in fields]), F.lit("\r\n\r\n"))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def _cut(data: Column, size: int) -> Column:
    """Binary data as an array of parts of at most ``size`` bytes; at least one."""
    starts = F.sequence(F.lit(0), F.greatest(F.floor((F.octet_length(data) - 1) / size), F.lit(0)).cast("int"))
    return F.transform(starts, lambda i: F.substring(data, i * size + 1, F.lit(size)))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least: int = 100, segment: int = 1 << 20, chunk: int = 16 << 10,
                   records_per_file: int = 1000) -> None:
    """Write one WARC record per page to gzipped archives below ``folder``.

    Of equal payloads of at least ``least`` bytes the page with the smallest id
    is a response and the others revisit it; every smaller payload is a
    response.  Null payloads are empty, null ids sort last, and of rows that
    repeat id and payload one is the response.  Bodies are framed in chunks of
    ``chunk`` bytes, and records above ``segment`` bytes continue in others, so
    an archive holds at most ``segment`` times ``records_per_file`` bytes and headers.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = stored(pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                               payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                               F.expr("uuid()").alias("uuid")), "pages")
    large = F.octet_length("payload") >= least
    first = rows.where(large).groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(
        F.col("page_id").isNull().alias("last"), "page_id", "uuid")).alias("first")).where("n > 1")
    # Stored, so that the join knows its size and moves whole pages only if it is large.
    first = stored(first.select("digest", F.col("first.uuid").alias("first")), "repeated-payloads")
    joined = rows.join(first, "digest", "left")
    revisit = F.coalesce(F.col("uuid") != F.col("first"), F.lit(False))

    def urn(uuid: str) -> Column:
        return F.concat(F.lit("<urn:uuid:"), F.col(uuid), F.lit(">"))

    chunks = F.transform(_cut(F.col("payload").cast("binary"), chunk), lambda part: F.when(
        F.octet_length(part) > 0, F.concat(F.hex(F.octet_length(part)), F.lit("\r\n"), part.cast("string"), F.lit("\r\n")))
        .otherwise(F.lit("")))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked")
    block = F.when(revisit, http).otherwise(F.concat(http, F.array_join(chunks, ""), F.lit("0\r\n\r\n")))
    records = joined.select(
        "*", revisit.alias("revisit"), block.cast("binary").alias("block")).select(
        "page_id", "url", "digest", "uuid", "first", "revisit", F.octet_length("block").alias("total"),
        F.posexplode(_cut(F.col("block"), segment)).alias("nth", "part"))
    several, later = F.col("total") > segment, F.col("nth") > 0
    end = several & (F.col("total") <= (F.col("nth") + 1) * segment)
    kind = F.when(later, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    header = _lines(
        "WARC/1.1", _field("WARC-Type", kind),
        F.when(later, _field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))))
        .otherwise(_field("WARC-Record-ID", urn("uuid"))),
        "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response",
        _field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), _field("WARC-Page-ID", F.col("page_id")),
        F.when(~later, _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))),
        F.when(F.col("revisit"), _field("WARC-Refers-To", urn("first"))),
        F.when(several, _field("WARC-Segment-Number", F.col("nth") + 1)),
        F.when(later, _field("WARC-Segment-Origin-ID", urn("uuid"))),
        F.when(end, _field("WARC-Segment-Total-Length", F.col("total"))),
        _field("Content-Length", F.octet_length("part")))
    (records.select(F.concat(header, F.col("part").cast("string")).alias("value"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(folder))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields, in lower case, and block of each record of an archive, plain or gzipped."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at, view = 0, memoryview(data)
    while (at := data.find(b"WARC/", at)) >= 0:
        head = data.index(b"\r\n\r\n", at)
        lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = head + 4 + int(fields["content-length"])
        if at > len(data):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, view[head + 4:at]


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, with chunked transfer framing undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not body or b"transfer-encoding: chunked" not in head.lower():
        return body  # a revisit has headers only
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if line + 4 + size > len(body):
            raise ValueError("a chunk is cut off")
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


_FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "page_id": "warc-page-id", "url": "warc-target-uri",
           "refers_to_id": "warc-refers-to", "origin_id": "warc-segment-origin-id", "segment": "warc-segment-number",
           "total": "warc-segment-total-length"}


_PAYLOAD = [("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]


def _payload(block: bytes, keep: bool) -> dict[str, bytes | int | str | None]:
    data = http_payload(block)
    return {"payload": data if keep else None, "payload_bytes": len(data), "payload_digest": hashlib.sha256(data).hexdigest()}


def _raw_records(files: DataFrame, keep: bool) -> DataFrame:
    """Header fields of each record, with its payload or, if it is a segment, its ``block``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                rows, held = [], 0
                for fields, block in parse_records(data.as_py()):
                    row = {name: fields.get(field) for name, field in _FIELDS.items()}
                    row |= {"block": bytes(block)} if row["segment"] else _payload(bytes(block), keep)
                    rows.append(row)
                    held += len(block)
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([*((name, pa.string()) for name in _FIELDS), *_PAYLOAD, ("block", pa.binary())])
    return files.mapInArrow(read, ", ".join(f"{name} string" for name in _FIELDS) +
                            ", payload binary, payload_bytes long, payload_digest string, block binary")


def _joined(records: DataFrame, keep: bool) -> DataFrame:
    """Join each record's ``blocks``, check the total length, and decode the payload."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for name, blocks, total in zip(*(batch.column(c).to_pylist() for c in ("record_id", "blocks", "total"))):
                block = b"".join(blocks)
                if total is None or len(block) != int(total):
                    raise ValueError(f"record {name} has {len(block)} of {total} bytes")
                payloads.append(_payload(block, keep))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array([p[name] for p in payloads], kind) for name, kind in _PAYLOAD)],
                names=[*kept, *(name for name, _ in _PAYLOAD)])

    kept = ["record_id", "record_type", "page_id", "url", "refers_to_id"]
    return records.mapInArrow(decode, ", ".join(f"{c} string" for c in kept) +
                              ", payload binary, payload_bytes long, payload_digest string")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per page record of the archives in ``folder``.

    Columns: page_id, url, record_type, payload (null for revisits, and without ``payloads``),
    payload_bytes and payload_digest (SHA-256, lower-case hex; those of the
    response that a revisit refers to), refers_to (that response's page_id).
    A task reads an archive file whole.  Segments are put together by origin
    and number; a missing one fails the job.  Other record types are skipped.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("content")
    raw = _raw_records(files, payloads).where("record_type in ('response', 'revisit', 'continuation')")
    raw = stored(raw.withColumn("origin_id", F.coalesce("origin_id", "record_id")), "records")
    parts = F.array_sort(F.collect_list(F.struct(F.col("segment").cast("int").alias("segment"), "block")))
    heads = [F.max(F.when(F.col("segment") == "1", F.col(c))).alias(c)
             for c in ("record_id", "record_type", "page_id", "url", "refers_to_id")]
    joined = _joined(raw.where("segment is not null").groupBy("origin_id").agg(
        *heads, F.max("total").alias("total"), parts["block"].alias("blocks")), payloads)
    pages = raw.where("segment is null").select(joined.columns).union(joined).withColumn("page_id", F.col("page_id").cast("long"))
    responses = pages.where("record_type = 'response'").select(
        F.lit("revisit").alias("record_type"), F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    revisit = F.col("record_type") == "revisit"
    return pages.join(responses, ["record_type", "refers_to_id"], "left").select(
        "page_id", "url", "record_type", F.when(~revisit, F.col("payload")).alias("payload"),
        F.when(revisit, F.col("bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.col("payload_digest")).alias("payload_digest"), "refers_to")
