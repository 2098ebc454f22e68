"""Web captures as WARC archives: writing them, reading them back and assembling transactions.

A capture is a request, a response (or a revisit of an equal payload) and a
metadata record.  Request and metadata name the response in
``WARC-Concurrent-To``; ``assemble`` joins the three through it into one
nested row.  Archives are gzipped WARC 1.1 files of bounded record counts.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.common import staged

RECORDS_PER_ARCHIVE = 30_000
_END = "\r\n"
RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, target_uri string, payload_digest string, "
    "payload_bytes long, payload string, fields map<string,string>"
)


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32, as WARC writes it."""
    digest = F.sha1(payload)
    # 5 hexadecimal digits are 20 bits, which are 4 digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, headers: dict[str, Column], content_type: str, block: Column) -> Column:
    """One record; headers with null values are left out."""
    fields = [F.concat(F.lit(f"{name}: "), value, F.lit(_END)) for name, value in headers.items()]
    return F.concat(
        F.lit(f"WARC/1.1{_END}WARC-Type: {kind}{_END}WARC-Record-ID: "), record_id, F.lit(_END),
        *[F.coalesce(f, F.lit("")) for f in fields],
        F.lit(f"Content-Type: {content_type}{_END}Content-Length: "), F.octet_length(block).cast("string"),
        F.lit(_END + _END), block,
    )


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one capture per row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of the captures with equal payloads, the one with the largest page id is a
    response, and the others are revisits of it that don't repeat the payload.
    A null html is an empty payload; a null url gives records without a target.
    Rows that share the largest page id are responses all; so are all rows of a
    payload that never has a page id.  Other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    digests = staged(rows.select("page_id", sha1_base32(F.col("html")).alias("digest")))
    newest = staged(digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisits = digests.join(newest, "digest").where("page_id is null and original is not null or page_id < original")
    revisits = staged(revisits.select(F.coalesce("page_id", F.lit(-1)).alias("_id"), "digest", "original").distinct())
    located = rows.withColumns({"_id": F.coalesce("page_id", F.lit(-1)), "digest": sha1_base32(F.col("html"))})
    located = located.join(revisits, ["_id", "digest"], "left").withColumn("capture", F.uuid())

    uri = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    ids = {part: F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(f"{part}>")) for part in ("", "#request", "#metadata")}
    shared = {"WARC-Date": F.lit(captured_at), "WARC-Target-URI": uri}
    http = F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}{_END}")
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    revisited = F.col("original").isNotNull()
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    reply = F.when(
        revisited,
        _record("revisit", ids[""], {**shared, "WARC-Profile": profile, "WARC-Payload-Digest": digest}, "application/http;msgtype=response", http),
    ).otherwise(
        _record("response", ids[""], {**shared, "WARC-Payload-Digest": digest}, "application/http;msgtype=response", F.concat(http, "html"))
    )
    linked = {**shared, "WARC-Concurrent-To": ids[""]}
    request = _record("request", ids["#request"], linked, "application/http;msgtype=request", F.lit(f"GET / HTTP/1.1{_END}{_END}"))
    details = {"page-id": F.col("page_id"), "payload-bytes": F.octet_length("html"), "refers-to-page": F.col("original")}
    lines = [F.coalesce(F.concat(F.lit(f"{k}: "), v.cast("string"), F.lit(_END)), F.lit("")) for k, v in details.items()]
    metadata = _record("metadata", ids["#metadata"], linked, "application/warc-fields", F.concat(*lines))
    # Every record ends with two line ends, which the text writer puts after each row.
    (
        located.select(F.explode(F.array(request, reply, metadata)).alias("value"))
        .write.option("lineSep", _END + _END).option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)
    )


def _fields(data: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    out = {}
    while (line := data.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _records(archive: bytes) -> Iterator[dict]:
    """Records of one archive, read one at a time by their stated lengths."""
    source = io.BytesIO(archive)
    data = gzip.GzipFile(fileobj=source) if archive[:2] == b"\x1f\x8b" else source
    while version := data.readline():
        if not version.startswith(b"WARC/"):
            continue
        head = _fields(data)
        block = data.read(int(head.get("content-length", 0)))
        kind, fields, payload = head.get("warc-type"), [], None
        if head.get("content-type", "").startswith("application/http"):
            payload = block.partition(b"\r\n\r\n")[2]
        elif head.get("content-type") == "application/warc-fields":
            fields = list(_fields(io.BytesIO(block + b"\r\n")).items())
        full = payload is not None and kind == "response"
        yield {
            "record_id": head.get("warc-record-id"), "type": kind, "concurrent_to": head.get("warc-concurrent-to"),
            "target_uri": head.get("warc-target-uri"),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if full else head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": len(payload) if full else None,
            "payload": payload.decode("utf-8", "replace") if full else None, "fields": fields,
        }


def _parse(schema: pa.Schema, batch_bytes: int = 8 << 20):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                held, size = [], 0
                for record in _records(archive.as_buffer().to_pybytes()):
                    held.append(record)
                    size += 500 + (record["payload_bytes"] or 0)
                    if size > batch_bytes:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return run


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``, plain or gzipped; digests of responses are computed anew."""
    text = pa.string()
    schema = pa.schema([
        ("record_id", text), ("type", text), ("concurrent_to", text), ("target_uri", text), ("payload_digest", text),
        ("payload_bytes", pa.int64()), ("payload", text), ("fields", pa.map_(text, text)),
    ])
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse(schema), RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, with the request and metadata that name it.

    A capture without a request or metadata has nulls there; records that name
    no capture in ``records`` are left out.
    """
    # All records of a capture agree in this id, so one grouping joins them in one pass over the archives.
    # Columns are gathered one by one: those that the caller doesn't use, such as payloads, aren't shuffled.
    def of(kinds: list[str], column: str) -> Column:
        return F.any_value(F.when(F.col("type").isin(kinds), F.col(column)), F.lit(True)).alias(f"{kinds[0]}_{column}")

    named = ["record_id", "target_uri", "fields"]
    replied = ["type", "target_uri", "payload_digest", "payload_bytes", "payload"]
    wanted = [(["response", "revisit"], "reply", replied), (["request"], "request", named), (["metadata"], "metadata", named)]
    captures = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *[of(kinds, column) for kinds, _, columns in wanted for column in columns]
    )

    def part(kinds: list[str], name: str, columns: list[str]) -> Column:
        whole = F.struct(*[F.col(f"{kinds[0]}_{c}").alias(c) for c in columns])
        if name == "reply":  # every capture has one; a condition would keep unused payloads from being left out
            return whole.alias(name)
        return F.when(F.col(f"{kinds[0]}_{columns[0]}").isNotNull(), whole).alias(name)

    return captures.where("response_type is not null").select("capture_id", *[part(*w) for w in wanted])


def capture_report(captures: DataFrame) -> DataFrame:
    """Per page: the size and digest of its full payload, and what it revisits."""
    field = lambda name: F.col("metadata.fields")[name].cast("long")
    return captures.select(
        field("page-id").alias("page_id"), F.coalesce("reply.payload_bytes", field("payload-bytes")).alias("payload_bytes"),
        F.col("reply.payload_digest").alias("payload_digest"), F.col("reply.type").alias("record_type"),
        F.when(F.col("reply.type") == "revisit", field("refers-to-page")).alias("refers_to"),
    )
