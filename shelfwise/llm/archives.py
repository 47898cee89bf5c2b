"""Web archives: converting legacy ARC files to WARC, and reading both.

An ARC file names its version in a first record (``filedesc:``), and the
version decides which fields a record's header line has. Records are cut by
the length that the line declares, never by searching for separators.

The WARC records get what ARC lacks: an identifier made from the file's name
and the record's place in it, an ISO timestamp, a type, and SHA-1 digests. A
payload is stored once. Records that repeat it become revisits, which refer to
the record that holds it.

A record cut short by the end of its file keeps what is there. A line that is
no header is skipped. Files may be compressed with gzip and should hold no more
than fits a task's memory, as the writer here sees to.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import materialize

#: Fields of an ARC header line after the URL, by version. The last is the length.
ARC_FIELDS = {
    1: ["ip", "date", "content_type", "length"],
    2: ["ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"],
}
RECORDS_PER_FILE = 4000
#: Bytes of records handed to Spark at once.
BATCH_BYTES = 8_000_000

_RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("ip", pa.string()),
        ("archived_at", pa.string()),
        ("content_type", pa.string()),
        ("refers_to", pa.string()),
        ("http_header", pa.binary()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
    ]
)
RECORD_SCHEMA = ", ".join(f"{f.name} {'binary' if pa.types.is_binary(f.type) else 'string'}" for f in _RECORD)


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _unpacked(content: bytes) -> bytes:
    """The content without gzip, of which a file may have several members."""
    if content[:2] != b"\x1f\x8b":
        return content
    parts = []
    while content:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts)


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with the blank line that ends it, and payload of a response."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (block, b"")


def _iso_time(digits: str) -> str:
    """An ARC date of 8 to 14 digits in ISO 8601."""
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, with the fields that WARC asks for."""
    at, version = 0, 1
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        if line.startswith("filedesc:"):
            version = 2 if content[end + 1 : end + 2] == b"2" else 1
        fields = ARC_FIELDS[version]
        values = line.rsplit(" ", len(fields))
        if len(values) <= len(fields) or not values[-1].isdigit():
            at = end + 1
            continue
        head = dict(zip(fields, values[1:]))
        start, at = at, end + 1 + int(head["length"])
        if not line.startswith("filedesc:"):
            http_header, payload = _http_parts(content[end + 1 : at])
            yield {
                "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}",
                "record_type": "response" if http_header else "resource",
                "url": values[0],
                "ip": head["ip"],
                "archived_at": _iso_time(head["date"]),
                "content_type": head["content_type"],
                "refers_to": None,
                "http_header": http_header,
                "payload": payload,
                "payload_digest": payload_digest(payload),
            }


def parse_warc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file. A revisit has no payload, only its digest."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.find(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {key.lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(head["content-length"])
        http_header, payload = _http_parts(content[end + 4 : at])
        yield {
            "record_id": head["warc-record-id"].strip("<>"),
            "record_type": head["warc-type"],
            "url": head.get("warc-target-uri"),
            "ip": head.get("warc-ip-address"),
            "archived_at": head["warc-date"],
            "content_type": head.get("warc-identified-payload-type"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "http_header": http_header,
            "payload": None if head["warc-type"] == "revisit" else payload,
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:"),
        }


def _read(spark: SparkSession, path: str, parse: Callable[[str, bytes], Iterator[dict]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                for row in parse(name.as_py().rpartition("/")[2], _unpacked(content.as_py())):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORD_SCHEMA)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files in a folder, in the form of WARC records."""
    return _read(spark, path, parse_arc)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder."""
    return _read(spark, path, parse_warc)


def with_revisits(records: DataFrame, order: Column) -> DataFrame:
    """The records, of which those with equal payloads refer to the first by ``order``.

    Only digests that occur more than once are joined back to the records.
    """
    firsts = (
        records.select("payload_digest", F.struct(order.alias("order"), "record_id").alias("first"))
        .groupBy("payload_digest")
        .agg(F.min("first").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("payload_digest", F.col("first.record_id").alias("_first"))
    )
    again = F.col("_first") != F.col("record_id")
    joined = records.drop("refers_to").join(firsts, "payload_digest", "left")
    return (
        joined.withColumn("refers_to", F.when(again, F.col("_first")))
        .withColumn("record_type", F.when(again, "revisit").otherwise(F.col("record_type")))
        .withColumn("payload", F.when(F.coalesce(again, F.lit(False)), None).otherwise(F.col("payload")))
        .drop("_first")
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records as WARC files compressed with gzip, one row per record."""
    block = F.concat("http_header", F.coalesce("payload", F.lit(b"")))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.0"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("archived_at")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Identified-Payload-Type", F.col("content_type")),
        line("Content-Type", F.when(F.length("http_header") > 0, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n\r\n"),
    )
    # The separator of the text writer is the end of a WARC record.
    (
        records.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def resolved(records: DataFrame) -> DataFrame:
    """The records without payloads but with payload_bytes, which a revisit takes
    from the record it refers to."""
    heads = materialize(
        records.withColumn("_own", F.length("payload").cast("long")).drop("payload"), "archive-heads"
    )
    stored = heads.where("record_type != 'revisit'").select(
        F.col("record_id").alias("_first"), F.col("_own").alias("payload_bytes")
    )
    return heads.join(stored, F.coalesce("refers_to", "record_id") == F.col("_first"), "left").drop("_first", "_own")
