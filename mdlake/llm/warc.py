"""WARC archives of web pages, written and read back by Spark.

Pages become response records with an HTTP message in chunked transfer coding. A page whose payload equals that of a later page
becomes a revisit record without payload. Long messages are cut into a first segment and continuation records. A record
ends in an empty line, which Spark's text writer adds, so archives can lie in any store that Spark reaches.

Reading parses records by their Content-Length, groups continuations by the first record's id, orders them by number, checks the total
length that the last one states, undoes the chunk framing and compares the payload with its digest. A broken or missing segment fails the job.

Defined cases: a null payload is an empty one; equal payloads are revisits of the page with the largest id; pages with a null id are stored under
an empty id and read back as null; repeated rows give a record each; other columns are ignored; an empty table gives an archive without records.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.sources.staging import staged

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
#: Records in one file: at most 2000 segments, so a file stays below about 40 MB.
FILE_RECORDS = 2000
#: Repeated payloads (a hash and a record name each, some 100 bytes) up to which they are broadcast.
BROADCAST_COPIES = 500_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r"  # the writer adds the last byte


def page_records(page: str, date: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> Iterator[bytes]:
    """The records of one page: one revisit of the page ``refers_to``, or a response in as many segments as it needs."""
    name = f"<urn:page:{page}>"
    fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Payload-Length": len(payload)}, b"")
        return
    chunks = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)] + [b""]
    message = _HTTP + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks)
    parts = [message[i : i + SEGMENT_BYTES] for i in range(0, len(message), SEGMENT_BYTES)]
    yield _record(fields | ({"WARC-Segment-Number": 1} if len(parts) > 1 else {}), parts[0])
    for number, part in enumerate(parts[1:], 2):
        last = {"WARC-Segment-Total-Length": len(message)} if number == len(parts) else {}
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page}:{number}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name,
                       "WARC-Segment-Number": number, **last}, part)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write (page_id, url, html) rows as WARC files below ``path``."""
    ensure_importable(pages.sparkSession)
    name = F.concat_ws(":", F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.monotonically_increasing_id())
    pages = pages.select("page_id", name.alias("name"), "url", F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary")).alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    last = F.max(F.struct("page_id", "name"))
    copies = staged(pages.groupBy("sha1").agg(last.alias("last"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("sha1", "last"), "repeated-pages")
    if copies.count() <= BROADCAST_COPIES:  # else payloads are shuffled to find their copies
        copies = F.broadcast(copies)
    marked = pages.join(copies, "sha1", "left").select("name", "url", "payload", "sha1", F.when(F.col("last.page_id") != F.col("page_id"), F.col("last.name")).alias("refers_to"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                name, url, payload, sha1, refers_to = row
                clean = (url or "").replace("\r", "").replace("\n", "")
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                found = list(page_records(name, date, clean, payload, digest, refers_to))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    text = marked.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    text.write.option("maxRecordsPerFile", FILE_RECORDS).option("lineSep", "\n").text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        at = end + 4 + size + 4
        if not version.startswith("WARC/") or data[at - 4 : at] != b"\r\n\r\n":
            raise ValueError(f"broken record {fields.get('WARC-Record-ID')}")
        yield fields, data[end + 4 : at - 4]


def decode_message(message: bytes) -> bytes:
    """The payload of an HTTP message in chunked transfer coding."""
    at, parts = message.index(b"\r\n\r\n") + 4, []
    while True:
        end = message.index(b"\r\n", at)
        size = int(message[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(message[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """page_id, record_type, refers_to and payload (null for revisits) with its length and stated digest."""
    ensure_importable(spark)
    files = spark.read.format("binaryFile").load(path).select("content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for fields, block in parse_records(data.as_py()):
                    origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
                    number, total = fields.get("WARC-Segment-Number"), fields.get("WARC-Segment-Total-Length")
                    rows.append({"origin": origin, "number": number and int(number), "total": total and int(total), "type": fields["WARC-Type"],
                                 "refers_to": fields.get("WARC-Refers-To"), "digest": fields.get("WARC-Payload-Digest", "")[5:],
                                 "length": int(fields.get("WARC-Payload-Length", 0)), "block": block})
                for i in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_pylist(rows[i : i + 500], _PARSED)

    parsed = files.mapInArrow(parse, "origin string, number int, total long, type string, refers_to string, digest string, length long, block binary")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("number", "block"))), lambda part: part["block"])
    whole = parsed.filter("number IS NOT NULL").groupBy("origin").agg(
        F.lit("response").alias("type"), F.lit(None).cast("string").alias("refers_to"), F.min_by("digest", "number").alias("digest"),
        F.lit(0).cast("long").alias("length"), F.coalesce(F.max("total"), F.lit(-1)).alias("total"), ordered.alias("parts"))
    single = parsed.filter("number IS NULL").withColumn("parts", F.array("block"))
    records = single.select(whole.columns).unionByName(whole)

    @F.pandas_udf("binary")
    def payload(origin: pd.Series, digest: pd.Series, total: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([_checked_payload(*row) for row in zip(origin, digest, total, parts)], dtype=object)

    response = records.filter("type = 'response'").withColumn("payload", payload("origin", "digest", "total", "parts")).withColumn("length", F.octet_length("payload").cast("long"))
    revisit = records.filter("type = 'revisit'").withColumn("payload", F.lit(None).cast("binary"))
    return response.unionByName(revisit).select(
        F.expr("try_cast(regexp_extract(origin, '<urn:page:([0-9]*)', 1) AS bigint)").alias("page_id"), F.col("type").alias("record_type"),
        F.expr("try_cast(regexp_extract(refers_to, '<urn:page:([0-9]*)', 1) AS bigint)").alias("refers_to"), "length", "digest", "payload")


def _checked_payload(origin: str, digest: str, total: float | None, parts: list[bytes]) -> bytes:
    """The payload of a response from its segments' blocks; ``total`` is the length they state, null for a single record."""
    message = b"".join(parts)
    if total is not None and total == total and len(message) != total:
        raise ValueError(f"segments missing: {origin}")
    payload = decode_message(message)
    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"digest differs: {origin}")
    return payload


_PARSED = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("type", pa.string()), ("refers_to", pa.string()),
                     ("digest", pa.string()), ("length", pa.int64()), ("block", pa.binary())])
