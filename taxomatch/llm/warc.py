"""WARC archives in which repeated payloads are stored once.

Headers are shuffled by payload digest, every later copy becomes a revisit
record of the one response, and reading an archive joins revisits to their
originals again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add payload, payload_bytes, payload_digest, original_id and record_type.

    Of the pages with one payload, that with the largest page_id is the
    response and the others revisit it. Rows that repeat its page_id are
    responses too, a null page_id never is one while another copy has an id,
    and payloads below ``min_bytes`` are always responses. A null html is an
    empty payload. Only digests that occur twice are joined back.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"))
    copies = (
        pages.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and original_id is not null")
        .drop("n")
    )
    revisit = F.col("original_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original_id"))
    return pages.join(copies, "payload_digest", "left").withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))


def _record_id(page_id: Column) -> Column:
    h = F.md5(F.concat(F.lit("page "), page_id.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: datetime | None = None, min_bytes: int = 0, records_per_file: int = 10_000) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to gzip files under ``path``.

    Spark's own writer commits the files, so a lost executor leaves no half
    archive and any file system that Spark knows will do. A record ends with
    two line breaks, which serve as the writer's separator.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = resolve_revisits(pages, min_bytes)
    is_response = F.col("record_type") == "response"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(is_response, F.col("payload")).otherwise(""))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        field("WARC-Date", F.lit(stamp)),
        field("WARC-Target-URI", F.regexp_replace(F.trim("url"), r"[\x00-\x20\x7f]+", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(is_response, "").otherwise(F.concat(field("WARC-Refers-To", _record_id(F.col("original_id"))), field("WARC-Profile", F.lit(REVISIT_PROFILE)))),
        field("X-Page-ID", F.col("page_id").cast("string")),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
    )
    record = F.concat(head, F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_records(content: bytes) -> Iterator[tuple]:
    """Rows of ``RECORDS`` from one gzip archive file, with the digest computed from the payload.

    Records are cut by Content-Length, so payloads may hold anything. A
    revisit has its digest from its header and no payload_bytes.
    """
    with gzip.open(io.BytesIO(content)) as stream:
        while first := stream.readline():
            if not first.startswith(b"WARC/"):
                continue
            head = _headers(stream)
            block = io.BytesIO(stream.read(int(head["content-length"])))
            _headers(block)
            digest, length = head.get("warc-payload-digest", "").removeprefix("sha1:"), None
            if head["warc-type"] == "response":
                payload = block.read()
                if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"payload of {head.get('warc-record-id')} does not match its digest")
                length = len(payload)
            page_id = head.get("x-page-id")
            yield (int(page_id) if page_id else None, head.get("warc-target-uri"), head["warc-type"], digest, length)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record under ``path``, revisits resolved: page_id, payload_bytes, payload_digest, record_type, refers_to, url."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = pd.DataFrame(parse_records(content), columns=["page_id", "url", "record_type", "payload_digest", "payload_bytes"])
                yield rows.astype({"page_id": "Int64", "payload_bytes": "Int64"})

    records = spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORDS)
    originals = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.max("payload_bytes").alias("original_bytes"))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes").join(originals, "payload_digest", "left").withColumnRenamed("original_bytes", "payload_bytes")
    responses = records.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("bigint"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return responses.select(columns).unionByName(revisits.select(columns))
