"""A content-addressed WARC archive.

Payload bytes are stored once per SHA-256 digest, exact record headers in a
table of their own, and records are rebuilt by joining the two.
"""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from waypulse.llm.scratch import Scratch

REVISIT_BYTES = 1000
CAPTURED_AT = "2025-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"


@dataclass(frozen=True)
class Archive:
    """The two tables of an archive, as paths in the shared file system."""

    headers: str
    payloads: str


@F.pandas_udf(BinaryType())
def _deflate(payloads: pd.Series) -> pd.Series:
    return payloads.map(lambda p: zlib.compress(p, 6))


@F.pandas_udf(BinaryType())
def _verified(packed: pd.Series, digests: pd.Series) -> pd.Series:
    """The payload bytes, once their digest has been checked."""
    def restore(data: bytes, digest: str) -> bytes:
        payload = zlib.decompress(data)
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"stored payload does not match its digest {digest}")
        return payload
    return pd.Series([restore(d, s) for d, s in zip(packed, digests)], dtype=object)


def _record_id(page_id) -> F.Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _headers(pages: DataFrame) -> DataFrame:
    """Record and HTTP headers of every page, as they stand in a WARC file."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"),
                    line("Content-Length", F.col("payload_bytes")), F.lit(_END))
    block_bytes = F.length("http") + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    target = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]+", "")
    warc = F.concat(
        F.lit(f"WARC/1.1{_END}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.coalesce("page_id", F.lit(-1)))), line("WARC-Target-URI", target),
        line("WARC-Date", F.lit(CAPTURED_AT)), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id(F.col("refers_to"))),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{_END}"), line("Content-Length", block_bytes), F.lit(_END))
    return pages.withColumn("http", http).select("page_id", "sha256", warc.alias("warc_header"), F.col("http").alias("http_header"))


def write_archive(pages: DataFrame, scratch: Scratch | str, revisit_bytes: int = REVISIT_BYTES) -> Archive:
    """Archive ``pages (page_id, url, html)`` below a fresh folder.

    The payload is the html in UTF-8; null counts as empty. Of several pages with
    the same payload of at least ``revisit_bytes`` bytes, the one with the
    largest page_id becomes the response and the others revisits that refer to
    it; smaller payloads are all responses. Rows that repeat the response's
    page_id are responses too. A null url becomes ``about:blank``.
    """
    root = scratch.root if isinstance(scratch, Scratch) else scratch
    archive = Archive(f"{root}/headers", f"{root}/payloads")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    content = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                           payload.alias("payload"))
    digested = content.select("page_id", "url", F.length("payload").alias("payload_bytes"),
                              F.sha1("payload").alias("sha1"), F.sha2("payload", 256).alias("sha256"))
    responses = digested.where(F.col("payload_bytes") >= revisit_bytes).groupBy("sha256").agg(F.max("page_id").alias("response"))
    referring = (digested.join(responses, "sha256", "left")
                 .withColumn("refers_to", F.when(F.col("page_id") != F.col("response"), F.col("response"))))
    _headers(referring).write.option("compression", "zstd").parquet(archive.headers)
    stored = content.select(F.sha2("payload", 256).alias("sha256"), _deflate("payload").alias("packed"))
    stored.groupBy("sha256").agg(F.first("packed").alias("packed")).write.option("compression", "none").parquet(archive.payloads)
    return archive


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """``page_id, record, payload``: every exact WARC record and its full payload.

    A revisit's record holds no payload bytes; ``payload`` still has those of
    the response that it refers to. Every payload is checked against its digest.
    """
    headers, payloads = spark.read.parquet(archive.headers), spark.read.parquet(archive.payloads)
    rebuilt = headers.join(payloads, "sha256").withColumn("payload", _verified("packed", "sha256"))
    body = F.when(F.col("warc_header").contains(f"{_END}WARC-Type: revisit{_END}"), F.lit("").cast("binary")).otherwise(F.col("payload"))
    record = F.concat(F.encode("warc_header", "UTF-8"), F.encode("http_header", "UTF-8"), body, F.lit(_END * 2).cast("binary"))
    return rebuilt.select("page_id", record.alias("record"), "payload")


def describe_records(records: DataFrame) -> DataFrame:
    """Type, payload digest and reference of rebuilt records, read from their bytes."""
    header = F.decode(F.substring_index(F.decode("record", "UTF-8"), _END * 2, 1).cast("binary"), "UTF-8")
    field = lambda name, pattern: F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    reference = field("WARC-Refers-To", r"<urn:page:(-?\d+)>")
    return records.withColumn("header", F.concat(header, F.lit(_END))).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"),
        field("WARC-Payload-Digest", "sha1:([0-9a-f]+)").alias("payload_digest"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        F.when(reference != "", reference).cast("long").alias("refers_to"))
