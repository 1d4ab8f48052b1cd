"""Deduplicated WARC archives.

Pages with equal payloads are stored once: the one with the smallest key as a
response, the others as revisit records that refer to it. The archives are
written and read by Spark, so they may lie in any store it reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import look_up, saved
from strata.session import fresh_path, read_table

#: Bytes of payload that one archive file holds on average.
ARCHIVE_BYTES = 16 << 20
#: Payloads shorter than this are always stored in full.
MIN_REVISIT_BYTES = 0
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload_ok boolean"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    digest, letters = F.sha1(payload), []
    for group in range(4):
        bits = F.conv(F.substring(digest, 1 + 10 * group, 10), 16, 10).cast("bigint")
        letters += [F.lit(BASE32).substr((F.shiftright(bits, 35 - 5 * i).bitwiseAND(31) + 1).cast("int"), F.lit(1))
                    for i in range(8)]
    return F.concat(*letters)


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the smallest key with the same digest, null for that record itself.

    ``headers`` has ``key``, ``payload_digest`` and ``payload_bytes``. Rows that
    share the smallest key are all responses, and so are rows without a key.
    """
    originals = (headers.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                 .agg(F.min("key").alias("first__"), F.count("*").alias("copies__"))
                 .where(F.col("copies__") > 1).drop("copies__"))
    joined = look_up(headers, originals, "payload_digest", "key")
    return joined.withColumn("refers_to", F.when(
        (F.col("first__") < F.col("key")) & (F.col("payload_bytes") >= min_bytes), F.col("first__"))).drop("first__")


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def http_block() -> Column:
    """The HTTP response that a record holds; empty for a revisit."""
    return F.when(F.col("refers_to").isNotNull(), F.lit("")).otherwise(F.concat(
        F.lit(HTTP_HEADER), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"), F.col("payload")))


def record_text(written_at: str) -> Column:
    """One WARC record without its closing blank lines.

    Uses the columns ``key``, ``url``, ``block``, ``payload_digest`` and ``refers_to``.
    """
    revisit = F.col("refers_to").isNotNull()
    fields = [
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _record_id(F.col("key"))),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")),
        ("WARC-Date", F.lit(written_at)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        ("Content-Length", F.octet_length("block").cast("string")),
    ]
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    return F.concat(lines, F.lit("\r\n\r\n"), F.col("block"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   written_at: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per row of ``pages`` to new gzipped archive files in ``path``."""
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    header = saved(rows.select("key", sha1_base32(F.col("payload")).alias("payload_digest"),
                               F.octet_length("payload").cast("long").alias("payload_bytes")), "warc-headers")
    total = header.agg(F.sum("payload_bytes")).first()[0] or 0
    revisits = resolve_revisits(header).where(F.col("refers_to").isNotNull()).select("key", "refers_to").distinct()
    files = max(1, math.ceil(total / archive_bytes))
    # Payloads move once: the join uses the partitions that become the archive files.
    (rows.repartition(files, "key").join(revisits.repartition(files, "key"), "key", "left")
     .withColumn("payload_digest", sha1_base32(F.col("payload")))
     .withColumn("block", http_block()).select(record_text(written_at).alias("value"))
     .write.option("lineSep", "\r\n\r\n").text(path, compression="gzip"))


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive as RECORD tuples."""
    at = 0
    while at < len(content):
        head_end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:head_end].decode().split("\r\n")[1:])
        start, length = head_end + 4, int(fields["Content-Length"])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size, same = None, None
        if fields["WARC-Type"] == "response":
            body = content.index(b"\r\n\r\n", start) + 4
            payload = memoryview(content)[body:start + length]
            size, same = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
        yield fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"), digest, size, same
        at = start + length + 4


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in RECORD.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            yield pd.DataFrame(list(parse_archive(gzip.decompress(content))), columns=names).astype({"payload_bytes": "Int64", "payload_ok": "boolean"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, a revisit with the payload size of the response it refers to.

    A response whose payload does not match its digest has ``payload_ok`` false.
    """
    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("content")
    records = saved(files.mapInPandas(_parse_files, RECORD), "warc-records")
    sizes = (records.where(F.col("record_type") == "response").join(
        records.where(F.col("refers_to").isNotNull()).select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to")).agg(F.max("payload_bytes").alias("original_bytes")))
    return look_up(records, sizes, "refers_to", "record_id").select(
        "record_id", "record_type", "refers_to", "payload_digest",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_ok")


def page_archive_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every crawled page and report each record as it is read back."""
    path = fresh_path(spark, "warc")
    write_archives(read_table(spark, base_dir, "pages"), path)
    number = {c: F.regexp_extract(c, r"\d+", 0).cast("bigint") for c in ("record_id", "refers_to")}
    return read_archives(spark, path).select(
        number["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number["refers_to"].alias("refers_to"))
