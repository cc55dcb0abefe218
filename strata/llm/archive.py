"""Content-addressed web archive: each payload is stored once, each record's header exactly as written.

The archive is two Parquet tables. ``payloads`` holds the bytes of every distinct payload under
its SHA-256 digest; ``headers`` holds the WARC header of every record with the digest of its
payload. Joining the two gives the original WARC records back, byte for byte.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, materialize

#: Payloads shorter than this are always full responses; a reference would save little.
SHORT = 1000
_END = "\r\n"
_BREAKING = [chr(c) for c in (*range(0x20), *range(0x7F, 0xA0), 0x2028, 0x2029)]
_SAME_PAYLOAD = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END)), F.lit(""))


def _address(url: Column) -> Column:
    """The address with control characters and line separators percent-encoded, so that it stays on its line."""
    clean = reduce(lambda text, c: F.replace(text, F.lit(c), F.lit(quote(c))), _BREAKING, url.cast("string"))
    return F.when(url.cast("string").rlike(f"[{''.join(map(re.escape, _BREAKING))}]"), clean).otherwise(url.cast("string"))


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                  date: datetime | None = None) -> None:
    """Write one WARC record per page into ``folder``, dated ``date`` (now, if not given).

    Of records with equal payloads of at least SHORT bytes, the one with the largest key is the
    response and the others revisit it. A null payload is an empty one; a null address has no
    target line. Rows that repeat a key become records of their own.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(
        f"{folder}/payloads")
    slim = materialize(rows.select("key", "url", "digest", F.sha1("payload").alias("sha1"),
                                   F.octet_length("payload").alias("size"), F.monotonically_increasing_id().alias("row")))
    full = slim.where(F.col("size") >= SHORT).groupBy("digest").agg(F.max(F.struct("key", "row")).alias("full"))
    slim = slim.join(full, "digest", "left")
    revisit = F.col("full").isNotNull() & (F.col("row") != F.col("full.row"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", name(F.col("key"))),
        _field("WARC-Date", F.lit(stamp)),
        _field("WARC-Target-URI", _address(F.col("url"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        _field("WARC-Refers-To", F.when(revisit, name(F.col("full.key")))),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit(_END))
    slim.select(header.alias("header"), revisit.alias("revisit"), "digest").write.option("compression", "zstd").parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the records: ``header``, ``revisit`` and ``payload``, a revisit's being that of the record it refers to.

    Fails if a payload's bytes don't match the digest it is stored under.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    return spark.read.parquet(f"{folder}/headers").join(payloads.withColumn("payload", intact), "digest").drop("digest")


def warc_records(records: DataFrame) -> DataFrame:
    """The bytes of each record as a WARC file holds them; revisits carry no payload."""
    body = F.when(F.col("revisit"), F.lit("").cast("binary")).otherwise(F.col("payload"))
    end = F.lit(_END * 2).cast("binary")
    return records.select(F.concat(F.col("header").cast("binary"), body, end).alias("record"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, read it back and describe each record from what was read."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    field = lambda pattern: F.nullif(F.regexp_extract("header", f"(?m)^{pattern}\r?$", 1), F.lit(""))
    return read_archive(spark, folder).select(
        field("WARC-Record-ID: <urn:page:(.*)>").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        field("WARC-Type: (.*)").alias("record_type"),
        field("WARC-Refers-To: <urn:page:(.*)>").cast("long").alias("refers_to"))
