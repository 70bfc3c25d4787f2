"""A content-addressed web archive of WARC records.

Payload bytes are stored once, under their SHA-256 digest; the exact headers of
every record are stored apart from them. Joining both on the digest gives back
each original record. Of pages with equal payloads of at least 1000 bytes, the
one with the largest ``page_id`` is the response and the others revisit it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read, shared_path, stored

REVISIT_BYTES = 1000
CAPTURED = "1970-01-01T00:00:00Z"  # for pages that don't say when they were fetched
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Archive:
    """``payloads``: (digest, payload). ``records``: (page_id, digest, header)."""

    payloads: str
    records: str


def _header() -> Column:
    """WARC and HTTP header of a record, up to where the payload begins."""
    revisit = F.col("record_type") == "revisit"
    body = F.when(revisit, 0).otherwise(F.col("payload_bytes")) + len(HTTP_HEADER)
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.lit(f"WARC-Date: {CAPTURED}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), body),
    ]
    return F.encode(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n" + HTTP_HEADER)), "UTF-8")


def write_archive(pages: DataFrame, path: str) -> Archive:
    """Archive pages (page_id, url, html), a record each. Null html is an
    empty payload; a null url leaves its header line out. Other columns and
    rows without a ``page_id`` are left out."""
    archive = Archive(f"{path}/payloads", f"{path}/records")
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    pages.groupBy("digest").agg(F.first("payload").alias("payload")) \
        .write.option("compression", "zstd").parquet(archive.payloads)
    listed = pages.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    newest = listed.groupBy("digest").agg(F.max("page_id").alias("newest"))
    again = (F.col("payload_bytes") >= REVISIT_BYTES) & (F.col("page_id") < F.col("newest"))
    listed.join(newest, "digest") \
        .withColumn("record_type", F.when(again, "revisit").otherwise("response")) \
        .withColumn("refers_to", F.when(again, F.col("newest"))) \
        .select("page_id", "digest", _header().alias("header")) \
        .write.option("compression", "zstd").parquet(archive.records)
    return archive


def verified_payloads(spark: SparkSession, archive: Archive) -> DataFrame:
    """(digest, payload); a payload that isn't what its digest says fails the job."""
    wrong = F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
    return spark.read.schema("digest string, payload binary").parquet(archive.payloads) \
        .withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(wrong))


def record_headers(spark: SparkSession, archive: Archive) -> DataFrame:
    """(page_id, digest, header, record_type, refers_to) as the headers say."""
    text = F.decode("header", "UTF-8")
    refers = F.regexp_extract(text, r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1)
    return spark.read.schema("page_id long, digest string, header binary").parquet(archive.records).select(
        "*", F.regexp_extract(text, r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"))


def original_records(spark: SparkSession, archive: Archive) -> DataFrame:
    """(page_id, record): every record as in a WARC file, up to the two line
    ends that close it."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return record_headers(spark, archive).join(verified_payloads(spark, archive), "digest") \
        .select("page_id", F.concat("header", body).alias("record"))


def export_warc(spark: SparkSession, archive: Archive, path: str) -> None:
    """Write the records as WARC files (one gzip stream a file)."""
    original_records(spark, archive).select(F.decode("record", "UTF-8").alias("value")) \
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_records(records: DataFrame) -> DataFrame:
    """(page_id, record_type, refers_to, payload) as WARC records say: only
    their bytes are used, not the archive's tables."""
    text = F.decode("record", "UTF-8")
    body = F.locate("\r\n\r\n", text) + 4
    parts = records.select(F.substring(text, F.lit(1), body).alias("header"),
                           F.substring(text, body + len(HTTP_HEADER), F.char_length(text)).alias("payload"))
    line = lambda pattern: F.regexp_extract("header", rf"\r\n{pattern}\r\n", 1)
    refers = line(r"WARC-Refers-To: <urn:page:(-?\d+)>")
    return parts.select(
        line(r"WARC-Record-ID: <urn:page:(-?\d+)>").cast("long").alias("page_id"), line(r"WARC-Type: (\w+)").alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"), F.encode("payload", "UTF-8").alias("payload"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, rebuild every WARC record from the archive, and list
    the records as read back, each with the size and SHA-1 digest of its full
    payload. A revisit's payload is that of the response it refers to."""
    archive = write_archive(read(spark, root, "pages"), shared_path(spark, "archive"))
    records = read_records(stored(original_records(spark, archive).select("record"), "records"))
    measured = records.where("record_type = 'response'").select(
        F.col("page_id").alias("holder"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"))
    return records.drop("payload").join(measured, F.coalesce("refers_to", "page_id") == F.col("holder")) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
