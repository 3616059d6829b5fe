"""A content-addressed web archive: exact record headers, and every payload once.

The archive is a folder with two tables.  ``headers`` holds the exact header
block of each WARC record; ``payloads`` holds each distinct payload once under
its SHA-256 digest.  Reading joins the two by digest and gives back the
original records; ``write_warc_files`` turns them into standard WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.session import materialize

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are always kept as full responses.
MIN_REVISIT_BYTES = 100


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to ``path``.

    The payload is the html in UTF-8; null counts as empty.  Of the records
    with equal payloads of at least ``min_revisit_bytes`` bytes, that with the
    smallest page_id is a response and the others revisit it; rows that repeat
    that page_id are responses too.  ``date`` is the capture time in every
    header, such as ``2024-05-01T00:00:00Z``.  Control characters in a url are
    left out of its header; a null url gives a record without target.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"\p{Cntrl}", "").alias("url"),
                        payload.alias("payload"), F.octet_length(payload).alias("bytes"),
                        F.sha2(payload, 256).alias("digest"))
    # Written first, so that Spark knows its size and shuffles no payload if few are repeated.
    repeated = materialize(rows.groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("first"))
                           .where("n > 1").select("digest", "first"), "repeated_payloads")

    revisit = (F.col("bytes") >= min_revisit_bytes) & (F.col("page_id") != F.col("first"))
    kind = F.when(revisit, "revisit").otherwise("response")
    header = F.concat(
        F.lit("WARC/1.1" + END), _header("WARC-Type", kind), _header("WARC-Record-ID", _record_id(F.col("page_id"))),
        _header("WARC-Date", F.lit(date)), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("first")))),
        _header("Content-Type", F.lit("text/html")),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")), F.lit(END))
    (rows.select("page_id", "url", "bytes", "digest").join(repeated, "digest", "left")
     .select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/headers"))

    once = rows.select("digest", "payload").join(repeated, "digest", "left_anti")
    copies = (rows.select("digest", "payload").join(repeated.select("digest"), "digest")
              .groupBy("digest").agg(F.first("payload").alias("payload")))
    once.union(copies).write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``page_id``, ``header`` and full ``payload``.

    A revisit comes with the payload it refers to.  Each payload is checked
    against the digest it is stored under; a damaged one fails the job.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    return (spark.read.parquet(f"{path}/headers").join(stored, "digest")
            .select("page_id", "header", sound.alias("payload")))


def header_value(name: str, header: str = "header") -> Column:
    """The value of a named header line, null where there is none."""
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files: header, payload and an empty line each."""
    block = F.when(header_value("WARC-Type") == "revisit", "").otherwise(F.col("payload"))
    (records.select(F.concat("header", block).alias("value")).write
     .option("lineSep", END + END).option("compression", "gzip").text(path))


def describe_records(records: DataFrame) -> DataFrame:
    """Size and digest of each record's payload, its type, and the page it refers to."""
    page = F.regexp_extract(header_value("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1)
    return records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_extract(header_value("WARC-Payload-Digest"), "sha256:(.*)", 1).alias("payload_digest"),
        header_value("WARC-Type").alias("record_type"),
        F.when(page != "", page).cast("long").alias("refers_to"),
        header_value("WARC-Target-URI").alias("target"))
