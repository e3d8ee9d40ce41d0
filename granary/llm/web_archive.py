"""A content-addressed archive of web pages in WARC records.

``payloads`` holds every distinct payload once, under its SHA-256.
``records`` holds the exact header block of every record and the SHA-256 of
its payload.  A join of the two gives back each record byte for byte; only
the first table grows with new content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.staging import Stage
from granary.sources.files import read_source

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"
# Payloads of fewer bytes are always kept in full.
REVISIT_FROM_BYTES = 0
FETCH_DATE = "1970-01-01T00:00:00Z"


@dataclass
class WebArchive:
    payloads: Stage
    records: Stage


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    # 5 hexadecimal digits are 20 bits and so 4 base-32 digits.
    groups = [F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(g, s).bitwiseAND(31) + 1, F.lit(1))
                      for g in groups for s in (15, 10, 5, 0)])


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("unknown")), F.lit(">"))


def write_archive(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                  revisit_from: int = REVISIT_FROM_BYTES) -> WebArchive:
    """Archive one record per row.

    The payload is the page's HTML in UTF-8; null counts as empty.  Of equal
    payloads with ``revisit_from`` bytes or more, the row with the largest key
    becomes a response and the others revisit it; shorter ones are all
    responses.  A null key loses to any other, rows that repeat the largest
    key are all responses.  Line breaks in a URL are written as ``%0D`` and
    ``%0A``.
    """
    target = F.replace(F.replace(F.coalesce(F.col(url).cast("string"), F.lit("")), F.lit("\r"), F.lit("%0D")),
                       F.lit("\n"), F.lit("%0A"))
    rows = pages.select(F.col(key).cast("bigint").alias("page_id"), target.alias("url"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha256", F.sha2("payload", 256))
    stored = (rows.groupBy("sha256").agg(F.max("page_id").alias("response_id"), F.min("payload").alias("payload"),
                                         F.max("payload").alias("other"))
                  .select("sha256", "response_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                          base32_sha1(F.col("payload")).alias("sha1"),
                          # One digest must stand for one payload.
                          F.when(F.col("payload") == F.col("other"), F.col("payload"))
                           .otherwise(F.raise_error(F.lit("two payloads share a SHA-256"))).alias("payload")))
    payloads = Stage(stored, "warc-payloads")

    facts = payloads.table.select("sha256", "response_id", "payload_bytes", "sha1")
    is_revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("response_id")) & (F.col("payload_bytes") >= revisit_from),
                            F.lit(False))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.lit(FETCH_DATE)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(is_revisit, F.concat(
            _line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            _line("WARC-Refers-To", _record_id(F.col("response_id"))))).otherwise(""),
        _line("Content-Length", F.when(is_revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit(CRLF))
    records = rows.select("page_id", "url", "sha256").join(facts, "sha256").select("sha256", header.alias("header"))
    return WebArchive(payloads, Stage(records, "warc-records"))


def header_value(name: str) -> Column:
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def record_facts(archive: WebArchive) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per
    record: headers as archived, size and digest of the stored payload."""
    payloads = archive.payloads.table.select("sha256", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                                             base32_sha1(F.col("payload")).alias("payload_digest"))

    def page(name: str) -> Column:
        return F.regexp_extract(header_value(name), r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    return archive.records.table.join(payloads, "sha256").select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        header_value("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def full_records(archive: WebArchive) -> DataFrame:
    """``(record)``: every record's original bytes.  A revisit has no body."""
    body = F.when(header_value("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return archive.records.table.join(archive.payloads.table.select("sha256", "payload"), "sha256").select(
        F.concat(F.col("header").cast("binary"), body, F.lit(CRLF * 2).cast("binary")).alias("record"))


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """All pages written to an archive, and what the archive says of them."""
    return record_facts(write_archive(read_source(spark, sf_dir, "pages")))
