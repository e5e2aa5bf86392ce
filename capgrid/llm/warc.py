"""Content-addressed WARC archive: every payload is stored once, every record's exact header apart.

An archive is a folder with two tables. ``payloads`` holds each different payload under its SHA-256.
``headers`` holds, per record, the WARC and HTTP header text as it stands in a WARC file and the
payload's SHA-256. Whole records come back through a join of the two, in which every payload is
checked against its address.

Of records with the same payload, the one with the largest ``page_id`` is the ``response``; the
others are ``revisit`` records that refer to it. Rows that repeat its ``page_id`` are responses too;
a null ``page_id`` is the smallest. A null ``html`` is an empty payload.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
RECORD_END = BREAK * 2
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests are written: four digits for each 20 bits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def _header(pages: DataFrame, written: datetime) -> Column:
    """The record's header text, up to where the payload starts."""
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    revisit = F.col("record_type") == "revisit"
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(BREAK * 2),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    one_line_url = F.regexp_replace("url", r"[\r\n]+", "%0D%0A")
    lines = F.concat_ws(
        BREAK,
        F.lit("WARC/1.1"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", F.lit(written.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        line("WARC-Target-URI", one_line_url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, line("WARC-Refers-To", urn(F.col("original")))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        line("Content-Length", length.cast("string")),
    )
    return F.concat(lines, F.lit(BREAK * 2), http)


def write_archive(pages: DataFrame, path: str, revisit_from_bytes: int = 0, written: datetime | None = None) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Payloads smaller than ``revisit_from_bytes`` are always responses.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"))
    records = records.withColumn("address", F.sha2("payload", 256))
    payloads = records.groupBy("address").agg(F.max("page_id").alias("original"), F.first("payload").alias("payload"))
    payloads.write.parquet(f"{path}/payloads")
    stored = spark.read.schema(payloads.schema).parquet(f"{path}/payloads").select("address", "original")
    known = records.select(
        "page_id",
        "url",
        "address",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    ).join(stored, "address")
    response = F.col("page_id").eqNullSafe(F.col("original")) | (F.col("payload_bytes") < revisit_from_bytes)
    known = known.withColumn("record_type", F.when(response, "response").otherwise("revisit"))
    header = _header(known, written or datetime.now(UTC))
    known.select(header.alias("header"), "address").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, rebuilt: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` and ``payload_bytes`` of the full payload, ``payload``, and ``record``, the
    bytes of the record in a WARC file without its end mark.
    """
    payloads = spark.read.schema("address string, payload binary").parquet(f"{path}/payloads")
    damaged = F.raise_error(F.concat(F.lit("payload differs from its address "), F.col("address")))
    checked = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(damaged)
    payloads = payloads.select("address", checked.alias("payload")).select(
        "address",
        "payload",
        base32_sha1(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )
    headers = spark.read.schema("header string, address string").parquet(f"{path}/headers")
    # only \n ends a line: an address may hold other characters that count as line ends elsewhere
    field = lambda name, pattern=r"([^\r\n]*)": F.regexp_extract("header", rf"(?md)^{name}: {pattern}\r?$", 1)
    page = lambda name: field(name, "<urn:page:(-?[0-9]*)>").try_cast("bigint")
    own_payload = F.when(field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(payloads, "address").select(
        page("WARC-Record-ID").alias("page_id"),
        F.nullif(field("WARC-Target-URI"), F.lit("")).alias("url"),
        field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        "payload",
        F.concat(F.col("header").cast("binary"), own_payload).alias("record"),
    )


def export_warc(archive: DataFrame, path: str) -> None:
    """Write the records of :func:`read_archive` as plain WARC files, one per partition."""
    archive.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).text(path)
