"""Text responses: decoding by declared charset and byte-validity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.functions.udfs import decode_counted, text_validity
from capgrid.sources.archive import Tables, good


def good_text_responses(tables: Tables) -> DataFrame:
    """Good responses whose content type starts with ``text/`` (copies once)."""
    rows = tables.responses.where(F.lower(F.col("content_type")).startswith("text/"))
    rows = rows.withColumn("body_bytes", F.octet_length("body")).where(good())
    return rows.dropDuplicates(["response_id"])


def decode_bodies(tables: Tables) -> DataFrame:
    """Every good text body decoded, with the number of replacement characters added."""
    docs = good_text_responses(tables).select("response_id", "encoding", decode_counted("body", "encoding").alias("d"))
    return docs.select("response_id", "encoding", F.col("d.text").alias("text"), F.col("d.replaced").alias("replaced"))


def invalid_text_documents(tables: Tables) -> DataFrame:
    """Good text bodies that are invalid in their declared charset or as UTF-8."""
    docs = good_text_responses(tables).select(
        "response_id", "source", "target", "encoding", text_validity("body", "encoding").alias("v")
    )
    docs = docs.select("response_id", "source", "target", "encoding", "v.valid_declared", "v.valid_utf8")
    return docs.where(~F.col("valid_declared") | ~F.col("valid_utf8"))
