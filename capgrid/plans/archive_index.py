"""A lasting index of the response archive: each response's length, digest and number of data rows.

Jobs that only need to know whether a body is empty read the index and not the bodies. A refresh reads the
files that hold responses it has not seen, and parses each content once, for good: a report with the same
bytes, format and encoding as an earlier one is that one's parsed document.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.operators.reports import ALL_EXCHANGES, parse_documents
from capgrid.operators.union import filled_cells
from capgrid.plans.store import Store
from capgrid.session import write_once
from capgrid.sources.archive import Tables, good

INDEX = "response_id bigint, body_bytes bigint, body_sha256 string, content string, data_rows bigint"
DOCUMENTS = (
    "content string, header array<string>, rows array<array<string>>, parse_error string, sheets int, n_rows int, width int, "
    "filled array<bigint>"
)


def with_index(tables: Tables, path: str) -> Tables:
    """``tables`` with the index at ``path``, brought up to date, and the parsed documents that it keeps."""
    index = refresh_index(tables, path)
    return replace(tables, index=index, documents=Store(tables.spark, path).read("documents", DOCUMENTS))


def refresh_index(tables: Tables, path: str) -> DataFrame:
    """Take in the responses that the index at ``path`` lacks, and return all of it.

    ``body_bytes`` and ``body_sha256`` are null for null bodies. ``data_rows`` is null for responses that are no
    report, failed or cannot be parsed. ``content`` names what a good report holds.
    """
    store = Store(tables.spark, path)
    index = store.read("responses", INDEX)
    seen = index.select("response_id")
    found = tables.responses.select("response_id", F.col("_metadata.file_path").alias("file"))
    files = [row.file for row in found.join(seen, "response_id", "left_anti").select("file").distinct().collect()]
    if files:
        # only files with new responses are opened for their bodies
        rows = tables.spark.read.schema(tables.responses.schema).parquet(*files) if store.runs() else tables.responses
        _take_in(store, tables, rows.join(seen, "response_id", "left_anti"))
    return store.read("responses", INDEX)


def _take_in(store: Store, tables: Tables, rows: DataFrame) -> None:
    exchange = tables.hosts().select("source", "target", "exchange")
    digest, length = F.sha2("body", 256), F.octet_length("body").cast("bigint")
    measured = rows.withColumns({"body_sha256": digest, "body_bytes": length}).drop("body").dropDuplicates(["response_id"])
    measured = measured.join(exchange, ["source", "target"], "left")
    report = (F.col("kind") == "report") & good() & F.col("exchange").isin(*ALL_EXCHANGES)
    content = F.concat_ws(" ", "body_sha256", "exchange", F.coalesce("encoding", F.lit("")))
    measured = measured.select("response_id", "body_bytes", "body_sha256", F.when(report, content).alias("content"))
    measured = write_once(measured, "measured-responses")

    documents = store.read("documents", DOCUMENTS)
    known = documents.select("content", "parse_error", F.size("rows").alias("n"))
    unknown = measured.where(F.col("content").isNotNull()).join(known, "content", "left_anti")
    first = unknown.groupBy("content").agg(F.min("response_id").alias("response_id"))
    docs = rows.join(first, "response_id").dropDuplicates(["response_id"]).join(exchange, ["source", "target"])
    parsed = parse_documents(docs.select("content", "exchange", "encoding", "body"))
    parsed = parsed.withColumn("filled", filled_cells(F.col("header"), F.col("rows")))
    run = store.new_run()
    store.add("documents", run, parsed.select([column.split()[0] for column in DOCUMENTS.split(", ")]))
    new = tables.spark.read.schema(DOCUMENTS).parquet(store.folder("documents", run))
    known = known.unionByName(new.select("content", "parse_error", F.size("rows").alias("n")))
    known = known.select("content", F.when(F.col("parse_error").isNull(), F.col("n")).cast("bigint").alias("data_rows"))
    columns = [column.split()[0] for column in INDEX.split(", ")]
    store.add("responses", run, measured.join(known, "content", "left").select(columns))
    store.commit(run)
