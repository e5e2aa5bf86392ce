"""Report documents of the archive, parsed by their site's format into cells.

Report responses are routed by the exchange of their target: comma-separated for
``session_csv`` and ``indexed_csv``, tab-separated for ``form_tsv``, XLSX for
``form_xlsx``. Each document is parsed on its own, under its own header, so two
documents never align columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.functions.udfs import decode_text, workbook_grid
from capgrid.operators.cells import document_cells, drop_unnamed_columns, materialize, normalize_nulls, unnamed, with_named_columns
from capgrid.sources.archive import Tables, good
from capgrid.sources.delimited import data_records, delimited_error, header_record, split_fields
from capgrid.sources.workbook import HEADER_ROW, MIN_ROWS, detail_rows, grid_width, info_names, info_values

CSV_EXCHANGES = ("session_csv", "indexed_csv")
TSV_EXCHANGES = ("form_tsv",)
XLSX_EXCHANGES = ("form_xlsx",)
ALL_EXCHANGES = CSV_EXCHANGES + TSV_EXCHANGES + XLSX_EXCHANGES

PARSED_EXTRA = ("sheets", "n_rows", "width")


def good_responses(tables: Tables, kind: str, exchanges=ALL_EXCHANGES) -> DataFrame:
    """Good responses of one kind (copies once) with their target's exchange and order,
    body included: the input of every parser."""
    rows = tables.responses.where(F.col("kind") == kind).withColumn("body_bytes", F.octet_length("body"))
    rows = rows.where(good()).dropDuplicates(["response_id"])
    return rows.join(tables.hosts(), ["source", "target"]).where(F.col("exchange").isin(*exchanges))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parsed-document form of report documents of any exchange.

    ``docs`` needs ``exchange``, ``body`` and ``encoding``; all other columns pass
    through. One projection serves every format: each row takes the branch of its
    exchange, and the Python helpers (charset decoding, workbook reading) get the
    body only of rows of their format, so the input is read once and never split
    into per-format plans.
    """
    ex = F.col("exchange")
    tsv = ex.isin(*TSV_EXCHANGES)
    delim = ex.isin(*CSV_EXCHANGES) | tsv
    xlsx = ex.isin(*XLSX_EXCHANGES)
    d = docs.withColumn("__text", decode_text(F.when(delim, F.col("body")), F.col("encoding")))
    d = d.withColumn("__g", workbook_grid(F.when(xlsx, F.col("body")))).drop("body")
    d = d.withColumn(
        "__split", F.when(tsv, split_fields(F.col("__text"), "\t")).when(delim, split_fields(F.col("__text"), ","))
    ).drop("__text")
    d = materialize(d, ["__split", "__g"])
    d = d.withColumn("__grid", F.col("__g.rows"))
    d = d.withColumn("__info_names", info_names(F.col("__grid")))
    d = d.withColumn("__info_values", info_values(F.col("__grid"), F.col("__info_names")))
    split, grid = F.col("__split"), F.col("__grid")
    raw_header = F.when(delim, header_record(split)).otherwise(
        F.concat("__info_names", F.coalesce(F.try_element_at(grid, F.lit(HEADER_ROW + 1)), F.array().cast("array<string>")))
    )
    d = with_named_columns(d.withColumn("__raw_header", raw_header), "__raw_header", "header")
    d = d.withColumn(
        "rows",
        F.when(delim, data_records(split)).otherwise(F.transform(detail_rows(grid), lambda r: F.concat(F.col("__info_values"), r))),
    )
    n_rows = F.when(xlsx, F.size(grid))
    error = F.when(delim, delimited_error(split, F.col("header"), F.col("rows"))).otherwise(
        F.when(F.col("__g.error").isNotNull(), F.lit("bad_workbook")).when(F.size(grid) < MIN_ROWS, F.lit("short_sheet"))
    )
    d = (
        d.withColumn("parse_error", error)
        .withColumn("sheets", F.col("__g.sheets"))
        .withColumn("n_rows", n_rows)
        .withColumn("width", F.when(xlsx, grid_width(grid)))
    )
    d = d.drop("__split", "__g", "__grid", "__info_names", "__info_values", "__raw_header")
    return materialize(d, ["header", "rows", "parse_error", *PARSED_EXTRA])


def usable_cells(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Cells of usable documents (header rows included), Unnamed columns dropped for
    ``indexed_csv``, missing-value tokens as null. ``keys`` must include ``exchange``."""
    cells = document_cells(parsed.where(F.col("parse_error").isNull()), keys)
    cells = cells.where(~((F.col("exchange") == "indexed_csv") & unnamed(F.col("column_name"))))
    return normalize_nulls(cells)


def header_sizes(parsed: DataFrame) -> DataFrame:
    """Number of data rows and of header names per usable document (after dropping
    Unnamed columns for ``indexed_csv``)."""
    kept = F.when(
        F.col("exchange") == "indexed_csv", F.filter("header", lambda n: ~unnamed(n))
    ).otherwise(F.col("header"))
    return parsed.where(F.col("parse_error").isNull()).withColumn("n_data_rows", F.size("rows")).withColumn(
        "n_columns", F.size(kept)
    )


# ----------------------------------------------------------------- per-format scans

CELL_COLUMNS = ("response_id", "row_idx", "col_pos", "column_name", "value")


def _scan(tables: Tables, exchanges) -> DataFrame:
    docs = good_responses(tables, "report", exchanges).select("response_id", "exchange", "body", "encoding")
    return parse_documents(docs)


def scan_reports(tables: Tables, exchanges: tuple[str, ...], path: str) -> DataFrame:
    """Cells of every good report of ``exchanges``, values as written.

    Documents are parsed once, into ``path``/parsed; those that cannot be used go to ``path``/failures.
    """
    _scan(tables, exchanges).write.parquet(f"{path}/parsed")
    parsed = tables.spark.read.parquet(f"{path}/parsed")
    failed = parsed.where(F.col("parse_error").isNotNull())
    failed.select("response_id", "exchange", F.col("parse_error").alias("reason")).write.parquet(f"{path}/failures")
    return document_cells(parsed.where(F.col("parse_error").isNull()), ["response_id"]).select(*CELL_COLUMNS)


def parse_failures_by_format(tables: Tables) -> DataFrame:
    """Good report responses that cannot be parsed: how many per exchange, reason and day of fetching,
    and from which hosts, so that a site's change of format shows on its first day."""
    docs = good_responses(tables, "report").select("response_id", "exchange", "host", "fetched_at", "body", "encoding")
    failed = parse_documents(docs).where(F.col("parse_error").isNotNull())
    day = F.to_date("fetched_at").alias("day")
    return failed.groupBy("exchange", F.col("parse_error").alias("reason"), day).agg(
        F.count("*").alias("documents"), F.array_sort(F.collect_set("host")).alias("hosts")
    )


def drop_unnamed_indexed(tables: Tables) -> DataFrame:
    """Cells of indexed_csv reports without columns whose name starts with 'Unnamed'."""
    parsed = _scan(tables, ("indexed_csv",))
    cells = document_cells(parsed.where(F.col("parse_error").isNull()), ["response_id"])
    return drop_unnamed_columns(cells).select(*CELL_COLUMNS)


def normalized_delimited_cells(tables: Tables) -> DataFrame:
    """Cells of all CSV and TSV reports with missing-value tokens as null."""
    parsed = _scan(tables, CSV_EXCHANGES + TSV_EXCHANGES)
    cells = document_cells(parsed.where(F.col("parse_error").isNull()), ["response_id"])
    return normalize_nulls(cells).select(*CELL_COLUMNS)


def report_cells_by_response(tables: Tables, exchanges=ALL_EXCHANGES) -> tuple[DataFrame, DataFrame]:
    """Every good report response parsed alone by its exchange: (cells, failures).

    Cells carry the response's lineage; header rows are included (row_idx null).
    """
    keys = ["response_id", "run_id", "source", "target", "target_ord", "exchange", "post_date", "cycle", "attempt", "fetched_at"]
    docs = good_responses(tables, "report", exchanges).select(*keys, "body", "encoding")
    parsed = parse_documents(docs)
    cells = usable_cells(parsed, keys)
    failures = parsed.where(F.col("parse_error").isNotNull()).select(*keys, F.col("parse_error").alias("reason"))
    return cells, failures
