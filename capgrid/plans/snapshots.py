"""Wide CSV snapshots, the current-report table, and differences between snapshots."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capgrid.operators.cells import materialize, null_token, unnamed
from capgrid.operators.union import BROADCAST_NAMES, document_columns
from capgrid.plans.collect import Collection
from capgrid.plans.store import Store
from capgrid.session import cut_lineage
from capgrid.sources.delimited import data_records, header_record, split_fields

WIDE_LINEAGE = ("target", "target_ord", "row_idx")
PARTITIONS = ("source", "post_date", "cycle", "job_id")


# ----------------------------------------------------------------- wide reports


def report_layout(c: Collection, batch: tuple[str, ...] = ()) -> DataFrame:
    """Per source, and per value of the columns ``batch``: ``names``, the columns of its wide report.

    They stand in the order in which data rows first show them, by target_ord, post_date, cycle and col_pos.
    The names are data, a row for each source, and never pass through the driver. They are broadcast while all
    together are few: joined by a shuffle, all documents of one source would meet in one task.
    """
    key = [*batch, "source"]
    place = ["target_ord", "post_date", "cycle", "col_pos"]
    columns = document_columns(c.parsed, [*key, *place[:-1]]).where("rows > 0")
    first = columns.groupBy(*key, "column_name").agg(F.min(F.struct(*place)).alias("place"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "column_name")))
    layout = cut_lineage(first.groupBy(*key).agg(ordered["column_name"].alias("names")))
    total = layout.agg(F.sum(F.size("names")).alias("n")).first()["n"] or 0
    return F.broadcast(layout) if total <= BROADCAST_NAMES else layout


def _wide_documents(c: Collection, layout: DataFrame, key: list[str]) -> DataFrame:
    """Usable documents with data rows, each row's values in the order of its report's ``names``."""
    docs = c.parsed.where(F.col("parse_error").isNull() & (F.size("rows") > 0)).join(layout, key)
    docs = docs.withColumn("__at", F.transform("names", lambda n: F.array_position("header", n).cast("int")))

    def value(row: Column, at: Column) -> Column:
        found = F.try_element_at(row, F.when(at > 0, at))
        return F.when(~null_token(found), found)

    rows = F.transform("rows", lambda row: F.transform("__at", lambda at: value(row, at)))
    return docs.withColumn("wide", rows).drop("rows", "__at")


def csv_line(fields: Column) -> Column:
    """Fields separated by commas; those holding a comma, quote or line break are quoted, nulls are empty."""
    quoted = lambda f: F.when(f.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(F.transform(fields, lambda f: F.coalesce(quoted(f), f)), ",", "")


def write_report_snapshot(c: Collection, path: str, batch: tuple[str, ...] = ()) -> DataFrame:
    """Write the collection's reports as CSV files under ``path``/source=/post_date=/cycle=/job_id=.

    Returns one row per written partition with its number of data rows and columns. A partition is one file:
    the reports of one run, gas day and cycle for all targets of its source. Columns are those of all
    reports of the source, or with ``batch`` (such as the run's day) of those with the same values there.
    """
    key = [*batch, "source"]
    layout = report_layout(c, batch)
    docs = _wide_documents(c, layout, key)
    lineage = lambda at: F.array("target", F.col("target_ord").cast("string"), at.cast("string"))
    lines = F.array_join(F.transform("wide", lambda row, at: csv_line(F.concat(lineage(at), row))), "\n")
    reports = docs.select(*PARTITIONS, "names", F.struct("target_ord", "target", lines.alias("lines")).alias("report"))
    # Dealt out by file: a join by source would leave all files of a source to the task that joined them.
    files = reports.repartition(*PARTITIONS).groupBy(*PARTITIONS).agg(F.first("names").alias("names"), F.array_sort(F.collect_list("report")).alias("reports"))
    header = csv_line(F.concat(F.array(*map(F.lit, WIDE_LINEAGE)), "names"))
    files = files.select(*PARTITIONS, F.concat(header, F.lit("\n"), F.array_join("reports.lines", "\n")).alias("value"))
    files.write.partitionBy(*PARTITIONS).text(path)

    sizes = c.parsed.where(F.col("parse_error").isNull()).select(*batch, *PARTITIONS, F.size("rows").alias("rows")).where("rows > 0")
    columns = (F.first("width") + len(WIDE_LINEAGE)).alias("column_count")
    sizes = sizes.join(layout.select(*key, F.size("names").alias("width")), key)
    return sizes.groupBy(*PARTITIONS).agg(F.sum("rows").alias("row_count"), columns)


def read_snapshots(spark: SparkSession, path: str, runs: list[str] | None = None) -> DataFrame:
    """The cells of all snapshot files under ``path``, each file read under its own header.

    ``runs`` picks the folders ``run=...`` of a store that count.
    """
    folders = [path] if runs is None else [f"{path}/run={run}" for run in runs]
    files = spark.read.schema("value string, run string, source string, post_date date, cycle int, job_id string")
    files = files.option("basePath", path).text(folders, wholetext=True)
    split = split_fields(F.col("value"), ",")
    files = materialize(files.select(*PARTITIONS, header_record(split).alias("names"), data_records(split).alias("rows")), ["names", "rows"])
    rows = files.select(*PARTITIONS, "names", F.explode("rows").alias("row"))
    lineage = [F.col("row")[0].alias("target"), F.col("row")[1].cast("int").alias("target_ord"), F.col("row")[2].cast("int").alias("row_idx")]
    cells = rows.select(*PARTITIONS, *lineage, F.posexplode(F.arrays_zip("names", "row")).alias("at", "cell"))
    value = F.nullif("cell.row", F.lit("")).alias("value")
    cells = cells.where(F.col("at") >= len(WIDE_LINEAGE))
    return cells.select(*PARTITIONS, "target", "target_ord", "row_idx", F.col("cell.names").alias("column_name"), value)


@contextmanager
def _exact_names(spark: SparkSession) -> Iterator[None]:
    """Column names that differ only in case stay apart inside this block."""
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)


def write_typed_report(c: Collection, types: DataFrame, path: str) -> None:
    """One Parquet dataset per source under ``path``/source=..., a row per data row and a column per report
    column, cast to its type in ``types`` (source, column_name, inferred_type).

    Parquet files have a schema, so here the driver must know the column names.
    """
    chosen = {(r.source, r.column_name): r.inferred_type for r in types.collect()}
    layout = report_layout(c)
    rows = _wide_documents(c, layout, ["source"]).select("run_id", "source", "target", "target_ord", *PARTITIONS[1:], F.posexplode("wide").alias("row_idx", "vals"))
    with _exact_names(c.tables.spark):
        for source, names in sorted((r.source, r.names) for r in layout.collect()):
            typed = [F.col("vals")[i].try_cast(chosen[source, n]).alias(n) for i, n in enumerate(names)]
            wide = rows.where(F.col("source") == source).select(
                "run_id", *WIDE_LINEAGE, *PARTITIONS[1:], F.struct(*typed).alias("report")
            )
            wide.write.parquet(f"{path.rstrip('/')}/source={partition_value(source)}")


def partition_value(value: str) -> str:
    """Escape a value for a ``name=value`` folder name."""
    return re.sub(r"[^A-Za-z0-9._-]", lambda m: "%{:02X}".format(ord(m.group(0))), value)


# ----------------------------------------------------------------- current table

CURRENT_KEY = ["source", "target", "post_date", "cycle"]
CURRENT_COLUMNS = CURRENT_KEY + ["run_id", "response_id", "fetched_at", "row_idx", "col_pos", "column_name", "value"]


def collected_cells(c: Collection) -> DataFrame:
    """Data cells of the collection with the report response and fetch time they came from."""
    cells = c.cells_with_headers.where(F.col("row_idx").isNotNull())
    return cells.select(
        *CURRENT_KEY,
        "run_id",
        F.col("report_response_id").alias("response_id"),
        F.col("report_fetched_at").alias("fetched_at"),
        "row_idx",
        "col_pos",
        "column_name",
        "value",
    )


def collected_reports(c: Collection) -> DataFrame:
    """The parsed documents of the collection, named like its cells in :func:`collected_cells`."""
    return c.parsed.withColumnsRenamed({"report_response_id": "response_id", "report_fetched_at": "fetched_at"})


def collected_heads(c: Collection) -> DataFrame:
    """One row per collected task: its key, run and report response (header-only documents too)."""
    return c.collected_tasks().select(
        *CURRENT_KEY, "run_id", F.col("report_response_id").alias("response_id"), F.col("report_fetched_at").alias("fetched_at")
    )


HEAD_COLUMNS = CURRENT_KEY + ["run_id", "response_id", "fetched_at"]
HEADS = (
    "source string, target string, post_date date, cycle int, run_id bigint, response_id bigint, fetched_at timestamp, merge string"
)
CELLS = f"{HEADS}, row_idx int, col_pos int, column_name string, value string"


def newest_heads(heads: DataFrame) -> DataFrame:
    """Per source, target, gas day and cycle (null is a cycle), the snapshot fetched last; of equals, the largest id."""
    ck = F.coalesce(F.col("cycle"), F.lit(-(2**31)))
    best = F.max(F.struct("fetched_at", "response_id", "run_id", "cycle"))
    winners = heads.withColumn("__ck", ck).groupBy("source", "target", "post_date", "__ck").agg(best.alias("w"))
    return winners.select("source", "target", "post_date", "w.*").select(*HEAD_COLUMNS)


def newest_cells(heads: DataFrame, cells: DataFrame) -> DataFrame:
    """The cells of the snapshots that :func:`newest_heads` picks from ``heads``."""
    newest = cells.join(newest_heads(heads).select("response_id"), "response_id", "left_semi")
    return newest.dropDuplicates(["response_id", "row_idx", "col_pos"])


def merge_into(spark: SparkSession, table: str, heads: DataFrame, cells: DataFrame) -> None:
    """Merge snapshots into the current table in the folder ``table``, a :class:`Store`.

    ``heads`` name every collected snapshot, header-only ones too: a newest snapshot without cells still
    outranks an older one that is merged later. Only snapshots newer than those the table has are written, so
    the work is that of the new reports, however many the table holds, and repeating a merge adds nothing.
    The result does not depend on how snapshots are split across merges, nor on their order.
    """
    store = Store(spark, table)
    known = store.read("heads", HEADS)
    newest = newest_heads(heads.select(*HEAD_COLUMNS).unionByName(known.select(*HEAD_COLUMNS)))
    new = cut_lineage(newest.join(known.select("response_id"), "response_id", "left_anti"))
    if new.isEmpty():
        return
    run = store.new_run()
    merge = F.lit(run).alias("merge")
    store.add("heads", run, new.select(*HEAD_COLUMNS, merge))
    store.add("cells", run, newest_cells(new, cells).select(*CURRENT_COLUMNS, merge))
    store.commit(run)


def current_heads(spark: SparkSession, table: str) -> DataFrame:
    """The newest snapshot of each report in the current table, header-only ones too."""
    return newest_heads(Store(spark, table).read("heads", HEADS))


def current_cells(spark: SparkSession, table: str) -> DataFrame:
    """The cells of the newest snapshot of each report in the current table.

    Replaced snapshots stay in their files and are left out here. Of a snapshot that two merges at the same time
    have both written, one copy counts.
    """
    store = Store(spark, table)
    written = store.read("heads", HEADS).groupBy("response_id").agg(F.min("merge").alias("merge"))
    newest = current_heads(spark, table).join(written, "response_id")
    cells = store.read("cells", CELLS).join(newest.select("response_id", "merge"), ["response_id", "merge"], "left_semi")
    return cells.select(*CURRENT_COLUMNS)


# ----------------------------------------------------------------- differences


def document_record_hashes(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per usable document with ``h``: a digest per data row of its
    (column_name, value) pairs, order-free, missing-value tokens as null and Unnamed
    columns of indexed_csv left out. A header-only document has an empty ``h``."""
    docs = parsed.where(F.col("parse_error").isNull())
    pairs = F.transform(
        "rows",
        lambda r: F.array_sort(
            F.filter(
                F.transform(
                    F.arrays_zip(F.col("header").alias("n"), r.alias("v")),
                    lambda x: F.struct(x["n"].alias("n"), F.when(~null_token(x["v"]), x["v"]).alias("v")),
                ),
                lambda x: ~((F.col("exchange") == "indexed_csv") & unnamed(x["n"])),
            )
        ),
    )
    return docs.select(*keys, F.transform(pairs, lambda p: F.sha2(F.to_json(p), 256)).alias("h"))


def snapshot_diff(parsed: DataFrame) -> DataFrame:
    """Rows added and removed between consecutive parsed snapshots of a target, day and cycle.

    ``parsed`` holds usable parsed report documents with response_id, source,
    target, post_date, cycle, fetched_at and exchange. Every document takes part in
    the ordering, header-only ones (no records) included. The per-document digests
    are written once, as the ordering and both sides of the comparison read them.
    """
    keys = ["response_id", "source", "target", "post_date", "cycle", "fetched_at"]
    per_doc = cut_lineage(document_record_hashes(parsed, keys))
    hashes = per_doc.select("response_id", F.explode("h").alias("h"))
    docs = per_doc.select(*keys, F.size("h").cast("long").alias("rows"))
    counts = hashes.groupBy("response_id", "h").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("source", "target", "post_date", "cycle").orderBy("fetched_at", "response_id")
    pairs = docs.withColumn("previous_response_id", F.lag("response_id").over(w)).where(F.col("previous_response_id").isNotNull())
    cur = counts.join(pairs.select("response_id"), "response_id")
    prev = counts.withColumnRenamed("response_id", "previous_response_id").withColumnRenamed("n", "m").join(
        pairs.select("response_id", "previous_response_id"), "previous_response_id"
    ).drop("previous_response_id")
    both = cur.join(prev, ["response_id", "h"], "full_outer").fillna(0, ["n", "m"])
    sums = both.groupBy("response_id").agg(
        F.sum(F.greatest(F.col("n") - F.col("m"), F.lit(0))).cast("long").alias("rows_added"),
        F.sum(F.greatest(F.col("m") - F.col("n"), F.lit(0))).cast("long").alias("rows_removed"),
    )
    # Pairs where both documents have no records have no hash rows; they differ by nothing.
    out = pairs.join(sums, "response_id", "left")
    return out.select(
        "response_id",
        "previous_response_id",
        "source",
        "target",
        "post_date",
        "cycle",
        "rows",
        F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
        F.coalesce("rows_removed", F.lit(0)).cast("long").alias("rows_removed"),
    )
