"""Ready-to-run jobs: each takes a session and a folder of input tables and returns a DataFrame.

These are the entry points a scheduler calls; each reads the four input tables
(``runs``, ``pipelines``, ``cycle_codes``, ``responses``) from ``root`` and runs
one job over all of them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capgrid.operators import archive_stats, capacity, cells, postings, reports, runs, text, union
from capgrid.plans import coverage, drift, recovery, snapshots
from capgrid.plans.archive_index import refresh_index, with_index
from capgrid.session import configure, new_output_dir, write_once
from capgrid.streaming import archive_stream, current_capacity
from capgrid.plans.collect import TASK_KEY, Collection, backfill_collection
from capgrid.plans.store import Store
from capgrid.functions.udfs import FORM_STATE_IDS
from capgrid.sources import markup, workbook
from capgrid.sources.archive import Tables, read_table

# A page or workbook takes many times its size in a Python parser, which holds a whole batch of them.
DOCUMENTS_PER_BATCH = 32


def _t(spark: SparkSession, root: str, index: str | None = None) -> Tables:
    """The tables; with ``index``, the folder of a lasting archive index, which is brought up to date first."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_PER_BATCH)
    t = Tables.load(spark, root)
    return t if index is None else with_index(t, index)


# ----------------------------------------------------------------- runs and tasks


def resolve_run_defaults(spark: SparkSession, root: str) -> DataFrame:
    return runs.resolve_run_defaults(_t(spark, root))


def resolve_cycle(spark: SparkSession, root: str) -> DataFrame:
    return runs.resolve_cycle(_t(spark, root))


def expand_targets(spark: SparkSession, root: str) -> DataFrame:
    return runs.expand_targets(_t(spark, root))


def backfill_dates(spark: SparkSession, root: str) -> DataFrame:
    return runs.backfill_dates(_t(spark, root))


def build_requests(spark: SparkSession, root: str) -> DataFrame:
    return runs.build_requests(_t(spark, root))


def format_request_dates(spark: SparkSession, root: str) -> DataFrame:
    return runs.format_request_dates(_t(spark, root))


def unknown_cycle_runs(spark: SparkSession, root: str) -> DataFrame:
    return runs.unknown_cycle_runs(_t(spark, root))


def invalid_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected runs. The others, resolved, go to ``out``/accepted, for a collection without rejected ones."""
    t = _t(spark, root)
    runs.accepted_runs(t).write.parquet(f"{out or new_output_dir(spark, 'run-checks')}/accepted")
    return runs.invalid_runs(t)


def duplicate_runs(spark: SparkSession, root: str) -> DataFrame:
    return runs.duplicate_runs(_t(spark, root))


# ----------------------------------------------------------------- archive health


def status_by_host(spark: SparkSession, root: str) -> DataFrame:
    return archive_stats.status_by_host(_t(spark, root))


def request_load_per_host(spark: SparkSession, root: str) -> DataFrame:
    return archive_stats.request_load_per_host(_t(spark, root))


def refresh_archive_index(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Length, digest and data rows of every archived response, from the index in the folder ``index``."""
    found = refresh_index(_t(spark, root), index or new_output_dir(spark, "archive-index"))
    return found.select("response_id", "body_bytes", "body_sha256", "data_rows")


def latest_response_per_task(spark: SparkSession, root: str) -> DataFrame:
    return archive_stats.latest_response_per_task(_t(spark, root))


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return archive_stats.retry_outcomes(_t(spark, root))


def duplicate_responses(spark: SparkSession, root: str) -> DataFrame:
    return archive_stats.duplicate_responses(_t(spark, root))


def document_size_profile(spark: SparkSession, root: str) -> DataFrame:
    return archive_stats.document_size_profile(_t(spark, root))


def approx_body_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return archive_stats.approx_body_size_quantiles(_t(spark, root))


def late_archived_responses(spark: SparkSession, root: str) -> DataFrame:
    return archive_stats.late_archived_responses(_t(spark, root))


def fetch_lag_by_source(spark: SparkSession, root: str) -> DataFrame:
    return archive_stats.fetch_lag_by_source(_t(spark, root))


def unchanged_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return archive_stats.unchanged_snapshots(_t(spark, root))


# ----------------------------------------------------------------- parsing scans

# Reports that cannot be parsed go to ``out``/failures with the reason, beside the parsed ones.


def scan_csv_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.scan_reports(_t(spark, root), reports.CSV_EXCHANGES, out or new_output_dir(spark, "csv-scan"))


def scan_tsv_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.scan_reports(_t(spark, root), reports.TSV_EXCHANGES, out or new_output_dir(spark, "tsv-scan"))


def drop_unnamed_columns(spark: SparkSession, root: str) -> DataFrame:
    return reports.drop_unnamed_indexed(_t(spark, root))


def normalize_nulls(spark: SparkSession, root: str) -> DataFrame:
    return reports.normalized_delimited_cells(_t(spark, root))


def _workbooks(spark, root):
    t = _t(spark, root)
    docs = reports.good_responses(t, "report", reports.XLSX_EXCHANGES).select(
        "response_id", "target", "post_date", "body"
    )
    return workbook.read_grids_materialized(docs)


def _read_workbooks(spark: SparkSession, root: str, out: str | None) -> DataFrame:
    """Workbooks read once and written to ``out``/grids; the unusable ones also to ``out``/failures."""
    path = out or new_output_dir(spark, "workbooks")
    _workbooks(spark, root).write.parquet(f"{path}/grids")
    grids = spark.read.parquet(f"{path}/grids")
    workbook.unusable(grids, ["response_id"]).write.parquet(f"{path}/failures")
    return grids


def scan_xlsx_grid(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return workbook.grid_cells(_read_workbooks(spark, root, out), ["response_id"])


def extract_report_detail(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return workbook.detail_block(_read_workbooks(spark, root, out), ["response_id"])


def extract_report_info(spark: SparkSession, root: str) -> DataFrame:
    return workbook.info_record(_workbooks(spark, root), ["response_id"])


def attach_report_info(spark: SparkSession, root: str) -> DataFrame:
    flat = workbook.flatten_workbooks(_workbooks(spark, root))
    return cells.document_cells(flat.where(F.col("parse_error").isNull()), ["response_id"]).where(
        F.col("row_idx").isNotNull()
    ).select(*reports.CELL_COLUMNS)


def workbook_shapes(spark: SparkSession, root: str) -> DataFrame:
    g = workbook.grid_shape(_workbooks(spark, root)).where(F.col("workbook_error").isNull())
    return g.select(
        "response_id",
        "target",
        "post_date",
        F.col("n_rows").cast("int").alias("rows"),
        F.col("width").cast("int").alias("width"),
        F.col("sheets").cast("int").alias("sheets"),
        F.greatest(F.col("n_rows") - 8, F.lit(0)).cast("int").alias("detail_rows"),
        (F.col("n_rows") >= workbook.MIN_ROWS).alias("usable"),
    )


def extract_anchors(spark: SparkSession, root: str) -> DataFrame:
    return postings.extract_anchors(_t(spark, root))


def _form_pages(spark, root):
    t = _t(spark, root)
    pages = reports.good_responses(t, "page", reports.XLSX_EXCHANGES).select(
        "response_id", "run_id", "target", "post_date", "body", "encoding"
    )
    return markup.page_inputs(pages, ["response_id", "run_id", "target", "post_date"])


def extract_form_state(spark: SparkSession, root: str) -> DataFrame:
    state = markup.form_state(_form_pages(spark, root), ["response_id"])
    return state.select("response_id", "input_id", "found", "value")


def form_state_gaps(spark: SparkSession, root: str) -> DataFrame:
    pages = _form_pages(spark, root)
    ids = F.array(*[F.lit(i) for i in FORM_STATE_IDS])

    def copies(i):
        return F.size(F.filter("inputs", lambda x: x["input_id"] == i))

    out = pages.select(
        "response_id",
        "run_id",
        "target",
        "post_date",
        F.filter(ids, lambda i: copies(i) == 0).alias("missing"),
        F.filter(ids, lambda i: copies(i) >= 2).alias("repeated"),
    )
    return out.where((F.size("missing") > 0) | (F.size("repeated") > 0))


def posting_index_catalog(spark: SparkSession, root: str) -> DataFrame:
    return postings.posting_index_catalog(_t(spark, root))


def posting_revisions(spark: SparkSession, root: str) -> DataFrame:
    return postings.posting_revisions(_t(spark, root))


def uncollected_postings(spark: SparkSession, root: str) -> DataFrame:
    return postings.uncollected_postings(_t(spark, root))


def decode_bodies(spark: SparkSession, root: str) -> DataFrame:
    return text.decode_bodies(_t(spark, root))


def invalid_text_documents(spark: SparkSession, root: str) -> DataFrame:
    return text.invalid_text_documents(_t(spark, root))


# ----------------------------------------------------------------- collection


# With ``index``, the folder of a lasting archive index, these jobs learn from it which bodies are empty, and read
# reports that were parsed before from there.


def _collection(spark: SparkSession, root: str, exchanges=reports.ALL_EXCHANGES, index: str | None = None) -> Collection:
    return Collection.of(_t(spark, root, index), exchanges)


def _collection_read_twice(spark: SparkSession, root: str) -> Collection:
    """The collection with its parsed documents written once, for jobs that read them twice."""
    return _collection(spark, root).keep_parsed()


def fetch_documents(spark: SparkSession, root: str) -> DataFrame:
    return _collection(spark, root).fetched_documents()


def split_failures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tasks with a failed fetch. The tasks without one go to ``out``/good_tasks, with their responses' ids."""
    c = _collection(spark, root)
    c.good_steps().write.parquet(f"{out or new_output_dir(spark, 'fetches')}/good_tasks")
    return c.step_failures()


def _indexed(spark, root, index):
    c = _collection(spark, root, ("indexed_csv",), index)
    asking = c.steps.where(F.col("cycle_name").isNotNull() & F.col("page_reason").isNull()).select(
        *TASK_KEY, "cycle", F.col("p_response_id").alias("page_response_id"), "request_date", "cycle_name"
    )
    return c, postings.match_postings(asking, c.index_anchors)


def match_postings(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    _, matches = _indexed(spark, root, index)
    return matches.select("run_id", "target", "post_date", "cycle", "pos", "href", "text")


def first_posting(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    _, matches = _indexed(spark, root, index)
    best = F.min_by(F.struct("cycle", "pos", "href"), F.col("pos"))
    return matches.groupBy(*TASK_KEY).agg(best.alias("m")).select(*TASK_KEY, "m.cycle", "m.pos", "m.href")


def extract_sequence_number(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    return first_posting(spark, root, index).select(*TASK_KEY, postings.sequence_number(F.col("href")).alias("seq"))


def union_reports(spark: SparkSession, root: str) -> DataFrame:
    c = _collection_read_twice(spark, root)
    layout = union.union_layout(c.cells_with_headers)
    rows = union.union_rows(c.parsed, layout, ["run_id", "source", "target", "post_date"])
    return rows.select("run_id", "source", "target", "post_date", "row_idx", "col_order", "column_name", "value")


def column_counts(spark: SparkSession, root: str) -> DataFrame:
    c = _collection_read_twice(spark, root)
    return union.column_counts(c.parsed)


def report_value_types_by_day(spark: SparkSession, root: str) -> DataFrame:
    return union.value_types_by_day(_collection(spark, root).cells_with_headers)


def type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return union.type_conflicts(_collection(spark, root).cells_with_headers, TASK_KEY)


def case_colliding_columns(spark: SparkSession, root: str) -> DataFrame:
    c = _collection(spark, root)
    return union.case_colliding_columns(union.union_columns(c.cells_with_headers))


def _union_values(spark, root):
    c = _collection_read_twice(spark, root)
    layout = union.union_layout(c.cells_with_headers)
    return union.union_rows(c.parsed, layout, ["run_id", "source", "target", "post_date"])


def column_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return union.column_distinct_counts(_union_values(spark, root))


def approx_distinct_column_values(spark: SparkSession, root: str) -> DataFrame:
    return union.approx_distinct_column_values(_union_values(spark, root))


def report_long_cells(spark: SparkSession, root: str) -> DataFrame:
    cells_df = _collection(spark, root).report()
    length = F.char_length("value")
    brk = F.col("value").contains("\n") | F.col("value").contains("\r")
    return cells_df.where((length > 255) | brk).select(
        "run_id", "target", "post_date", "row_idx", "col_pos", "column_name", length.cast("int").alias("length"), brk.alias("has_break")
    )


def report_rows_per_document(spark: SparkSession, root: str) -> DataFrame:
    sizes = _collection(spark, root).document_sizes()
    return sizes.select(
        "run_id", "source", "target", "post_date", "cycle",
        F.col("n_data_rows").cast("long").alias("rows"), F.col("n_columns").cast("int").alias("columns"),
    )


def underfilled_reports(spark: SparkSession, root: str) -> DataFrame:
    return coverage.underfilled_reports(report_rows_per_document(spark, root))


def parse_failures_by_format(spark: SparkSession, root: str) -> DataFrame:
    return reports.parse_failures_by_format(_t(spark, root))


def _layouts(spark, root):
    t = _t(spark, root)
    docs = reports.good_responses(t, "report").select(
        "response_id", "source", "target", "exchange", "post_date", "body", "encoding"
    )
    return reports.parse_documents(docs).where(F.col("parse_error").isNull())


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    docs = _layouts(spark, root)
    return docs.groupBy("source", "target", F.col("header").alias("layout")).agg(
        F.count_distinct("response_id").alias("documents"),
        F.min("post_date").alias("first_day"),
        F.max("post_date").alias("last_day"),
    )


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.schema_drift(_layouts(spark, root))


def coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    return coverage.coverage_by_day(_collection(spark, root))


def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return coverage.failure_summary(_collection(spark, root))


def missing_tasks(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    return coverage.missing_tasks(_t(spark, root, index))


def resume_interrupted_backfill(spark: SparkSession, root: str) -> DataFrame:
    return coverage.resume_interrupted_backfill(_t(spark, root))


def quarantine_bad_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected report responses. The clean ones go to ``out``/clean, without their bodies."""
    path = f"{out or new_output_dir(spark, 'quarantine')}"
    coverage.judge_reports(_t(spark, root)).write.parquet(f"{path}/judged")
    judged = spark.read.parquet(f"{path}/judged")
    judged.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{path}/clean")
    return judged.where(F.col("reason").isNotNull())


# ----------------------------------------------------------------- snapshots and recovery


def merge_latest_report(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The newest report per source, target, gas day and cycle, merged into the lasting table in the folder ``table``."""
    c = _collection_read_twice(spark, root)
    table = table or new_output_dir(spark, "current-report")
    snapshots.merge_into(spark, table, snapshots.collected_heads(c), snapshots.collected_cells(c))
    return snapshots.current_cells(spark, table).select(
        "source", "target", "post_date", "cycle", "run_id", "response_id", "row_idx", "col_pos", "column_name", "value"
    )


def capacity_by_location(spark: SparkSession, root: str) -> DataFrame:
    return capacity.capacity_by_location(merge_latest_report(spark, root))


def capacity_changes_between_cycles(spark: SparkSession, root: str) -> DataFrame:
    return capacity.changes_between_cycles(write_once(capacity_by_location(spark, root), "capacity"))


def capacity_outages(spark: SparkSession, root: str) -> DataFrame:
    return capacity.capacity_outages(write_once(capacity_by_location(spark, root), "capacity"))


# These jobs read the first reports and the restated ones as one archive.


def _restated(spark: SparkSession, root: str) -> Tables:
    t = _t(spark, root)
    return t.with_responses(t.responses.unionByName(read_table(spark, root, "restated_reports")))


def _restated_capacity(t: Tables, columns: dict[str, tuple[str, ...]] = capacity.CAPACITY_COLUMNS) -> DataFrame:
    c = Collection.of(t).keep_parsed()
    newest = snapshots.newest_heads(snapshots.collected_heads(c)).select("response_id")
    return capacity.capacity_of_documents(snapshots.collected_reports(c).join(newest, "response_id", "left_semi"), columns)


def scheduled_above_capacity(spark: SparkSession, root: str) -> DataFrame:
    return capacity.scheduled_above_capacity(_restated_capacity(_restated(spark, root)))


def pipeline_flow_balance(spark: SparkSession, root: str) -> DataFrame:
    t = _restated(spark, root)
    return capacity.pipeline_flow_balance(_restated_capacity(t, capacity.FLOW_COLUMNS), t.catalog())


def monthly_utilization(spark: SparkSession, root: str) -> DataFrame:
    return capacity.monthly_utilization(write_once(_restated_capacity(_restated(spark, root)), "capacity"))


def capacity_history(spark: SparkSession, root: str) -> DataFrame:
    found, _ = reports.report_cells_by_response(_restated(spark, root))
    key = (*capacity.REPORT_KEY, "response_id", "fetched_at")
    rows = capacity.capacity_by_location(found.where(F.col("row_idx").isNotNull()), key=key)
    return capacity.capacity_history(write_once(rows, "capacity-versions"))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    keys = ["response_id", "source", "target", "exchange", "post_date", "cycle", "fetched_at"]
    docs = reports.good_responses(t, "report").select(*keys, "body", "encoding")
    return snapshots.snapshot_diff(reports.parse_documents(docs))


def rerun_failed_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    cutoff = recovery.archive_cutoff(t)
    report, failures = recovery.rerun_failed_tasks(t, cutoff)
    failures.write.parquet(f"{out or new_output_dir(spark, 'reruns')}/failures")
    return report


def backfill_until_complete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    rounds, cells_found, failures = recovery.backfill_until_complete(_t(spark, root))
    out = out or new_output_dir(spark, "backfills")
    cells_found.write.parquet(f"{out}/cells")
    failures.write.parquet(f"{out}/failures")
    return rounds


# ----------------------------------------------------------------- streaming


# Called again with the same ``out``, a stream goes on after the archive files that it has already read.


def _stream(spark, root, name="responses"):
    path = f"{root.rstrip('/')}/{name}.parquet"
    archive = spark.read.parquet(path)
    first = archive.select("_metadata.file_name").first()
    if first is not None and first.file_name == f"{name}.parquet":  # the table is one file, not a folder
        return archive_stream.archive_stream(spark, root, archive.schema, pattern=f"{name}.parquet")
    return archive_stream.archive_stream(spark, path, archive.schema)


def stream_current_capacity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "current-capacity")
    both = _stream(spark, root).unionByName(_stream(spark, root, "restated_reports"))
    current_capacity.current_capacity_stream(_t(spark, root), both, out, f"{out}/_checkpoint").awaitTermination()
    return current_capacity.current_capacity(spark, out).select(
        *capacity.REPORT_KEY, "row_idx", "response_id", *capacity.CAPACITY_COLUMNS
    )


def ingest_archive_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "ingest")
    q = archive_stream.ingest_stream(_t(spark, root), _stream(spark, root), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/cells").drop("batch")


def stream_dedup_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "dedup")
    q = archive_stream.dedup_stream(_stream(spark, root), f"{out}/data", f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/data").drop("body", "content_type", "encoding", "error").select(
        "response_id", "run_id", "source", "target", "post_date", "cycle", "kind", "step", "attempt", "status", "fetched_at", "archived_at"
    )


def stream_failure_windows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "failure-windows")
    q = archive_stream.failure_window_stream(_t(spark, root), _stream(spark, root), f"{out}/data", f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/data")


def stream_column_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "column-counts")
    q = archive_stream.column_count_stream(_t(spark, root), _stream(spark, root), f"{out}/data", f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/data")
