"""The collection job: tasks matched to the response archive, reports parsed into cells.

For every task the archive supplies the response that counts for each of its
exchange's steps (the highest attempt; index pages are shared by all tasks of a
run and target). A task fails at its first failing stage, in this order:

    cycle       indexed_csv: the cycle code is not in the source's code list
    page        the index page (indexed_csv) or form page (form_xlsx) step failed
    posting     indexed_csv: no first matching link, or one without digits
    form_state  form_xlsx: a hidden form-state input is missing from the form page
    report      the report step failed
    parse       the report document is unusable (ragged row, bad or short workbook)

A step fails as ``missing`` (no archived row), ``error`` (error set or no status),
``status`` (4xx/5xx) or ``empty`` (no body bytes). Failed tasks give no cells and
never affect other tasks. The plan is joins on task keys plus narrow per-document
parsing; bodies are moved once, to the task that uses them. The step table (one
row per task, no bodies) is checkpointed, as every branch of the plan reads it.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capgrid.functions.udfs import FORM_STATE_IDS
from capgrid.operators import postings
from capgrid.operators.reports import ALL_EXCHANGES, header_sizes, parse_documents, usable_cells
from capgrid.operators.runs import tasks as task_table
from capgrid.operators.union import filled_cells
from capgrid.session import cut_lineage, write_once
from capgrid.sources.archive import STEP_KEY, Tables
from capgrid.sources.markup import page_anchors, page_inputs

TASK_KEY = ["run_id", "target", "post_date"]
LINEAGE = ["run_id", "source", "target", "target_ord", "post_date", "cycle"]
REPORT_COLUMNS = LINEAGE + ["row_idx", "col_pos", "column_name", "value"]
FAILURE_COLUMNS = ["run_id", "source", "target", "target_ord", "post_date", "cycle", "stage", "reason", "status"]
STAGES = ("run", "cycle", "page", "posting", "form_state", "report", "parse")

WINNER_FIELDS = ("response_id", "attempt", "status", "error", "body_bytes", "encoding", "content_type", "fetched_at")


def report_step(exchange: Column) -> Column:
    return (
        F.when(exchange == "session_csv", 2)
        .when(exchange == "indexed_csv", 1)
        .when(exchange == "form_tsv", 0)
        .when(exchange == "form_xlsx", 1)
    )


def page_step(exchange: Column) -> Column:
    return F.when(exchange.isin("indexed_csv", "form_xlsx"), F.lit(0))


def step_reason(prefix: str) -> Column:
    p = prefix
    return (
        F.when(F.col(f"{p}response_id").isNull(), F.lit("missing"))
        .when(F.col(f"{p}error").isNotNull() | F.col(f"{p}status").isNull(), F.lit("error"))
        .when(F.col(f"{p}status") >= 400, F.lit("status"))
        .when(F.col(f"{p}body_bytes").isNull() | (F.col(f"{p}body_bytes") == 0), F.lit("empty"))
    )


def latest_winners(tables: Tables) -> DataFrame:
    """Per archive step, the row that counts: highest attempt, then latest archived, then largest id."""
    meta = tables.response_meta()
    best = F.max_by(F.struct(*WINNER_FIELDS), F.struct("attempt", "archived_at", "response_id"))
    return meta.groupBy(*STEP_KEY).agg(best.alias("w")).select(*STEP_KEY, *[F.col(f"w.{c}").alias(c) for c in WINNER_FIELDS])


class Collection:
    """One collection over a task table and an archive.

    ``variant`` names an extra key column present in both ``tasks`` and
    ``winners`` (for example a retry round); every join then also matches it, so
    several independent collections run as one plan.
    """

    def __init__(self, tables: Tables, tasks: DataFrame, winners: DataFrame, variant: str | None = None, runs: DataFrame | None = None):
        self.tables = tables
        self.extra = [variant] if variant else []
        self.key = TASK_KEY + self.extra
        ex = F.col("exchange")
        self.tasks = (
            tasks.withColumn("report_step", report_step(ex))
            .withColumn("page_step", page_step(ex))
            .withColumn("page_post_date", F.when(ex == "indexed_csv", F.lit(None).cast("date")).otherwise(F.col("post_date")))
            .withColumn("page_cycle", F.when(ex == "indexed_csv", F.lit(None).cast("int")).otherwise(F.col("cycle")))
        )
        self.winners = winners
        self._runs = runs

    @classmethod
    def of(cls, tables: Tables, exchanges=ALL_EXCHANGES, runs: DataFrame | None = None) -> "Collection":
        """All tasks of the (resolved) runs whose source uses one of ``exchanges``."""
        t = task_table(tables, runs).where(F.col("exchange").isin(*exchanges))
        return cls(tables, t, latest_winners(tables), runs=runs)

    # ----------------------------------------------------------------- steps

    def _attach(self, df: DataFrame, kind: str, step_col: str, date_col: str, cycle_col: str, prefix: str) -> DataFrame:
        w = self.winners.where(F.col("kind") == kind).drop("kind")
        w = w.select(*[F.col(c).alias(prefix + c) for c in w.columns])
        cond = (
            (F.col("run_id") == F.col(prefix + "run_id"))
            & (F.col("target") == F.col(prefix + "target"))
            & F.col(date_col).eqNullSafe(F.col(prefix + "post_date"))
            & F.col(cycle_col).eqNullSafe(F.col(prefix + "cycle"))
            & (F.col(step_col) == F.col(prefix + "step"))
        )
        for e in self.extra:
            cond = cond & (F.col(e) == F.col(prefix + e))
        out = df.join(w, cond, "left")
        return out.drop(*[prefix + c for c in ("run_id", "target", "post_date", "cycle", "step", *self.extra)])

    @cached_property
    def steps(self) -> DataFrame:
        """Tasks with the counting response of their page step (``p_``) and report step (``r_``)."""
        t = self._attach(self.tasks, "report", "report_step", "post_date", "cycle", "r_")
        t = self._attach(t, "page", "page_step", "page_post_date", "page_cycle", "p_")
        t = t.withColumn("report_reason", step_reason("r_")).withColumn(
            "page_reason", F.when(F.col("page_step").isNotNull(), step_reason("p_"))
        )
        # Page lookup, form checks, staging and failures all read this table; written
        # once, the archive's metadata pass runs once for all of them.
        return cut_lineage(t)

    def _page_docs(self, exchange: str) -> DataFrame:
        """Distinct good pages used by tasks of ``exchange``, with their bodies."""
        used = (
            self.steps.where((F.col("exchange") == exchange) & F.col("page_reason").isNull())
            .select(F.col("p_response_id").alias("response_id"), F.col("p_encoding").alias("encoding"))
            .distinct()
        )
        return self.tables.bodies_of(used, "response_id", "page")

    @cached_property
    def index_anchors(self) -> DataFrame:
        return page_anchors(self._page_docs("indexed_csv"), ["response_id"])

    @cached_property
    def task_postings(self) -> DataFrame:
        """indexed_csv tasks with a known cycle and a good page: their first posting and seq."""
        asking = self.steps.where(
            (F.col("exchange") == "indexed_csv") & F.col("cycle_name").isNotNull() & F.col("page_reason").isNull()
        ).select(*self.key, F.col("p_response_id").alias("page_response_id"), "request_date", "cycle_name")
        matches = postings.match_postings(asking, self.index_anchors)
        first = postings.first_posting(matches, self.key)
        return first.withColumn("seq", postings.sequence_number(F.col("href"))).select(
            *self.key, F.col("pos").alias("posting_pos"), F.col("href").alias("posting_href"), "seq"
        )

    @cached_property
    def form_inputs(self) -> DataFrame:
        """Per good form page used by a task: its form-state inputs in document order."""
        return page_inputs(self._page_docs("form_xlsx"), ["response_id"])

    @cached_property
    def form_pages(self) -> DataFrame:
        """Per good form page: whether all five form-state inputs are present."""
        pages = self.form_inputs
        ids = F.array(*[F.lit(i) for i in FORM_STATE_IDS])
        complete = F.forall(ids, lambda i: F.exists("inputs", lambda x: x["input_id"] == i))
        return pages.select(F.col("response_id").alias("p_response_id"), complete.alias("form_complete"))

    @cached_property
    def staged(self) -> DataFrame:
        """Every task with its first failing stage before parsing (null when none)."""
        s = self.steps.join(self.task_postings, self.key, "left").join(self.form_pages, "p_response_id", "left")
        ex = F.col("exchange")
        stage = (
            F.when((ex == "indexed_csv") & F.col("cycle_name").isNull(), F.lit("cycle"))
            .when(F.col("page_reason").isNotNull(), F.lit("page"))
            .when((ex == "indexed_csv") & F.col("seq").isNull(), F.lit("posting"))
            .when((ex == "form_xlsx") & ~F.coalesce(F.col("form_complete"), F.lit(False)), F.lit("form_state"))
            .when(F.col("report_reason").isNotNull(), F.lit("report"))
        )
        reason = F.when(stage == "page", F.col("page_reason")).when(stage == "report", F.col("report_reason")).otherwise(stage)
        status = F.when(stage == "page", F.col("p_status")).when(stage == "report", F.col("r_status"))
        return s.withColumn("stage", stage).withColumn("reason", reason).withColumn("failed_status", status)

    # ----------------------------------------------------------------- documents

    @cached_property
    def doc_keys(self) -> list[str]:
        return self.key + [
            "job_id",
            "as_of",
            "source",
            "exchange",
            "target_ord",
            "cycle",
            "cycle_name",
            "report_response_id",
            "report_fetched_at",
            "report_attempt",
        ]

    @cached_property
    def parsed(self) -> DataFrame:
        """Report documents of tasks that passed every earlier stage, parsed."""
        ready = self.staged.where(F.col("stage").isNull()).select(
            *[c for c in self.doc_keys if not c.startswith("report_")],
            F.col("r_response_id").alias("report_response_id"),
            F.col("r_fetched_at").alias("report_fetched_at"),
            F.col("r_attempt").alias("report_attempt"),
            F.col("r_encoding").alias("encoding"),
        )
        if self.tables.documents is not None:
            contents = self.tables.index.select(F.col("response_id").alias("report_response_id"), "content")
            return ready.join(contents, "report_response_id").join(self.tables.documents, "content").drop("content")
        return parse_documents(self.tables.bodies_of(ready, "report_response_id", "report"))

    def keep_parsed(self) -> "Collection":
        """Write the parsed documents once to the shared folder, for jobs that read them
        more than once (a layout pass, then the values), so bodies are decoded and parsed
        once and each pass reads only its columns. The staged tasks, which the documents and the
        failures both start from, are written too, so pages are read once. Call before the
        first use of ``parsed``."""
        self.__dict__["staged"] = write_once(self.staged, "staged-tasks")
        counted = self.parsed
        if "filled" not in counted.columns:
            counted = counted.withColumn("filled", filled_cells(F.col("header"), F.col("rows")))
        self.__dict__["parsed"] = write_once(counted, "parsed-reports")
        return self

    def only(self, other_than: DataFrame) -> "Collection":
        """This collection without the documents of the runs in ``other_than`` (``run_id``)."""
        part = copy(self)
        part.__dict__.pop("cells_with_headers", None)
        part.__dict__["parsed"] = self.parsed.join(other_than, "run_id", "left_anti")
        return part

    @cached_property
    def cells_with_headers(self) -> DataFrame:
        """Cells of every collected document, header rows (row_idx null) included."""
        return usable_cells(self.parsed, self.doc_keys)

    def report(self) -> DataFrame:
        """One row per cell of each data row: the task, row_idx, col_pos, column_name, value."""
        return self.cells_with_headers.where(F.col("row_idx").isNotNull()).select(*REPORT_COLUMNS, *self.extra)

    def document_sizes(self) -> DataFrame:
        """Per collected task: data rows and header names of its document."""
        return header_sizes(self.parsed).select(*self.doc_keys, "n_data_rows", "n_columns")

    # ----------------------------------------------------------------- failures

    def task_failures(self) -> DataFrame:
        """One row per failed task with its stage, reason and failing step's status."""
        early = self.staged.where(F.col("stage").isNotNull()).select(
            *LINEAGE, *self.extra, "stage", "reason", F.col("failed_status").alias("status")
        )
        late = self.parsed.where(F.col("parse_error").isNotNull()).select(
            *LINEAGE, *self.extra, F.lit("parse").alias("stage"), F.lit("parse").alias("reason"), F.lit(None).cast("int").alias("status")
        )
        return early.unionByName(late)

    def run_failures(self) -> DataFrame:
        """Runs whose source matches no catalog source: one 'run' failure each."""
        runs = self.tables.unique_runs().join(self.tables.exchanges(), "source", "left_anti")
        return runs.select(
            "run_id",
            "source",
            F.lit(None).cast("string").alias("target"),
            F.lit(None).cast("int").alias("target_ord"),
            F.col("post_date"),
            F.col("cycle"),
            F.lit("run").alias("stage"),
            F.lit("run").alias("reason"),
            F.lit(None).cast("int").alias("status"),
        )

    def failures(self, include_runs: bool = True) -> DataFrame:
        f = self.task_failures()
        if include_runs and not self.extra:
            f = f.unionByName(self.run_failures())
        return f

    def collected_tasks(self) -> DataFrame:
        """Tasks that did not fail (a header-only document counts as collected)."""
        return self.parsed.where(F.col("parse_error").isNull()).select(*self.doc_keys)

    # ----------------------------------------------------------------- fetched documents

    def fetched_steps(self) -> DataFrame:
        """One row per task and archived step (page step first), as replayed from the archive."""
        cols = ["run_id", "source", "target", "post_date", "cycle", *self.extra]

        def side(prefix, step_col, kind):
            reason = "page_reason" if prefix == "p_" else "report_reason"
            return self.steps.where(F.col(step_col).isNotNull()).select(
                *cols,
                F.col(step_col).cast("int").alias("step"),
                F.lit(kind).alias("kind"),
                F.col(prefix + "response_id").alias("response_id"),
                F.col(prefix + "attempt").alias("attempt"),
                F.col(prefix + "status").alias("status"),
                F.col(prefix + "encoding").alias("encoding"),
                F.when(F.col(reason) == "missing", F.lit("missing")).otherwise(F.col(prefix + "error")).alias("error"),
                F.col(reason).alias("step_reason"),
            )

        return side("p_", "page_step", "page").unionByName(side("r_", "report_step", "report"))

    def fetched_documents(self) -> DataFrame:
        """The archived steps with the body of the response that counts; a missing one has the error ``missing``."""
        bodies = self.tables.bodies()
        return self.fetched_steps().join(bodies, "response_id", "left").select(
            "run_id", "source", "target", "post_date", "cycle", "step", "kind", "attempt", "status", "body", "encoding", "error"
        )

    def good_steps(self) -> DataFrame:
        """Tasks whose archived steps all succeeded, with the responses that they use."""
        good = self.steps.where(F.col("page_reason").isNull() & F.col("report_reason").isNull())
        return good.select(
            *LINEAGE, *self.extra, F.col("p_response_id").alias("page_response_id"), F.col("r_response_id").alias("report_response_id")
        )

    def step_failures(self) -> DataFrame:
        """Per task, its first failing archived step (page before report)."""
        s = self.steps
        stage = F.when(F.col("page_reason").isNotNull(), F.lit("page")).when(F.col("report_reason").isNotNull(), F.lit("report"))
        reason = F.when(stage == "page", F.col("page_reason")).otherwise(F.col("report_reason"))
        status = F.when(stage == "page", F.col("p_status")).otherwise(F.col("r_status"))
        return s.select(
            "run_id", "source", "target", "post_date", "cycle", *self.extra,
            stage.alias("stage"), reason.alias("reason"), status.alias("status"),
        ).where(F.col("stage").isNotNull())


def backfill_collection(tables: Tables) -> Collection:
    """All backfill runs of known sources, every day of their spans, as one collection."""
    from capgrid.operators.runs import resolved_runs

    runs = resolved_runs(tables).where(F.col("backfill_days").isNotNull())
    return Collection.of(tables, ALL_EXCHANGES, runs)
