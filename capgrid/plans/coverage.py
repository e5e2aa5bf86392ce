"""Coverage of collections: what was asked, what arrived, what failed and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.operators.reports import parse_documents
from capgrid.operators.runs import resolved_runs, span_days
from capgrid.plans.collect import TASK_KEY, Collection
from capgrid.session import write_once
from capgrid.sources.archive import Tables, null_safe_join


def coverage_by_day(c: Collection) -> DataFrame:
    """Per source, gas day and cycle: tasks expected, collected and failed."""
    failed = c.task_failures().select(*TASK_KEY).distinct().withColumn("is_failed", F.lit(True))
    t = c.tasks.select(*TASK_KEY, "source", "cycle").join(failed, TASK_KEY, "left")
    g = t.groupBy("source", "post_date", "cycle").agg(
        F.count(F.lit(1)).alias("expected"), F.count(F.when(F.col("is_failed").isNull(), 1)).alias("collected")
    )
    return g.withColumn("failed", F.col("expected") - F.col("collected"))


def failure_summary(c: Collection) -> DataFrame:
    """Failed units per source, target, stage and reason."""
    return c.failures().groupBy("source", "target", "stage", "reason").agg(F.count(F.lit(1)).alias("tasks"))


def underfilled_reports(documents: DataFrame, share: float = 0.5) -> DataFrame:
    """Collected tasks with fewer than ``share`` of the rows that their target's reports usually have.

    ``documents`` has one row per collected task. Usual is the exact median over all tasks of the target;
    it is found from counts per number of rows, so one target with very many tasks stays cheap.
    """
    documents = write_once(documents, "report-sizes")
    usual = documents.groupBy("source", "target").agg(F.median("rows").alias("usual_rows"))
    found = documents.join(usual, ["source", "target"]).where(F.col("rows") < share * F.col("usual_rows"))
    return found.select("run_id", "source", "target", "post_date", "cycle", "rows", "usual_rows")


def missing_tasks(tables: Tables) -> DataFrame:
    """Tasks with no archived report response at all, and whether their page exists."""
    c = Collection.of(tables)
    meta = tables.response_meta()
    reports = meta.where(F.col("kind") == "report").select("run_id", "target", "post_date", "cycle").distinct()
    t = null_safe_join(c.tasks, reports, ["run_id", "target"], ["post_date", "cycle"], "left_anti")
    pages = (
        meta.where(F.col("kind") == "page")
        .select("run_id", "target", F.col("post_date").alias("page_post_date"), F.col("cycle").alias("page_cycle"))
        .distinct()
        .withColumn("page_found", F.lit(True))
    )
    t = null_safe_join(t, pages, ["run_id", "target"], ["page_post_date", "page_cycle"], "left")
    has_page = F.col("exchange").isin("indexed_csv", "form_xlsx") & F.col("page_found").isNotNull()
    return t.select("run_id", "source", "target", "post_date", "cycle", has_page.alias("has_page"))


def resume_interrupted_backfill(tables: Tables) -> DataFrame:
    """Backfill tasks (target x span day) with no archived row for their run, target and day."""
    runs = resolved_runs(tables).where(F.col("backfill_days").isNotNull() & F.col("exchange").isNotNull())
    days = runs.select("run_id", "source", F.posexplode(span_days()).alias("day_pos", "post_date"))
    tasks = days.join(tables.catalog().select("source", "target"), "source")
    done = (
        tables.response_meta()
        .where(F.col("post_date").isNotNull())
        .select("run_id", "target", "post_date")
        .distinct()
        .withColumn("done", F.lit(True))
    )
    t = tasks.join(done, ["run_id", "target", "post_date"], "left")
    last_done = t.where(F.col("done").isNotNull()).groupBy("run_id", "target").agg(F.max("day_pos").alias("last_done"))
    todo = t.where(F.col("done").isNull()).join(last_done, ["run_id", "target"], "left")
    return todo.select(
        "run_id",
        "source",
        "target",
        "post_date",
        F.col("day_pos").cast("int"),
        F.coalesce(F.col("day_pos") < F.col("last_done"), F.lit(False)).alias("gap"),
    )


def judge_reports(tables: Tables) -> DataFrame:
    """Every archived report response with the first ``reason`` why it cannot yield report rows; null when clean."""
    rows = tables.responses.where(F.col("kind") == "report").withColumn("body_bytes", F.octet_length("body"))
    rows = rows.dropDuplicates(["response_id"]).join(tables.hosts().select("source", "target", "exchange"), ["source", "target"], "left")
    early = (
        F.when(F.col("error").isNotNull() | F.col("status").isNull(), F.lit("transport"))
        .when(F.col("status") >= 400, F.lit("http_status"))
        .when(F.col("body_bytes").isNull() | (F.col("body_bytes") == 0), F.lit("empty_body"))
        .when(F.lower(F.col("content_type")).startswith("text/html"), F.lit("not_a_report"))
    )
    keys = ["response_id", "run_id", "source", "target", "post_date", "cycle", "attempt"]
    # the parser gets no body of a response that is rejected already
    rows = rows.select(*keys, "exchange", "encoding", early.alias("early"), F.when(early.isNull(), F.col("body")).alias("body"))
    late = (
        F.when(F.col("parse_error").isin("bad_workbook", "short_sheet"), F.lit("bad_workbook"))
        .when(F.col("parse_error") == "ragged_row", F.lit("ragged_row"))
    )
    return parse_documents(rows).select(*keys, F.coalesce("early", late).alias("reason"))
