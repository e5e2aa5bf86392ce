"""Recovering from partial collections: re-collect after a cut-off, and retry rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.operators.reports import ALL_EXCHANGES
from capgrid.operators.runs import resolved_runs, tasks as task_table
from capgrid.plans.collect import TASK_KEY, WINNER_FIELDS, Collection, latest_winners
from capgrid.sources.archive import STEP_KEY, Tables, null_safe_join


def archive_cutoff(tables: Tables, fraction: float = 0.5):
    """A cut-off timestamp at the given fraction of the archive's arrival order."""
    micros = F.unix_micros(F.col("archived_at").cast("timestamp"))
    row = tables.responses.agg(F.percentile_approx(micros, fraction, 10_000).alias("t")).first()
    return None if row is None or row["t"] is None else row["t"]


def rerun_failed_tasks(tables: Tables, cutoff_micros: int) -> tuple[DataFrame, DataFrame]:
    """(report, failures) of a collection restarted after a cut-off.

    Pass 1 collects from the responses archived before the cut-off. Pass 2 collects
    from the whole archive, but only the tasks that failed or were missing in pass 1;
    tasks good in pass 1 are never re-read.
    """
    before = tables.responses.where(F.unix_micros(F.col("archived_at").cast("timestamp")) < F.lit(cutoff_micros))
    first = Collection.of(tables.with_responses(before)).keep_parsed()
    good_first = first.collected_tasks().select(*TASK_KEY)
    retry_tasks = task_table(tables).join(good_first, TASK_KEY, "left_anti")
    second = Collection(tables, retry_tasks, latest_winners(tables)).keep_parsed()
    report = first.report().withColumn("pass", F.lit(1)).unionByName(second.report().withColumn("pass", F.lit(2)))
    return report, second.failures()


def round_winners(tables: Tables) -> DataFrame:
    """Per archive step and attempt: the row of that attempt (latest archived, then largest id)."""
    meta = tables.response_meta()
    best = F.max_by(F.struct(*WINNER_FIELDS), F.struct("archived_at", "response_id"))
    grouped = meta.groupBy(*STEP_KEY, "attempt").agg(best.alias("w"))
    return grouped.select(*STEP_KEY, F.col("attempt").alias("round"), *[F.col(f"w.{c}").alias(c) for c in WINNER_FIELDS])


def backfill_until_complete(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(task rounds, cells, failures) of backfill tasks retried round after round.

    Round r replays attempt r of every step of every task not yet collected. All
    rounds are planned together (one row per task and each of its own rounds), so
    the job needs no driver loop; a task's round is the first round in which it is collected, and
    the job's round count is the largest round any uncollected task could still
    reach (its highest attempt) or was collected in.
    """
    runs = resolved_runs(tables).where(F.col("backfill_days").isNotNull())
    base = task_table(tables, runs).where(F.col("exchange").isin(*ALL_EXCHANGES))
    meta = tables.response_meta()

    step_attempts = meta.groupBy("run_id", "target", "post_date", "cycle", "kind").agg(F.max("attempt").alias("a"))
    report_att = null_safe_join(
        base, step_attempts.where(F.col("kind") == "report").drop("kind"), ["run_id", "target"], ["post_date", "cycle"], "left"
    ).select(*TASK_KEY, F.col("a").alias("report_attempt"))
    pages = step_attempts.where(F.col("kind") == "page").select(
        F.col("run_id").alias("p_run"), F.col("target").alias("p_target"), F.col("post_date").alias("p_pd"),
        F.col("cycle").alias("p_cy"), F.col("a").alias("page_attempt"),
    )
    with_pp = base.withColumn(
        "pp", F.when(F.col("exchange") == "indexed_csv", F.lit(None).cast("date")).otherwise(F.col("post_date"))
    ).withColumn("pc", F.when(F.col("exchange") == "indexed_csv", F.lit(None).cast("int")).otherwise(F.col("cycle")))
    with_pp = with_pp.where(F.col("exchange").isin("indexed_csv", "form_xlsx"))
    page_att = with_pp.join(
        pages,
        (F.col("run_id") == F.col("p_run")) & (F.col("target") == F.col("p_target"))
        & F.col("pp").eqNullSafe(F.col("p_pd")) & F.col("pc").eqNullSafe(F.col("p_cy")),
    ).select(*TASK_KEY, "page_attempt")

    # A task replays only its own rounds: up to its highest page or report attempt.
    # Later rounds could only find its steps missing, so they are never planned, and
    # one step retried many times does not multiply every other task.
    tops = base.select(*TASK_KEY).join(report_att, TASK_KEY, "left").join(page_att, TASK_KEY, "left").select(
        *TASK_KEY,
        F.greatest(F.coalesce("report_attempt", F.lit(0)), F.coalesce("page_attempt", F.lit(0))).alias("top"),
    )
    tasks = base.join(tops.where(F.col("top") >= 1), TASK_KEY).withColumn(
        "round", F.explode(F.sequence(F.lit(1), F.col("top")))
    ).drop("top")
    c = Collection(tables, tasks, round_winners(tables), variant="round").keep_parsed()
    collected = c.collected_tasks().groupBy(*TASK_KEY).agg(F.min("round").alias("round"))

    per_task = base.select(*TASK_KEY, "source").join(collected, TASK_KEY, "left").join(report_att, TASK_KEY, "left").join(
        page_att, TASK_KEY, "left"
    )
    reach = F.coalesce(F.col("round"), F.greatest(F.coalesce("report_attempt", F.lit(0)), F.coalesce("page_attempt", F.lit(0))))
    per_task = per_task.withColumn("reach", reach)
    rounds_run = per_task.agg(F.max("reach").alias("r")).first()["r"] or 0
    rounds_run = max(1, int(rounds_run))
    out = per_task.select(
        "run_id", "source", "target", "post_date", F.col("round").cast("int"), F.lit(rounds_run).cast("int").alias("rounds_run")
    )
    win = collected.withColumnRenamed("round", "won")
    cells = c.report().join(win, TASK_KEY).where(F.col("round") == F.col("won")).drop("won")
    failures = per_task.where(F.col("round").isNull()).select("run_id", "source", "target", "post_date")
    return out, cells, failures
