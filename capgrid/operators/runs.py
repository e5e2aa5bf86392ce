"""From submitted runs to the task table.

A run asks one source for one gas day (or a backfill span of days) at one cycle.
A task is one (run, target, gas day) with the run's resolved cycle. All steps are
narrow: runs join the broadcast catalog and explode their days; nothing shuffles
except the deduplication of repeated submissions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capgrid.sources.archive import Tables, bounded_broadcast

NO_CYCLE_EXCHANGE = "form_tsv"


def resolved_runs(tables: Tables) -> DataFrame:
    """Unique runs with defaults filled, plus their exchange (null for unknown sources)."""
    runs = tables.unique_runs().join(tables.exchanges(), "source", "left")
    post_date = F.when(F.col("backfill_days").isNull(), F.coalesce("post_date", "as_of")).otherwise(
        F.col("post_date")
    )
    cycle = F.when(F.col("exchange") == NO_CYCLE_EXCHANGE, F.lit(None).cast("int")).otherwise(
        F.coalesce(F.col("cycle"), F.lit(1))
    )
    return runs.select(
        "run_id",
        "job_id",
        "source",
        post_date.alias("post_date"),
        cycle.cast("int").alias("cycle"),
        "backfill_days",
        "as_of",
        "exchange",
        F.col("cycle").alias("asked_cycle"),
        F.col("post_date").alias("asked_post_date"),
    )


def resolve_run_defaults(tables: Tables) -> DataFrame:
    """One row per run: a missing gas day becomes ``as_of`` (single-day runs only) and a
    missing cycle becomes 1, except that the no-cycle source always gets a null cycle."""
    return resolved_runs(tables).select(
        "run_id", "job_id", "source", "post_date", "cycle", "backfill_days", "as_of"
    )


def resolve_cycle(tables: Tables) -> DataFrame:
    """Each resolved run's cycle named by its source's code list; unknown codes unnamed."""
    runs = resolved_runs(tables).join(tables.cycles(), ["source", "cycle"], "left")
    return runs.select(
        "run_id", "source", "cycle", "cycle_name", F.col("cycle_name").isNotNull().alias("known")
    )


def expand_targets(tables: Tables) -> DataFrame:
    """One row per run and catalog target of its source (exact source match)."""
    targets = tables.catalog().select("source", "target", "target_ord")
    return tables.unique_runs().select("run_id", "source").join(targets, "source").select(
        "run_id", "source", "target", "target_ord"
    )


def span_days() -> Column:
    """The gas days of a backfill: as_of - backfill_days .. as_of, both included."""
    return F.when(
        F.col("backfill_days") >= 0,
        F.sequence(F.expr("date_sub(as_of, backfill_days)"), F.col("as_of")),
    )


def backfill_dates(tables: Tables) -> DataFrame:
    """One row per backfill run and gas day; day_pos 0 is the earliest day."""
    runs = tables.unique_runs().where(F.col("backfill_days").isNotNull())
    return runs.select("run_id", F.posexplode(span_days()).alias("day_pos", "post_date")).select(
        "run_id", "post_date", F.col("day_pos").cast("int")
    )


def request_date(exchange: Column, day: Column) -> Column:
    """The gas day as the site expects it: yyyy-M-dd for form_xlsx, else MM/dd/yyyy."""
    return F.when(exchange == "form_xlsx", F.date_format(day, "yyyy-M-dd")).otherwise(
        F.date_format(day, "MM/dd/yyyy")
    )


def tasks(tables: Tables, runs: DataFrame | None = None) -> DataFrame:
    """The task table: one row per run, target and gas day of every known-source run.

    Single-day runs give their (resolved) gas day, backfill runs every day of their
    span. Each task carries the catalog row of its target, its cycle and cycle name
    (null when the code is unknown) and the date string its site expects.
    """
    resolved = resolved_runs(tables) if runs is None else runs
    resolved = resolved.where(F.col("exchange").isNotNull())
    days = F.when(F.col("backfill_days").isNull(), F.array(F.col("post_date"))).otherwise(span_days())
    exploded = resolved.select(
        "run_id",
        "job_id",
        "source",
        "cycle",
        "backfill_days",
        "as_of",
        F.posexplode(days).alias("day_pos", "post_date"),
    )
    catalog = tables.catalog().select(
        "source",
        "exchange",
        "target",
        "target_ord",
        "host",
        "business_unit",
        "company",
        "pipeline_code",
        "location_type",
    )
    out = exploded.join(catalog, "source").join(tables.cycles(), ["source", "cycle"], "left")
    return out.withColumn("request_date", request_date(F.col("exchange"), F.col("post_date"))).withColumn(
        "day_pos", F.col("day_pos").cast("int")
    )


def build_requests(tables: Tables) -> DataFrame:
    """The task table in its published form."""
    return tasks(tables).select(
        "run_id",
        "job_id",
        "source",
        "exchange",
        "target",
        "target_ord",
        "post_date",
        "cycle",
        "cycle_name",
        "request_date",
    )


def format_request_dates(tables: Tables) -> DataFrame:
    """Each task's gas day as its site expects it and in ISO form for output names."""
    return tasks(tables).select(
        "run_id",
        "target",
        "post_date",
        "request_date",
        F.date_format("post_date", "yyyy-MM-dd").alias("iso_date"),
    )


def unknown_cycle_runs(tables: Tables) -> DataFrame:
    """Known-source runs whose resolved cycle is not in their source's code list."""
    runs = resolved_runs(tables).where(F.col("exchange").isNotNull() & F.col("cycle").isNotNull())
    return runs.join(tables.cycles(), ["source", "cycle"], "left_anti").select("run_id", "source", "cycle")


def _folded(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def invalid_runs(tables: Tables) -> DataFrame:
    """Runs rejected before collection, each with the first reason that applies:
    dirty_source, unknown_source, unknown_cycle, future_day, backfill_with_day."""
    runs = resolved_runs(tables)
    folded_sources = tables.catalog().select(_folded(F.col("source")).alias("folded")).distinct()
    runs = runs.withColumn("folded", _folded(F.col("source")))
    folded_sources = bounded_broadcast(folded_sources.withColumn("folded_match", F.lit(True)), tables.row_bound("pipelines"))
    runs = runs.join(folded_sources, "folded", "left")
    codes = tables.cycles().select("source", "cycle", F.lit(True).alias("code_known"))
    runs = runs.join(codes, ["source", "cycle"], "left")
    reason = (
        F.when(F.col("exchange").isNull() & F.col("folded_match").isNotNull(), "dirty_source")
        .when(F.col("exchange").isNull(), "unknown_source")
        .when(F.col("cycle").isNotNull() & F.col("code_known").isNull(), "unknown_cycle")
        .when(F.col("asked_post_date") > F.col("as_of"), "future_day")
        .when(F.col("backfill_days").isNotNull() & F.col("asked_post_date").isNotNull(), "backfill_with_day")
    )
    return runs.select("run_id", "source", reason.alias("reason")).where(F.col("reason").isNotNull())


def accepted_runs(tables: Tables) -> DataFrame:
    """Resolved runs that pass ``invalid_runs``: what a strict collection would request."""
    rejected = invalid_runs(tables).select("run_id")
    return resolved_runs(tables).join(rejected, "run_id", "left_anti")


REQUEST_KEY = ("source", "post_date", "cycle", "backfill_days", "as_of")


def duplicate_runs(tables: Tables) -> DataFrame:
    """Runs submitted more than once, and distinct runs asking for the same collection."""
    copies = tables.runs.groupBy("run_id").agg(F.count(F.lit(1)).alias("copies"))
    unique = tables.unique_runs().select("run_id", *REQUEST_KEY)
    per_request = unique.groupBy(*REQUEST_KEY).agg(F.count(F.lit(1)).alias("same"))
    cond = [unique[k].eqNullSafe(per_request[k]) for k in REQUEST_KEY]
    same = unique.join(per_request, cond).select(
        unique["run_id"], (F.col("same") - 1).alias("same_request")
    )
    out = copies.join(same, "run_id")
    return out.where((F.col("copies") > 1) | (F.col("same_request") > 0)).select(
        "run_id", "copies", "same_request"
    )
