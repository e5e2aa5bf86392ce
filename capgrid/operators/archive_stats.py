"""Health and size profiles of the response archive.

All of these read the archive's metadata columns (the body only for its length or
digest), deduplicate copies by ``response_id`` and aggregate with partial
(map-side) aggregation, so the shuffles carry small rows whatever the body sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capgrid.functions.ranks import exact_quantiles
from capgrid.sources.archive import STEP_KEY, Tables, failed_fetch, good


def status_class(status: Column) -> Column:
    return (
        F.when(status.isNull(), F.lit("error"))
        .when(status < 300, F.lit("2xx"))
        .when(status < 400, F.lit("3xx"))
        .when(status < 500, F.lit("4xx"))
        .otherwise(F.lit("5xx"))
    )


def _with_host(tables: Tables) -> DataFrame:
    return tables.response_meta().join(tables.hosts().select("source", "target", "host"), ["source", "target"])


def status_by_host(tables: Tables) -> DataFrame:
    """Responses per web host, fetch day and status class."""
    return (
        _with_host(tables)
        .groupBy("host", F.to_date("fetched_at").alias("day"), status_class(F.col("status")).alias("status_class"))
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def request_load_per_host(tables: Tables) -> DataFrame:
    """Fetches and failed fetches per web host and clock hour."""
    return (
        _with_host(tables)
        .groupBy("host", F.date_trunc("hour", "fetched_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count(F.when(failed_fetch(), 1)).alias("failed"),
        )
    )


def _latest_order() -> Column:
    return F.struct("attempt", "archived_at", "response_id")


def latest_response_per_task(tables: Tables) -> DataFrame:
    """The response that counts for each step: highest attempt, then latest archived, then largest id."""
    meta = tables.response_meta()
    best = F.max_by(F.struct("response_id", "attempt", "status"), _latest_order())
    return (
        meta.groupBy(*STEP_KEY)
        .agg(best.alias("w"))
        .select("run_id", "target", "post_date", "cycle", "kind", "step", "w.response_id", "w.attempt", "w.status")
    )


def retry_outcomes(tables: Tables) -> DataFrame:
    """Per step: attempts, fetches, the final attempt's status and success, first and last fetch."""
    meta = tables.response_meta().withColumn("ok", good())
    final = F.max_by(F.struct("status", "ok"), _latest_order())
    return (
        meta.groupBy(*STEP_KEY)
        .agg(
            F.max("attempt").alias("attempts"),
            F.count(F.lit(1)).alias("fetches"),
            final.alias("final"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .select(
            "run_id",
            "target",
            "post_date",
            "cycle",
            "kind",
            "step",
            F.col("attempts").cast("int"),
            "fetches",
            F.col("final.status").alias("final_status"),
            F.col("final.ok").alias("succeeded"),
            "first_fetched",
            "last_fetched",
        )
    )


def row_fingerprint(df: DataFrame) -> Column:
    """A per-row value equal for rows equal in every column; the body enters as
    its SHA-256 digest and length so the comparison moves no body bytes."""
    parts = []
    for name, dtype in df.dtypes:
        if dtype == "binary":
            parts.append(F.sha2(F.col(name), 256))
            parts.append(F.octet_length(F.col(name)))
        else:
            parts.append(F.col(name))
    return F.struct(*parts)


def duplicate_responses(tables: Tables) -> DataFrame:
    """response_ids stored in more than one row, and whether all their rows are identical."""
    raw = tables.responses
    counted = raw.groupBy("response_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    prints = raw.select("response_id", row_fingerprint(raw).alias("fp")).join(
        counted.select("response_id"), "response_id", "left_semi"
    )
    distinct_prints = prints.groupBy("response_id").agg(F.count_distinct("fp").alias("variants"))
    return counted.join(distinct_prints, "response_id").select(
        "response_id", "copies", (F.col("variants") == 1).alias("identical")
    )


def document_size_profile(tables: Tables) -> DataFrame:
    """Body sizes per source and kind: count, total, smallest, largest and mean bytes."""
    meta = tables.response_meta().where(F.col("body_bytes").isNotNull())
    return (
        meta.groupBy("source", "kind")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.sum("body_bytes").cast("long").alias("total_bytes"),
            F.min("body_bytes").cast("long").alias("min_bytes"),
            F.max("body_bytes").cast("long").alias("max_bytes"),
        )
        .withColumn("mean_bytes", F.col("total_bytes") / F.col("responses"))
    )


def approx_body_size_quantiles(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile body sizes per source and kind (rank error
    at most n / accuracy, so exact for groups under ``accuracy`` rows)."""
    meta = tables.response_meta().where(good())
    q = F.percentile_approx("body_bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        meta.groupBy("source", "kind")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "source",
            "kind",
            "n",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def late_archived_responses(tables: Tables) -> DataFrame:
    """Responses archived more than a day after they were fetched."""
    meta = tables.response_meta()
    micros = F.unix_micros(F.col("archived_at").cast("timestamp")) - F.unix_micros(F.col("fetched_at").cast("timestamp"))
    return (
        meta.withColumn("lag_us", micros)
        .where(F.col("lag_us") > 86_400 * 1_000_000)
        .select(
            "response_id",
            "source",
            "target",
            "post_date",
            "fetched_at",
            "archived_at",
            F.floor(F.col("lag_us") / 1_000_000).cast("long").alias("lag_seconds"),
        )
    )


def fetch_lag_by_source(tables: Tables) -> DataFrame:
    """Hours from the start of each gas day to the fetch of its report, per source:
    minimum, lower median and maximum, all exact."""
    meta = tables.response_meta().where((F.col("kind") == "report") & good() & F.col("post_date").isNotNull())
    start = F.unix_micros(F.col("post_date").cast("timestamp"))
    lag = (F.unix_micros(F.col("fetched_at").cast("timestamp")) - start) / 3_600_000_000.0
    lags = meta.select("source", lag.alias("lag"))
    summary = lags.groupBy("source").agg(
        F.count(F.lit(1)).alias("reports"), F.min("lag").alias("min_hours"), F.max("lag").alias("max_hours")
    )
    median = exact_quantiles(lags, ["source"], "lag", {"median_hours": 0.5})
    return summary.join(median, "source").select("source", "reports", "min_hours", "median_hours", "max_hours")


def unchanged_snapshots(tables: Tables) -> DataFrame:
    """Good report responses whose bytes equal the previous good response of the
    same target, gas day and cycle (by fetch time, then id)."""
    reports = (
        tables.responses.where(F.col("kind") == "report")
        .select(
            "response_id",
            "source",
            "target",
            "post_date",
            "cycle",
            "fetched_at",
            "error",
            "status",
            F.octet_length("body").alias("body_bytes"),
            F.sha2("body", 256).alias("digest"),
        )
        .dropDuplicates(["response_id"])
        .where(good())
    )
    w = Window.partitionBy("source", "target", "post_date", "cycle").orderBy("fetched_at", "response_id")
    prev = reports.select(
        "response_id",
        "target",
        "post_date",
        "cycle",
        "digest",
        "body_bytes",
        F.lag("response_id").over(w).alias("previous_response_id"),
        F.lag("digest").over(w).alias("prev_digest"),
        F.lag("body_bytes").over(w).alias("prev_bytes"),
    )
    same = (F.col("digest") == F.col("prev_digest")) & (F.col("body_bytes") == F.col("prev_bytes"))
    return prev.where(same).select("response_id", "previous_response_id", "target", "post_date", "cycle")
