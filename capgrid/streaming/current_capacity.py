"""The capacity table, kept current while responses arrive in any order.

Every micro-batch adds its responses to an archive and collects the runs they belong to once more, from all of
their responses so far. A report so waits until its page is there, and a later attempt replaces an earlier one
or withdraws it by failing. Each batch writes folders of its own, last the list of its runs; for every run only the
latest batch on that list counts. A batch that is replayed after a stop writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capgrid.operators.capacity import REPORT_KEY, capacity_of_documents
from capgrid.plans.collect import Collection
from capgrid.plans.snapshots import collected_heads, collected_reports, newest_heads
from capgrid.sources.archive import Tables


def current_capacity_stream(tables: Tables, stream: DataFrame, out: str, checkpoint: str):
    """Start taking in the archive rows of ``stream``; returns the running query."""
    spark = stream.sparkSession

    def take_in(batch: DataFrame, number: int) -> None:
        folder = lambda table: f"{out}/{table}/batch={number}"
        batch.write.mode("overwrite").parquet(folder("archive"))
        runs = spark.read.parquet(folder("archive")).select("run_id").distinct()
        archive = spark.read.schema(batch.schema).parquet(f"{out}/archive").drop("batch")
        own = tables.with_runs(tables.runs.join(runs, "run_id", "left_semi"))
        c = Collection.of(own.with_responses(archive.join(runs, "run_id", "left_semi"))).keep_parsed()
        collected_heads(c).write.mode("overwrite").parquet(folder("reports"))
        rows = capacity_of_documents(collected_reports(c), key=(*REPORT_KEY, "run_id", "response_id"))
        rows.write.mode("overwrite").parquet(folder("capacity"))
        runs.write.mode("overwrite").parquet(folder("runs"))

    query = stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    return query.trigger(availableNow=True).start()


def current_capacity(spark: SparkSession, out: str) -> DataFrame:
    """The table as of the batches taken in so far: the newest report per source, target, gas day and cycle."""
    latest = spark.read.parquet(f"{out}/runs").groupBy("run_id").agg(F.max("batch").alias("batch"))
    reports = spark.read.parquet(f"{out}/reports").join(latest, ["run_id", "batch"], "left_semi")
    rows = spark.read.parquet(f"{out}/capacity").join(latest, ["run_id", "batch"], "left_semi")
    return rows.join(newest_heads(reports).select("response_id"), "response_id", "left_semi").drop("batch", "run_id")
