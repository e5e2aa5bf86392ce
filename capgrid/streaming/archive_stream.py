"""Structured Streaming over the response archive.

The archive arrives as Parquet files in a folder. Each job reads it as a file
stream, keeps its progress and state in a checkpoint folder, and writes through a
sink that survives restarts without loss or repeats:

* ``dedup_stream``: every response once (stateful ``dropDuplicates`` on
  response_id, whatever the distance between copies) into a Parquet file sink.
* ``ingest_stream``: copies dropped the same way, then each micro-batch is parsed
  with the batch parsers and written to ``cells/batch=N`` and ``quarantine/batch=N``
  by overwriting that batch's folder, so a replayed batch replaces its own output.
* ``failure_window_stream``: hourly fetch and failure counts per host, windows of
  ``fetched_at``; without a watermark, late rows still update their window.
* ``column_count_stream``: running cell and non-null counts per source and column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capgrid.operators.reports import good_responses, parse_documents, usable_cells
from capgrid.sources.archive import Tables, failed_fetch

CELL_KEYS = ["response_id", "run_id", "source", "target", "target_ord", "exchange", "post_date", "cycle", "attempt", "fetched_at"]


def archive_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet", batch_size: int = 16 << 30) -> DataFrame:
    """The archive files of ``folder`` as a stream, in micro-batches of about ``batch_size`` bytes.

    Each micro-batch opens and saves the state of every partition, however few rows it has. So the number of
    batches follows the size of the archive, not its number of files.
    """
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("maxBytesPerTrigger", batch_size)
        .parquet(folder)
    )


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # A micro-batch saves what it changed in a partition as one file, not as a whole new database of several.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def dedup_stream(stream: DataFrame, out: str, checkpoint: str):
    """Start the deduplicating copy; returns the running query."""
    _use_rocksdb(stream.sparkSession)
    deduped = stream.dropDuplicates(["response_id"])
    return (
        deduped.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def parse_batch(tables: Tables, batch: DataFrame) -> DataFrame:
    """The good reports of one micro-batch of archive rows, parsed."""
    t = tables.with_responses(batch)
    return parse_documents(good_responses(t, "report").select(*CELL_KEYS, "body", "encoding"))


def split_batch(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells and quarantined responses of parsed reports."""
    cells = usable_cells(parsed, CELL_KEYS).where(F.col("row_idx").isNotNull())
    cells = cells.select(
        "response_id", "run_id", "source", "target", "post_date", "cycle", "attempt", "row_idx", "col_pos", "column_name", "value"
    )
    quarantine = parsed.where(F.col("parse_error").isNotNull()).select(
        "response_id", "run_id", "source", "target", "post_date", "cycle", "attempt", F.col("parse_error").alias("reason")
    )
    return cells, quarantine


def ingest_stream(tables: Tables, stream: DataFrame, out: str, checkpoint: str):
    """Start the archive ingest; cells and quarantine go under ``out``."""
    spark = stream.sparkSession
    _use_rocksdb(spark)
    deduped = stream.dropDuplicates(["response_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        held = parse_batch(tables, batch).persist()  # read by both writes
        try:
            cells, quarantine = split_batch(held)
            cells.write.mode("overwrite").parquet(f"{out}/cells/batch={batch_id}")
            quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        finally:
            held.unpersist()

    return (
        deduped.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def failure_window_stream(tables: Tables, stream: DataFrame, out: str, checkpoint: str):
    """Start the hourly per-host fetch and failure counts."""
    _use_rocksdb(stream.sparkSession)
    # only the length of a body goes through the shuffle
    rows = stream.withColumn("body_bytes", F.octet_length("body")).drop("body").dropDuplicates(["response_id"])
    rows = rows.join(tables.hosts().select("source", "target", "host"), ["source", "target"])
    failed = failed_fetch() | F.col("body_bytes").isNull() | (F.col("body_bytes") == 0)
    counts = rows.groupBy("host", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count(F.when(failed, 1)).alias("failed")
    )
    shaped = counts.select("host", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "fetches", "failed")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (
        shaped.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def column_count_stream(tables: Tables, stream: DataFrame, out: str, checkpoint: str):
    """Start the running per-column counts over parsed report cells."""
    _use_rocksdb(stream.sparkSession)
    t = tables.with_responses(stream)
    docs = good_responses(t, "report").select(*CELL_KEYS, "body", "encoding")
    cells = usable_cells(parse_documents(docs), CELL_KEYS).where(F.col("row_idx").isNotNull())
    counts = cells.groupBy("source", "column_name").agg(
        F.count(F.lit(1)).alias("cells"), F.count("value").alias("non_null")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
