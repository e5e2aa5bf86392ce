"""Spark session settings and the shared folder used for written intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

import capgrid

# Ship the package to Python workers inside the pickled functions, so executors do not
# need it installed or on their path.
cloudpickle.register_pickle_by_value(capgrid)

# Settings every job relies on: UTC so dates and hours do not move with the
# machine's zone, AQE for runtime coalescing and skew splitting, Arrow batches for
# the few pandas UDFs.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Compressed document bodies are few bytes for much parsing work; a low floor lets
    # AQE keep one partition per core for the Python parsing stages on small inputs,
    # while large inputs still coalesce to the advisory size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.speculation": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str = "local[8]", shuffle_partitions: int = 8, app: str = "capgrid", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings above (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is set,
    as tests do; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            current = tempfile.mkdtemp(prefix="capgrid-checkpoints-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back from there.

    Used where several branches of one plan consume the same intermediate table, so
    the table is computed once, and a lost executor re-reads the files instead of
    recomputing the lineage.
    """
    shared_dir(df.sparkSession)
    # Writing a checkpoint runs a second job over the same data; holding the rows
    # while it runs keeps that job from recomputing them.
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read from there.

    For wide tables of which several later passes need only some columns each.
    """
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/capgrid/{purpose}-{uuid.uuid4().hex}"
