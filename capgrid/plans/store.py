"""A folder of tables that grow run by run.

Every run writes files of its own, ``table/run=.../``, and they count once the run is committed: an
empty file under ``commits`` is created, in one step, when all tables are complete. A run that stops
half-way leaves nothing readable, and no run touches another's files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), p


class Store:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def runs(self) -> list[str]:
        """Committed runs, oldest first."""
        fs, commits = file_system(self.spark, f"{self.path}/commits")
        return sorted(status.getPath().getName() for status in fs.listStatus(commits)) if fs.exists(commits) else []

    def new_run(self) -> str:
        return f"{time.time_ns() // 1000}-{uuid.uuid4().hex[:12]}"

    def folder(self, table: str, run: str) -> str:
        return f"{self.path}/{table}/run={run}"

    def add(self, table: str, run: str, rows: DataFrame) -> None:
        rows.write.parquet(self.folder(table, run))

    def commit(self, run: str) -> None:
        fs, marker = file_system(self.spark, f"{self.path}/commits/{run}")
        fs.create(marker, False).close()

    def read(self, table: str, schema: str) -> DataFrame:
        """The rows of all committed runs; none before the first."""
        runs = self.runs()
        if not runs:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, run string").option("basePath", f"{self.path}/{table}")
        return rows.parquet(*(self.folder(table, run) for run in runs)).drop("run")
