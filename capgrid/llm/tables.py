"""Intermediate tables in the cluster's shared folder, and size-checked joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.session import new_output_dir

BROADCAST_ROWS = 1_000_000
"""Narrow tables (a key and a few numbers) are broadcast up to this many rows, about 50 MB."""

_made: set[str] = set()


def save(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder, and read from there.

    Several later steps read such a table; a lost executor costs a new read, not a new computation.
    """
    path = new_output_dir(df.sparkSession, purpose)
    _made.add(path.rsplit("/", 1)[1])
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`save` has written and that no later step reads."""
    for table in tables:
        folder = next(iter(table.inputFiles()), "").rsplit("/", 1)[0]
        name = folder.rsplit("/", 1)[-1]
        if name in _made:
            _made.remove(name)
            path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if its rows, counted, are few enough; else left to be shuffled."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
