"""A stream that stops and starts again over a growing archive ends with the result of one pass over all of it."""

import os
import shutil

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from capgrid.plans import queries

STREAMS = ["ingest_archive_stream", "stream_dedup_responses", "stream_failure_windows", "stream_column_counts"]


@pytest.mark.parametrize("name", STREAMS)
def test_resumes(spark, tmp_path, name):
    root, query = sf_dir("sf0.001"), getattr(queries, name)
    for table in ("runs", "pipelines", "cycle_codes"):
        os.symlink(f"{root}/{table}.parquet", tmp_path / f"{table}.parquet")
    responses = spark.read.parquet(f"{root}/responses.parquet")
    early = F.col("response_id") % 3 > 0
    responses.where(early).coalesce(1).write.parquet(f"{tmp_path}/responses.parquet")
    # the later file also repeats some of the rows that came before
    later = responses.where(~early | (F.col("response_id") % 5 == 0))
    later.coalesce(1).write.parquet(f"{tmp_path}/later")

    out = str(tmp_path / "out")
    first = query(spark, str(tmp_path), out).collect()
    for part in (tmp_path / "later").glob("part-*"):
        shutil.copy(part, tmp_path / "responses.parquet" / part.name)
    second = query(spark, str(tmp_path), out).collect()
    assert second != first
    assert sorted(second, key=str) == sorted(query(spark, root).collect(), key=str)
