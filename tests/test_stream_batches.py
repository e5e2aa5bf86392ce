"""A stream reads an archive of many small files in one micro-batch, as each one costs time however few rows it has."""

import os

import pytest
from conftest import sf_dir

from capgrid.plans import queries

STREAMS = ["stream_column_counts", "stream_current_capacity", "stream_dedup_responses", "stream_failure_windows", "ingest_archive_stream"]


@pytest.mark.parametrize("name", STREAMS)
def test_small_files_share_a_batch(spark, tmp_path, name):
    source, root, out = sf_dir("sf0.001"), f"{tmp_path}/tables", f"{tmp_path}/out"
    for table in ("runs", "pipelines", "cycle_codes"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    for table in ("responses", "restated_reports"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(4).write.parquet(f"{root}/{table}.parquet")
    getattr(queries, name)(spark, root, out)
    assert [f for f in os.listdir(f"{out}/_checkpoint/commits") if f.isdigit()] == ["0"]


@pytest.mark.parametrize("name", ["stream_dedup_responses", "stream_failure_windows"])
def test_a_batch_saves_only_what_changed(spark, tmp_path, name):
    getattr(queries, name)(spark, sf_dir("sf0.001"), f"{tmp_path}/out")
    saved = {f for _, _, files in os.walk(f"{tmp_path}/out/_checkpoint/state") for f in files if f.startswith("1.") and not f.endswith(".crc")}
    assert saved == {"1.changelog"}
