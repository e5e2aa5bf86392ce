"""No task gets more work because its source publishes more reports, or because a session uses large batches."""

import pandas as pd
from conftest import sf_dir
from pyspark.sql import functions as F

from capgrid.plans import queries
from capgrid.plans.snapshots import _wide_documents, report_layout


def test_documents_are_not_dealt_out_by_source(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for Spark's own choice
    try:
        c = queries._collection_read_twice(spark, sf_dir("sf0.001"))
        plan = _wide_documents(c, report_layout(c), ["source"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(source" not in plan


def test_parsers_get_small_batches_in_any_session(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        queries.scan_xlsx_grid(spark, sf_dir("sf0.001"))
        assert int(spark.conf.get(key)) <= 256
    finally:
        spark.conf.set(key, before)


def test_parsers_hold_few_documents_at_once(spark):
    @F.pandas_udf("int")
    def together(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids)] * len(ids))

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        queries.extract_anchors(spark, sf_dir("sf0.001"))
        assert spark.range(0, 1000, 1, 1).select(together("id").alias("n")).agg(F.max("n")).first()[0] <= 32
    finally:
        spark.conf.set(key, before)
