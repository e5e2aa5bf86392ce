"""The streamed capacity table ends as the batch one, whatever the order of arrival and wherever it stopped."""

from collections import Counter

from conftest import sf_dir
from pyspark.sql import functions as F

from capgrid.plans import queries
from capgrid.streaming.current_capacity import current_capacity


def _expected(spark, root):
    """The batch result over both tables as one archive."""
    t = queries._restated(spark, root)
    columns = [*queries.capacity.REPORT_KEY, "row_idx", *queries.capacity.CAPACITY_COLUMNS]
    return Counter(map(tuple, queries._restated_capacity(t).select(columns).collect()))


def test_any_order_of_arrival(spark, tmp_path):
    source, root, out = sf_dir("sf0.001"), f"{tmp_path}/tables", f"{tmp_path}/out"
    for name in ("runs", "pipelines", "cycle_codes"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    late = F.col("attempt") == 1  # higher attempts come first, and pages of odd runs after their reports
    late |= (F.col("kind") == "page") & (F.col("run_id") % 2 == 1)

    def arrive(rows):
        for name in ("responses", "restated_reports"):
            spark.read.parquet(f"{source}/{name}.parquet").where(rows).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        found = queries.stream_current_capacity(spark, root, out)
        rows = found.drop("response_id").collect()
        assert Counter(map(tuple, rows)) == _expected(spark, root)
        return rows

    first = arrive(~late)
    rows = arrive(late)
    assert len(rows) > len(first)
    assert Counter(map(tuple, rows)) == _expected(spark, source)
    assert current_capacity(spark, out).where("response_id is null").isEmpty()
