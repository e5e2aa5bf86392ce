"""Typed cells, types by day, request plans and unusual reports, checked against the jobs they build on."""
from datetime import date
from statistics import median

from conftest import sf_dir

from capgrid.operators import union
from capgrid.plans import coverage, queries


def test_value_types_by_day(spark):
    days = {1: ["1", "2"], 2: [None], 3: ["1", "2.5"], 4: ["x"]}
    rows = [("s", "c", date(2024, 1, d), i, v) for d, values in days.items() for i, v in enumerate(values)]
    cells = spark.createDataFrame(rows, "source string, column_name string, post_date date, row_idx int, value string")
    found = sorted(union.value_types_by_day(cells).collect(), key=lambda r: r.post_date)
    assert [(r.post_date.day, r.value_type, r.previous_type, r.non_null) for r in found] == [
        (1, "bigint", None, 2),
        (3, "double", "bigint", 2),
        (4, "string", "double", 1),
    ]


def test_underfilled_reports(spark):
    sizes = {"few": [10, 10, 4, 5], "even": [2, 10, 12, 30], "single": [1], "empty": [0, 8, 8]}
    rows = [(i, "s", target, date(2024, 1, 1), 1, n) for target, ns in sizes.items() for i, n in enumerate(ns)]
    table = spark.createDataFrame(rows, "run_id bigint, source string, target string, post_date date, cycle int, rows bigint")
    found = {(r.target, r.rows, r.usual_rows) for r in coverage.underfilled_reports(table).collect()}
    assert found == {(t, n, median(ns)) for t, ns in sizes.items() for n in ns if n < median(ns) / 2}
    assert found == {("even", 2, 11), ("empty", 0, 8)}


def test_parse_failures_match_quarantine(spark):
    """Ragged rows are found by both; the quarantine leaves out pages sent as HTML."""
    root = sf_dir("sf0.001")
    counted = queries.parse_failures_by_format(spark, root).collect()
    assert len({(r.exchange, r.reason, r.day) for r in counted}) == len(counted)
    assert all(r.hosts == sorted(r.hosts) and r.hosts and r.documents >= len(r.hosts) for r in counted)
    bad = queries.quarantine_bad_documents(spark, root).collect()
    for reasons in ({"ragged_row"}, {"bad_workbook", "short_sheet"}):
        assert sum(r.documents for r in counted if r.reason in reasons) >= sum(r.reason in reasons for r in bad)
