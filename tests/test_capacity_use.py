"""How capacity was used and restated; the small reports are made up for the tests."""

import datetime as dt

import pytest
from conftest import sf_dir

from capgrid.operators import capacity
from capgrid.plans import queries

SCHEMA = (
    "source string, target string, post_date date, cycle int, row_idx int, location string, operating_capacity double, "
    "scheduled_quantity double, available_capacity double, flow string, response_id bigint, fetched_at timestamp"
)
JAN = lambda n: dt.date(2030, 1, n)
AT = lambda hour: dt.datetime(2030, 1, 1, hour)


def _rows(spark, rows):
    """Rows as (target, day, cycle, location, operating, scheduled, available, flow, response_id, hour)."""
    full = [("s", t, d, c, i, loc, op, sq, av, flow, rid, None if h is None else AT(h)) for i, (t, d, c, loc, op, sq, av, flow, rid, h) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def test_flow_balance(spark):
    found = capacity.pipeline_flow_balance(
        _rows(
            spark,
            [
                ("in", JAN(1), 1, "1", 9.0, 5.0, None, "R", 1, None),
                ("in", JAN(1), 1, "1", 9.0, 2.0, None, "R", 1, None),
                ("out", JAN(1), 1, "2", 9.0, 4.0, None, "D", 2, None),
                ("out", JAN(1), 1, "3", 9.0, None, None, "D", 2, None),
                ("out", JAN(1), 1, "3", 9.0, 1.0, None, "B", 2, None),
                ("own", JAN(1), None, "3", 9.0, 1.5, None, None, 3, None),
            ],
        ),
        spark.createDataFrame([("s", "in", "P"), ("s", "out", "P"), ("s", "own", None)], "source string, target string, pipeline_code string"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [("s", "P", JAN(1), 1, 7.0, 4.0, 1.0, 3.0, 1), ("s", "own", JAN(1), None, 0.0, 0.0, 1.5, 0.0, 0)]


def test_monthly_utilization_and_excess(spark):
    rows = _rows(
        spark,
        [
            ("t", JAN(1), 1, "1", 10.0, 10.0, None, None, 1, None),  # a later cycle replaces it
            ("t", JAN(1), 2, "1", 10.0, 5.0, None, None, 1, None),
            ("t", JAN(1), 2, "1", 10.0, None, None, None, 1, None),
            ("t", JAN(2), 1, "1", 10.0, 12.0, None, None, 1, None),
            ("t", JAN(3), 1, "1", 10.0, 12.0, None, None, 1, None),
            ("t", JAN(4), 1, "1", 0.0, 3.0, None, None, 1, None),
            ("t", JAN(5), None, "1 ", 4.0, 1.0, None, None, 1, None),
            ("t", JAN(5), None, None, 4.0, 9.0, None, None, 1, None),
        ],
    )
    found = {r.location: tuple(r)[3:] for r in capacity.monthly_utilization(rows).collect()}
    assert found == {"1": (JAN(1), 3, pytest.approx(2.9 / 3), 1.2, JAN(2)), "1 ": (JAN(1), 1, 0.25, 0.25, JAN(5))}
    above = {(r.post_date, r.location): r.excess for r in capacity.scheduled_above_capacity(rows).collect()}
    assert above == {(JAN(2), "1"): 2.0, (JAN(3), "1"): 2.0, (JAN(4), "1"): 3.0, (JAN(5), None): 5.0}


def test_history(spark):
    row = lambda rid, hour, loc, scheduled, cycle=1, operating=9.0: ("t", JAN(1), cycle, loc, operating, scheduled, None, None, rid, hour)
    rows = [row(1, 1, "a", 5.0), row(1, 1, "b", 1.0), row(2, 2, "a", 2.0, operating=4.0), row(2, 2, "a", 3.0, operating=5.0)]
    rows += [row(4, 3, "a", 5.0), row(4, 3, "b", 1.0), row(3, 3, "b", 1.0), row(5, 4, "a", None), row(6, 4, None, 1.0), row(7, 1, "a", 5.0, None)]
    found = capacity.capacity_history(_rows(spark, rows)).select("cycle", "location", "response_id", "known_from", "known_until", "scheduled")
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(
        [
            (1, "a", 1, AT(1), AT(3), 5.0),  # the report fetched third does not list it
            (1, "a", 4, AT(3), AT(4), 5.0),
            (1, "a", 5, AT(4), None, None),
            (1, "b", 1, AT(1), AT(2), 1.0),
            (1, "b", 3, AT(3), AT(4), 1.0),
            (None, "a", 7, AT(1), None, 5.0),
        ],
        key=str,
    )


def test_restated_reports_count(spark):
    root = sf_dir("sf0.001")
    newest = {r.response_id for r in spark.read.parquet(f"{root}/restated_reports.parquet").collect()}
    versions = queries.capacity_history(spark, root).collect()
    assert len({(r.response_id, r.location) for r in versions}) == len(versions)
    assert newest & {r.response_id for r in versions} and any(r.known_until for r in versions)
    above = queries.scheduled_above_capacity(spark, root).collect()
    assert above and all(r.excess == r.scheduled_quantity - r.operating_capacity > 0 for r in above)
