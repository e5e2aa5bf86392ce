"""Capacity by location, its changes between cycles and outages, from small made-up reports."""

from datetime import date, timedelta

import pytest

from capgrid.operators import capacity
from capgrid.operators.reports import usable_cells

DAY = date(2024, 3, 1)
CELLS = "source string, target string, post_date date, cycle int, row_idx int, col_pos int, column_name string, value string"
ROWS = (
    "source string, target string, post_date date, cycle int, row_idx int, location string, location_name string, "
    "scheduled_quantity double, available_capacity double"
)


@pytest.mark.parametrize(
    "text, number",
    [
        ("1,234", 1234.0),
        ("-7", -7.0),
        ("+0.50", 0.5),
        ("1,234,567.8", 1234567.8),
        ("007", 7.0),
        ("-", None),
        (" 5", None),
        ("5\n", None),
        ("1e3", None),
        (",5", None),
        ("", None),
        (None, None),
    ],
)
def test_quantities(spark, text, number):
    table = spark.createDataFrame([(text,)], "text string")
    assert table.select(capacity.quantity(table.text)).first()[0] == number


def test_columns_are_found_by_name(spark):
    reports = {
        ("a", 1): (["LOC", "Loc Name", "tsq", "Total Scheduled", "OAC"], [["007", " x ", None, "9", "1,000"], ["007", "y", "3", "4", "n/a"]]),
        ("b", None): (["Loc ", "Design Capacity", "OPC"], [["1", "5", "6"]]),
    }
    cells = [
        (source, "t", DAY, cycle, i, j, name, value)
        for (source, cycle), (names, rows) in reports.items()
        for i, row in enumerate(rows)
        for j, (name, value) in enumerate(zip(names, row, strict=True))
    ]
    found = capacity.capacity_by_location(spark.createDataFrame(cells, CELLS))
    assert found.columns == ["source", "target", "post_date", "cycle", "row_idx", *capacity.CAPACITY_COLUMNS]
    assert sorted(map(tuple, found.collect())) == [
        ("a", "t", DAY, 1, 0, "007", " x ", None, None, None, 1000.0),
        ("a", "t", DAY, 1, 1, "007", "y", None, None, 3.0, None),
        ("b", "t", DAY, None, 0, None, None, 5.0, 6.0, None, None),
    ]


def test_documents_give_the_rows_of_their_cells_without_a_shuffle(spark):
    # made-up reports: names twice or in other letter case, missing values, a short row, no row, no matching name, not usable
    reports = [
        (1, ["LOC", "Loc Name", "tsq", "Total Scheduled", "OAC"], [["007", " x ", "NA", "9", "1,000"], ["007", "y", "3"]], None),
        (2, ["OPC", "Operating Capacity", "Loc ", "Loc"], [["", "6", "1", None]], None),
        (3, ["Loc"], [], None),
        (None, ["other"], [["5"]], None),
        (5, ["Loc"], [["8"]], "ragged_row"),
    ]
    schema = "source string, target string, post_date date, cycle int, exchange string, header array<string>, rows array<array<string>>, parse_error string"
    parsed = spark.createDataFrame([("a", "t", DAY, cycle, "form_tsv", *report) for cycle, *report in reports], schema)
    cells = usable_cells(parsed, [*capacity.REPORT_KEY, "exchange"]).where("row_idx is not null")
    found = capacity.capacity_of_documents(parsed)
    by_cells = capacity.capacity_by_location(cells)
    assert found.dtypes == by_cells.dtypes
    order = lambda table: sorted(map(tuple, table.collect()), key=str)
    assert len(order(found)) == 4 and order(found) == order(by_cells)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_changes_between_cycles(spark):
    rows = [
        ("a", "t", DAY, 1, 0, "x", "", 5.0, 1.0),
        ("a", "t", DAY, 1, 1, "x", "", 2.0, None),
        ("a", "t", DAY, 1, 2, "gone", "", 4.0, None),
        ("a", "t", DAY, 3, 0, "x", "", None, 2.0),
        ("a", "t", DAY, 3, 1, "new", "", 1.0, 1.0),
        ("a", "t", DAY, 3, 2, None, "", 1.0, 1.0),
        ("a", "t", DAY, 4, 0, "new", "", 1.0, 1.0),
        ("a", "t", DAY, None, 0, "x", "", 9.0, 9.0),
        ("a", "other", DAY, 2, 0, "x", "", 9.0, 9.0),
    ]
    found = capacity.changes_between_cycles(spark.createDataFrame(rows, ROWS))
    assert {tuple(r)[3:] for r in found.collect()} == {
        (3, 1, "x", 7.0, None, 1.0, 2.0),
        (3, 1, "gone", 4.0, None, None, None),
        (3, 1, "new", None, 1.0, None, 1.0),
        (4, 3, "x", None, None, 2.0, None),
        (4, 3, "new", 1.0, 1.0, 1.0, 1.0),
    }
    assert found.count() == 5


def test_outages(spark):
    def day(n, cycle, *available, location="x"):
        return [("a", "t", DAY + timedelta(n), cycle, i, location, "", None, a) for i, a in enumerate(available)]

    rows = [
        *day(0, 1, 0.0, None),
        *day(1, 1, 5.0),  # the later cycle of the day counts
        *day(1, 2, 0.0, -1.0),
        *day(2, 1, 0.0, 1.0),  # one of two rows has capacity
        *day(3, 1, None),
        *day(5, 1, 0.0),
        *day(6, 1, 0.0),
        *day(6, 2, 3.0, location="another"),  # the last cycle does not list x
        *day(8, None, 0.0),
        *day(9, None, 0.0),
        *day(9, None, 0.0, location=None),
    ]
    found = capacity.capacity_outages(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.location, (r.first_day - DAY).days, (r.last_day - DAY).days, r.days) for r in found) == [
        ("x", 0, 1, 2),
        ("x", 5, 5, 1),
        ("x", 8, 9, 2),
    ]
