"""Info and detail blocks of the archived workbooks equal those cut from their cells in plain Python."""

from collections import defaultdict

import pytest
from bruteforce import name_rules
from conftest import sf_dir

from capgrid.functions import kernels
from capgrid.plans import queries


@pytest.fixture(scope="module")
def grids(spark):
    """Cells of each workbook by row and column."""
    found = defaultdict(dict)
    for r in queries.scan_xlsx_grid(spark, sf_dir("sf0.001")).collect():
        found[r.response_id][r.row_idx, r.col_idx] = r.value
    return found


def blocks(grid):
    """The info record and the rows of named details, with a sheet's width and height."""
    height, width = (max(at[i] for at in grid) + 1 for i in (0, 1))
    info = {}
    for col in range(width):
        if (0, col) in grid:
            info[grid[0, col]] = grid.get((1, col))
    rows = [[grid.get((row, col)) for col in range(width)] for row in range(4, height - 4)] if height >= 9 else []
    return info, [grid.get((3, col)) for col in range(width)], rows, (height, width)


def test_blocks(spark, grids):
    info, detail, flat, shapes = set(), set(), set(), {}
    for key, grid in grids.items():
        record, names, rows, shape = blocks(grid)
        shapes[key] = shape
        info |= {(key, at, name, value) for at, (name, value) in enumerate(record.items())}
        combined = name_rules([*record, *names])
        for i, row in enumerate(rows):
            detail |= {(key, i, at, name, value) for at, (name, value) in enumerate(zip(names, row, strict=True))}
            flat |= {(key, i, at, name, value) for at, (name, value) in enumerate(zip(combined, [*record.values(), *row], strict=True))}
    root = sf_dir("sf0.001")
    rows = lambda query, *columns: [tuple(r) for r in query(spark, root).select("response_id", *columns).collect()]
    for query, columns, want in (
        (queries.extract_report_info, ("info_pos", "column_name", "value"), info),
        (queries.extract_report_detail, ("row_idx", "col_idx", "column_name", "value"), detail),
        (queries.attach_report_info, ("row_idx", "col_pos", "column_name", "value"), flat),
    ):
        found = rows(query, *columns)
        assert want and len(found) == len(want) and set(found) == want
    found = {r.response_id: r for r in queries.workbook_shapes(spark, root).collect()}
    assert {key: (found[key].rows, found[key].width) for key in shapes} == shapes
    assert all(r.usable == (r.rows >= 9) and r.detail_rows == max(r.rows - 8, 0) for r in found.values())


def test_large_sheets_read_like_small_ones(spark, monkeypatch):
    reports = spark.read.parquet(f"{sf_dir('sf0.001')}/responses.parquet").where("kind = 'report'").select("body").collect()
    books = [r.body for r in reports if r.body and r.body[:2] == b"PK"]

    def read(body):
        try:
            return kernels.read_first_sheet(body)
        except kernels.WorkbookError:
            return None

    whole = [read(body) for body in books]
    monkeypatch.setattr(kernels, "WHOLE_SHEET", 0)
    assert any(whole) and [read(body) for body in books] == whole
