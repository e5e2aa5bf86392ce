"""Merging snapshots into the current table is idempotent and split-independent.

The snapshots below are made up for the test.
"""

import datetime as dt
from pathlib import Path

from capgrid.plans.snapshots import current_cells, current_heads, merge_into
from capgrid.session import new_output_dir

HEADS = "source string, target string, post_date date, cycle int, run_id bigint, response_id bigint, fetched_at timestamp"
CELLS = HEADS + ", row_idx int, col_pos int, column_name string, value string"
DAY = dt.date(2030, 1, 1)


def _t(minute):
    return dt.datetime(2030, 1, 1, 8, minute)


# (target, cycle, run_id, response_id, fetch minute, cells as (row_idx, col_pos, name, value))
SNAPSHOTS = [
    ("a", 1, 10, 1, 1, [(0, 0, "Loc", "1"), (1, 0, "Loc", "2")]),
    ("a", 1, 11, 2, 2, []),  # the newest snapshot of "a" is header-only
    ("a", 1, 12, 3, 0, [(0, 0, "Loc", "9")]),
    ("b", None, 13, 4, 1, [(0, 0, "Cap", "5")]),
    ("b", None, 14, 5, 1, [(0, 0, "Cap", "6")]),  # same fetch time: larger response id wins
]


def _frames(spark, snaps):
    heads = [("s", t, DAY, c, run, rid, _t(m)) for t, c, run, rid, m, _ in snaps]
    cells = [("s", t, DAY, c, run, rid, _t(m), *cell) for t, c, run, rid, m, cs in snaps for cell in cs]
    return spark.createDataFrame(heads, HEADS), spark.createDataFrame(cells, CELLS)


def _table(spark, batches):
    table = new_output_dir(spark, "test-current")
    for batch in batches:
        merge_into(spark, table, *_frames(spark, batch))
    cells = current_cells(spark, table)
    return sorted(tuple(r) for r in cells.select("target", "cycle", "response_id", "row_idx", "col_pos", "value").collect())


def test_merge_keeps_newest_snapshot_whatever_the_split(spark):
    at_once = _table(spark, [SNAPSHOTS])
    assert at_once == [("b", None, 5, 0, 0, "6")]
    split = _table(spark, [[SNAPSHOTS[1]], [SNAPSHOTS[0], SNAPSHOTS[2], SNAPSHOTS[3]], [SNAPSHOTS[4]]])
    assert split == at_once
    again = _table(spark, [SNAPSHOTS, SNAPSHOTS])
    assert again == at_once
    older_first = _table(spark, [[SNAPSHOTS[0]], [SNAPSHOTS[1]]])
    assert older_first == []


def test_merges_add_files_and_touch_none(spark, tmp_path):
    table, files = str(tmp_path), lambda: {str(f): f.read_bytes() for f in Path(tmp_path).rglob("*") if f.is_file()}
    assert current_cells(spark, table).count() == current_heads(spark, table).count() == 0
    merge_into(spark, table, *_frames(spark, SNAPSHOTS[:1]))
    first = files()
    merge_into(spark, table, *_frames(spark, SNAPSHOTS))
    second = files()
    assert len(second) > len(first) and all(second[name] == content for name, content in first.items())
    merge_into(spark, table, *_frames(spark, SNAPSHOTS[2:4]))  # nothing newer
    assert files() == second
    assert {(r.target, r.response_id) for r in current_heads(spark, table).collect()} == {("a", 2), ("b", 5)}


def test_snapshot_written_by_two_merges_counts_once(spark, tmp_path):
    """Two merges at the same time see the same table, and both commit."""
    for name in ("one", "two"):
        merge_into(spark, f"{tmp_path}/{name}", *_frames(spark, SNAPSHOTS[4:]))
    for found in list((tmp_path / "two").rglob("*")):
        place = tmp_path / "one" / found.relative_to(tmp_path / "two")
        place.mkdir(exist_ok=True) if found.is_dir() else place.write_bytes(found.read_bytes())
    assert [r.value for r in current_cells(spark, f"{tmp_path}/one").collect()] == ["6"]
