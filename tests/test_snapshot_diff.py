"""Row differences between consecutive snapshots equal a multiset comparison in Python.

The documents below are made up for the test.
"""

from collections import Counter

from capgrid.plans.snapshots import snapshot_diff

SCHEMA = (
    "response_id bigint, source string, target string, post_date date, cycle int, fetched_at timestamp, "
    "exchange string, header array<string>, rows array<array<string>>, parse_error string"
)


def _docs():
    import datetime as dt

    d = dt.date(2030, 1, 1)

    def t(minute):
        return dt.datetime(2030, 1, 1, 8, minute)

    h = ["Loc", "Cap"]
    return [
        # One posting re-fetched: a row changes, a duplicate row appears, then the table empties.
        (1, "s", "a", d, 1, t(0), "session_csv", h, [["1", "10"], ["2", "20"]], None),
        (2, "s", "a", d, 1, t(5), "session_csv", h, [["1", "10"], ["2", "25"], ["1", "10"]], None),
        (3, "s", "a", d, 1, t(9), "session_csv", h, [], None),
        (4, "s", "a", d, 1, t(12), "session_csv", ["Cap", "Loc"], [["10", "1"]], None),
        # Same fetch time: ordered by response id. Column order does not matter.
        (6, "s", "b", d, None, t(1), "form_tsv", h, [["x", "NA"]], None),
        (5, "s", "b", d, None, t(1), "form_tsv", h, [["x", None]], None),
        # Unusable documents take no part.
        (7, "s", "b", d, None, t(2), "form_tsv", h, None, "ragged_row"),
        (8, "s", "b", d, None, t(3), "form_tsv", h, [], None),
        (9, "s", "c", d, 2, t(0), "session_csv", h, [["only", "one"]], None),
    ]


def _records(doc):
    header, rows = doc[7], doc[8]
    tokens = {"NA", ""}
    return Counter(
        tuple(sorted((n, None if v in tokens else v) for n, v in zip(header, r))) for r in rows
    )


def test_snapshot_diff_matches_multiset_comparison(spark):
    docs = _docs()
    got = {r["response_id"]: r for r in snapshot_diff(spark.createDataFrame(docs, SCHEMA)).collect()}
    usable = [x for x in docs if x[9] is None]
    groups = {}
    for x in usable:
        groups.setdefault((x[1], x[2], x[3], x[4]), []).append(x)
    want = {}
    for items in groups.values():
        items.sort(key=lambda x: (x[5], x[0]))
        for prev, cur in zip(items, items[1:]):
            a, b = _records(cur), _records(prev)
            want[cur[0]] = (prev[0], sum(a.values()), sum((a - b).values()), sum((b - a).values()))
    assert set(got) == set(want)
    for rid, (prev, rows, added, removed) in want.items():
        r = got[rid]
        assert (r["previous_response_id"], r["rows"], r["rows_added"], r["rows_removed"]) == (prev, rows, added, removed), rid
    assert want[3] == (2, 0, 0, 3)
    assert want[4] == (3, 1, 1, 0)
    assert want[6] == (5, 1, 0, 0)
