"""Unions and column reports equal those worked out in plain Python from the cells of every document."""

import re
from collections import Counter, defaultdict

import pytest
from bruteforce import collect
from conftest import sf_dir

from capgrid.plans import queries

LINEAGE = ("source", "target", "target_ord", "post_date", "cycle", "row_idx", "job_id")


@pytest.fixture(scope="module")
def collected():
    """Cells, documents and each source's column names in the order of their first appearance."""
    documents = []
    cells, _ = collect(sf_dir("sf0.001"), documents)
    order = defaultdict(dict)
    for source, _, _, names, _ in sorted(documents, key=lambda d: d[:2]):
        for name in names:
            order[source].setdefault(name, len(order[source]))
    return cells, documents, order


@pytest.fixture(scope="module")
def values(collected):
    """Values of each source and column."""
    found = {(source, name): [] for source, names in collected[2].items() for name in names}
    for _, source, *_, name, value in collected[0]:
        found[source, name] += [] if value is None else [value]
    return found


def test_union(spark, collected):
    cells, documents, order = collected
    own = {(run, target, day, row, name): value for run, _, target, _, day, _, row, _, name, value in cells}
    want = Counter()
    for source, _, (run, target, day, _), _, n_rows in documents:
        for row in range(n_rows):
            for name, at in order[source].items():
                want[run, source, target, day, row, at, name, own.get((run, target, day, row, name))] += 1
    assert want and Counter(map(tuple, queries.union_reports(spark, sf_dir("sf0.001")).collect())) == want


def test_distinct_values(spark, values):
    ends = lambda v: (min(v, key=str.encode), max(v, key=str.encode)) if v else (None, None)
    want = {(*key, len(set(own)), *ends(own)) for key, own in values.items()}
    assert {tuple(r) for r in queries.column_distinct_counts(spark, sf_dir("sf0.001")).collect()} == want
    found = {(r.source, r.column_name): r for r in queries.approx_distinct_column_values(spark, sf_dir("sf0.001")).collect()}
    assert found.keys() == values.keys()
    for key, own in values.items():
        exact = len(set(own))
        assert found[key].non_null == len(own) and found[key].approx_distinct == pytest.approx(exact, rel=0.05 if exact >= 100 else 0)


def test_colliding_names(spark, collected):
    want = set()
    for source, names in collected[2].items():
        alike = defaultdict(set)
        for name in (*names, *LINEAGE):
            alike[name.lower()].add(name)
        want |= {(source, low, tuple(sorted(same)), bool(same & set(LINEAGE))) for low, same in alike.items() if len(same) > 1}
    found = queries.case_colliding_columns(spark, sf_dir("sf0.001")).collect()
    assert {(r.source, r.folded, tuple(r.names), r.lineage) for r in found} == want


def type_of(values):
    """The narrowest type that fits all ``values``."""
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in values):
        return "bigint"
    number = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity|nan)"
    if all(re.fullmatch(number, v) for v in values):
        return "double"
    return "boolean" if all(v in ("True", "TRUE", "true", "False", "FALSE", "false") for v in values) else "string"


def test_long_cells_and_sizes(spark, collected):
    cells, documents, _ = collected
    want = Counter()
    for run, _, target, _, day, _, row, at, name, value in cells:
        has_break = value is not None and ("\n" in value or "\r" in value)
        if has_break or len(value or "") > 255:
            want[run, target, day, row, at, name, len(value), has_break] += 1
    assert Counter(map(tuple, queries.report_long_cells(spark, sf_dir("sf0.001")).collect())) == want
    sizes = {(run, source, target, day, cycle): n for source, _, (run, target, day, cycle), _, n in documents}
    found = queries.report_rows_per_document(spark, sf_dir("sf0.001")).collect()
    assert {(r.run_id, r.source, r.target, r.post_date, r.cycle): r.rows for r in found} == sizes
