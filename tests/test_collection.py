"""The Spark collection equals a plain-Python loop over every run, task and step."""

import os
from collections import Counter

import pytest

from bruteforce import collect
from capgrid.plans.collect import Collection
from capgrid.sources.archive import Tables
from conftest import data_root


def _roots():
    roots = [os.path.join(data_root(), "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    for cand in (os.path.join(data_root(), "odd"), odd):
        if os.path.isdir(cand):
            roots.append(cand)
            break
    return roots


@pytest.mark.parametrize("root", _roots(), ids=os.path.basename)
def test_cells_and_failures_match_bruteforce(spark, root):
    want_cells, want_failures = collect(root)
    c = Collection.of(Tables.load(spark, root))
    got_cells = [tuple(r) for r in c.report().collect()]
    got_failures = [(r.run_id, r.target, r.post_date, r.stage, r.reason) for r in c.failures().collect()]
    assert Counter(got_cells) == Counter(want_cells)
    assert Counter(got_failures) == Counter(want_failures)
    assert len(want_cells) > 0
