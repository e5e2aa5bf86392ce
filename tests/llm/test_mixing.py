"""Targets equal a plain water filling, and the mix comes near them, also with few large documents."""

import random
from collections import defaultdict

import pytest

from capgrid.llm import mixing


def targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return share | {s: 3.0 * sizes[s] for s in full}
        full |= over


@pytest.mark.parametrize("parts", [50_000, 40])
def test_mix_follows_the_targets(spark, parts, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_IN_PART", parts)
    draw = random.Random(3)
    sources = ["a"] * 200 + ["b"] * 30 + ["c"] * 10 + ["d"] * 60 + ["é"] * 5 + [None] * 40
    rows = [(i, " x" * draw.choice([0, 5, 20, 60]), s, i) for i, s in enumerate(sources)]
    rows[7] = (7, None, "a", 7)
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    plan = mixing.plan_mix(documents).collect()
    assert sorted(r.doc_id for r in plan) == [r[0] for r in rows]
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in plan:
        assert r["size"] == len((rows[r.doc_id][1] or "").split())
        assert r.taken == r.repeats * r["size"] and r.repeats <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    want = targets(sizes)
    for r in plan:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        assert abs(taken[r.source] - r.target) <= 120
    again = {r.doc_id: r.taken for r in mixing.plan_mix(documents.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in plan}
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() == sum(r.repeats for r in plan)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixing.mix(none).count() == 0
