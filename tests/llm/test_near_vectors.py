"""Links and groups equal those of all cosines, over one cell and many, one block and many."""

import numpy as np
import pytest

from capgrid.llm import near_vectors


def made_up_vectors():
    draw = np.random.default_rng(4)
    rows = []
    for _ in range(60):
        base = draw.normal(size=8)
        rows += [base + draw.normal(size=8) * scale for scale in (0, 0.02, 0.05, 0.1, 0.15)]
    rows += [rows[0]] * 30 + [rows[0] * 2]
    vectors = [(i, x.astype(np.float32).tolist(), i % 3 % 2, 1) for i, x in enumerate(rows)]
    odd = [None, [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] + [0.0] * 7, []]
    vectors += [(1000 + i, x, 0, 1) for i, x in enumerate(odd)] + [(2000, vectors[0][1], None, 1), (2001, vectors[0][1][:5], 0, 1)]
    return vectors


def brute(vectors):
    links = {v[0]: set() for v in vectors}
    usable = [v for v in vectors if v[0] < 1000]
    units = np.array([v[1] for v in usable], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    for i, j in zip(*np.nonzero(units @ units.T >= 0.98), strict=True):
        if i != j and usable[i][2] == usable[j][2]:
            links[int(i)].add(int(j))
    group = {i: i for i in links}
    while any(group[j] < group[i] for i in links for j in links[i]):
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), group[i], group[i] == i) for i in links}


@pytest.mark.parametrize(("block", "centres"), [(1024, 1), (7, 40)])
def test_links_equal_all_pairs(spark, block, centres, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    fit = near_vectors.fit_centres
    monkeypatch.setattr(near_vectors, "fit_centres", lambda units, k: fit(units, min(centres, len(units))))
    vectors = made_up_vectors()
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int, n_links int")
    found = near_vectors.near_duplicate_vectors(table).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == brute(vectors) and len(found) == len(vectors)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert near_vectors.near_duplicate_vectors(none).count() == 0
