"""Whitened vectors equal those of a full eigendecomposition, up to the sign of each component."""

import numpy as np
import pytest

from capgrid.llm.whitening import fit, whiten, whole_steps

SCHEMA = "vec_id bigint, embedding array<double>, steps string"


def _whiten(spark, rows, **options):
    blocks = whole_steps(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA))
    model = fit(blocks, **options)
    return model, {r.vec_id: r for r in whiten(blocks, model).collect()} if model.n else {}


@pytest.mark.parametrize("size, block", [(60, 12), (20, 32)])
def test_same_as_full_decomposition(spark, size, block):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((900, size)) * np.linspace(2, 0.5, size) @ np.linalg.qr(random.standard_normal((size, size)))[0]
    model, found = _whiten(spark, list(enumerate(vectors.tolist())), block=block)
    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - x.mean(0)) @ axes[:, :8] / np.sqrt(values[:8])
    whitened = np.array([found[i].whitened for i in range(900)])
    whitened *= np.sign((whitened * expected).sum(0))
    assert np.abs(whitened - expected).max() < 1e-8
    assert np.allclose(model.explained, values[:8] / values.sum(), rtol=1e-10) and model.identity_error < 1e-10
    total = [int(t) for t in x.sum(0)]
    assert all(found[i].deviation == sum((900 * int(a) - t) ** 2 for a, t in zip(x[i], total)) for i in range(900))


def test_odd_rows(spark):
    left_out = [(1, None), (2, []), (3, [1.0, None]), (4, [1.0, float("nan")]), (5, [float("inf"), 0.0]), (6, [1.0]), (7, [1e300, 0.0])]
    model, found = _whiten(spark, [*left_out, (8, [1.0, 0.0]), (9, [3.0, 0.0]), (9, [3.0, 0.0]), (None, [1.0, 0.0])])
    assert model.n == 4 and len(model.variances) == 1  # the vectors differ in one direction
    assert abs(found[8].whitened[0]) == pytest.approx(1) and found[8].deviation == 4096**2
    model, found = _whiten(spark, [(1, [2.0, 2.0]), (2, [2.0, 2.0])])
    assert found[1].whitened == [] and found[1].deviation == 0
    model, found = _whiten(spark, [(1, [1e14, 0.0]), (2, [0.0, 0.0])])
    assert found[1].deviation is None and abs(found[1].whitened[0]) == pytest.approx(1)
    assert _whiten(spark, left_out[:2])[0].n == 0
