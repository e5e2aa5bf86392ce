"""Whitening embeddings: their leading principal components, each scaled to variance one.

The covariance matrix is never built. Chebyshev-filtered subspace iteration only needs its product with a few
columns, which one pass over the vectors gives: every task multiplies its centred vectors and adds up. A
polynomial of such products damps all directions below the block's smallest Ritz value; QR and a
Rayleigh-Ritz step then turn the block towards the leading eigenvectors. That goes on until the residuals
certify them. A block that hardly gets closer is doubled, up to all dimensions, where one step is exact.

Vectors are rounded down to whole steps of 1/1024, so counts and sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.llm.tables import save

COMPONENTS = 8
BLOCK = 32
DEGREE = 12
CERTIFIED = 1e-12
STEPS = 1024
SHIFT = 100_000
LARGEST = 2.0**50
"""Vectors with larger entries are left out like those with infinite ones."""


@dataclass
class Whitening:
    """A fitted transformation of ``n`` vectors with the given ``total`` per dimension."""

    n: int
    total: list[int]
    axes: np.ndarray
    """Unit eigenvectors of the covariance, a column for each component."""
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float
    """Largest difference between the whitened vectors' covariance and the identity."""


def whole_steps(vectors: DataFrame) -> DataFrame:
    """Usable vectors in blocks: ``ids`` and ``steps``, a matrix of 64-bit integers with a row for each.

    Vectors that are null, empty or hold null, non-finite or too large entries are left out, and so are those whose
    length is not the most common one (of equally common ones, the smallest).
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    vectors = vectors.filter(usable)
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                entries = batch["vector"].flatten().to_numpy()
                steps = np.floor(STEPS * entries).astype(np.int64) + SHIFT
                ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["vec_id"])
                yield pa.record_batch({"ids": ids, "steps": pa.array([steps.tobytes()], pa.binary())})

    same = vectors.filter(F.size("vector") == (length.length if length else 0))
    return save(same.mapInArrow(pack, "ids array<bigint>, steps binary"), "vector-steps")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for ids, steps in zip(batch["ids"], batch["steps"], strict=True):
            yield ids.values, np.frombuffer(steps.as_buffer(), np.int64).reshape(len(ids.values), -1)


def _totals(blocks: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and exact total per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _matrices(batches):
            fits = np.abs(x).max() < 2**62 // len(x)
            total = x.sum(0) if fits else x.astype(object).sum(0)
            rows = {"at": pa.array(np.arange(x.shape[1])), "n": pa.array([len(x)] * x.shape[1], pa.int64())}
            yield pa.record_batch(rows | {"total": pa.array([str(t) for t in total])})

    sums = blocks.select("ids", "steps").mapInArrow(add, "at bigint, n bigint, total string").groupBy("at")
    sums = sums.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("at").collect()
    return (sums[0].n if sums else 0), [int(row.total) for row in sums]


def _times_covariance(blocks: DataFrame, n: int, mean: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The covariance of all vectors times ``columns``; the last column of the result holds the variances."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((len(mean), columns.shape[1] + 1))
        for _, x in _matrices(batches):
            centred = x - mean
            product[:, :-1] += centred.T @ (centred @ columns)
            product[:, -1] += (centred**2).sum(0)
        names = ["at", *(f"c{i}" for i in range(product.shape[1]))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean))), *map(pa.array, product.T)], names)

    names = [f"c{i}" for i in range(columns.shape[1] + 1)]
    products = blocks.select("ids", "steps").mapInArrow(multiply, ", ".join(["at bigint", *(f"{x} double" for x in names)]))
    sums = products.groupBy("at").agg(*(F.sum(x).alias(x) for x in names)).toArrow().sort_by("at")
    return np.stack([sums[x].to_numpy() for x in names], axis=1) / n


def fit(blocks: DataFrame, components: int = COMPONENTS, block: int = BLOCK) -> Whitening:
    """The leading components of the vectors in ``blocks``, fewer if the vectors do not vary in so many directions."""
    n, total = _totals(blocks)
    size = len(total)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    mean = np.array([t / n for t in total])
    random = np.random.default_rng(17)
    basis = np.linalg.qr(random.standard_normal((size, min(block, size))))[0]
    before = np.inf
    while True:
        product = _times_covariance(blocks, n, mean, basis)
        product, trace = product[:, :-1], product[:, -1].sum()
        small = basis.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        wanted = int((values[:components] > 1e-12 * trace).sum())
        residual = np.linalg.norm(product - basis * values, axis=0)[:wanted].max(initial=0) / max(values[0], 1e-300)
        if residual <= CERTIFIED or basis.shape[1] == size:
            break
        # Chebyshev polynomial that stays within one on the unwanted spectrum, from 0 to the smallest Ritz value
        middle = max(values[-1], 1e-12 * trace) / 2
        last, filtered = basis, (product - middle * basis) / middle
        for _ in range(DEGREE - 1):
            step = _times_covariance(blocks, n, mean, filtered)[:, :-1]
            last, filtered = filtered, 2 * (step - middle * filtered) / middle - last
        filtered /= np.linalg.norm(filtered, axis=0)
        if residual > before / 10:
            more = min(filtered.shape[1], size - filtered.shape[1])
            filtered = np.concatenate([filtered, random.standard_normal((size, more))], axis=1)
        basis, before = np.linalg.qr(filtered)[0], residual
    axes, values = basis[:, :wanted], values[:wanted]
    measured = axes.T @ _times_covariance(blocks, n, mean, axes)[:, :-1] / np.sqrt(np.outer(values, values))
    error = float(np.abs(measured - np.eye(wanted)).max(initial=0))
    return Whitening(n, total, axes, values, values / trace if wanted else values, error)


def whiten(blocks: DataFrame, model: Whitening) -> DataFrame:
    """Per vector: ``vec_id``, ``whitened`` (a value for each component) and ``deviation``, the sum over all
    dimensions of (n * x - total)^2 in whole steps; null where that is beyond 64 bits."""
    n, total = model.n, np.array([t % 2**64 for t in model.total], np.uint64).view(np.int64)
    mean = np.array([t / n for t in model.total])
    scaled = model.axes / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _matrices(batches):
            centred = x - mean
            exact = ((n * x - total) ** 2).sum(1)  # right whenever the result fits, as all steps wrap around
            beyond = ((n * centred) ** 2).sum(1) >= 2.0**63
            values = (centred @ scaled).ravel()
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1])
            whitened = pa.ListArray.from_arrays(ends, pa.array(values))
            yield pa.record_batch({"vec_id": ids, "whitened": whitened, "deviation": pa.array(exact, mask=beyond)})

    return blocks.select("ids", "steps").mapInArrow(project, "vec_id bigint, whitened array<double>, deviation bigint")
