"""Near-duplicate embeddings: k-means cells, and blocks of cosine products within them.

Equal vectors are one class with a count. Spherical k-means, fitted to a bounded sample, assigns every
class to the cell of its nearest centre. Vectors within the wanted cosine are at most ``reach`` apart,
so a vector closer than that to the border of a lower-numbered cell also visits that cell: every
close pair meets in exactly one cell, and no link is lost. Large cells are cut into blocks, and
blocks are compared in pairs, each giving one row per linked vector and not one per link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.llm.components import components
from capgrid.llm.tables import save, small

COSINE = 0.98
SAMPLE = 20_000
BLOCK = 1024


def _units(vectors: list[list[float]] | np.ndarray) -> np.ndarray:
    rows = np.array(vectors, np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(units: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; a centre that loses all its vectors stays where it was."""
    centres = units[np.random.default_rng(3).permutation(len(units))[:k]]
    for _ in range(rounds):
        cell = (units @ centres.T).argmax(1)
        for i in np.unique(cell):
            total = units[cell == i].sum(0)
            centres[i] = total / max(np.linalg.norm(total), 1e-12)
    return centres


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links`` (other vectors of its label at ``cosine`` or more), ``component_id``
    (the smallest ``vec_id`` reachable over links) and ``kept`` (whether that is the vector itself).

    Vectors that are null, zero or hold null or non-finite components, and those without label, link
    with nothing; nor do vectors of different lengths. Repeated rows are vectors of their own.
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    same = vectors.filter(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    classes = save(same, "vector-classes")

    by_length = {}
    for length, count in classes.groupBy(F.size("vector")).count().collect():
        some = classes.filter(F.size("vector") == length).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
        units = _units(some.select("vector").toArrow()["vector"].to_pylist())
        by_length[length] = fit_centres(units, math.ceil(math.sqrt(count) / 10))
    reach = math.sqrt(2 - 2 * cosine) + 1e-9

    @F.arrow_udf("array<int>")
    def cells(lists: pa.Array) -> pa.Array:
        """The vector's own cell, then those that it visits."""
        out = []
        for vector in lists.to_pylist():
            centres, unit = by_length[len(vector)], _units([vector])[0]
            near = centres @ unit
            home = int(near.argmax())
            apart = np.linalg.norm(centres[home] - centres[:home], axis=1)
            out.append([home, *np.flatnonzero(near[home] - near[:home] <= reach * apart).tolist()])
        return pa.array(out, pa.list_(pa.int32()))

    placed = classes.withColumn("length", F.size("vector")).withColumn("cells", cells("vector"))
    placed = save(placed.select("*", F.posexplode("cells").alias("visit", "cell")).drop("cells"), "vector-cells")
    cell = ["label", "length", "cell"]
    placed = placed.withColumn("visitor", F.col("visit") > 0)
    sizes = small(placed.groupBy(*cell, "visitor").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    placed = placed.join(sizes, [*cell, "visitor"])
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    packed = placed.groupBy(*cell, "visitor", block).agg(F.collect_list(F.struct("id", "n", "vector")).alias("rows"))
    packed = save(packed, "vector-blocks")

    @F.arrow_udf("array<struct<id: bigint, links: bigint, root: bigint>>")
    def linked(left: pa.Array, right: pa.Array, itself: pa.Array) -> pa.Array:
        """Per linked vector of two blocks: the vectors it links with, and the first of those it reaches."""
        out = []
        for a, b, one in zip(left, right, itself, strict=True):
            a, b = a.as_py(), [] if one.as_py() else b.as_py()
            rows = a + b
            ids, n = np.array([r["id"] for r in rows]), np.array([r["n"] for r in rows])
            units = _units([r["vector"] for r in rows])
            # a block with itself: all its pairs; two blocks: only pairs across
            first, second = (units, units) if not b else (units[: len(a)], units[len(a) :])
            i, j = np.nonzero(first @ second.T >= cosine)
            if not b:
                i, j = i[i != j], j[i != j]
            else:
                i, j = np.concatenate([i, j + len(a)]), np.concatenate([j + len(a), i])
            links, root = np.bincount(i, n[j], len(rows)).astype(np.int64), ids.copy()
            while len(i) and (root[j] < root[i]).any():
                np.minimum.at(root, i, root[j])
            found = np.unique(i)
            out.append([{"id": ids[x], "links": links[x], "root": root[x]} for x in found])
        return pa.array(out, pa.list_(pa.struct([(x, pa.int64()) for x in ("id", "links", "root")])))

    homes, others = packed.filter("not visitor").alias("a"), packed.alias("b")
    same_cell = [F.col(f"a.{x}") == F.col(f"b.{x}") for x in cell]
    once = F.col("b.visitor") | (F.col("a.block") <= F.col("b.block"))
    itself = ~F.col("b.visitor") & (F.col("a.block") == F.col("b.block"))
    pairs = homes.join(others, [*same_cell, once]).select(F.explode(linked("a.rows", "b.rows", itself)).alias("x"))
    pairs = save(pairs.select("x.*"), "vector-links")
    groups = components(pairs.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = pairs.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    n_links = (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    of_class = save(of_class.select("label", "vector", n_links, F.coalesce("component", "id").alias("component_id")), "class-links")
    found = vectors.join(of_class, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    kept = F.col("vec_id").eqNullSafe(component)
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), kept.alias("kept"))
