"""Connected components of a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.llm.tables import save


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node of ``links`` (``a``, ``b``).

    In each round every node joins the node of lowest rank among itself and its neighbours, and the
    links between joined nodes go on to the next round. Ranks are hashes of the nodes, so a chain
    shrinks by a constant share each round, and a star of any size takes three rounds. Every
    round is written to the shared folder; a node with very many links is split in the joins.
    """
    links, rounds = save(links.select("a", "b").filter("a <> b").distinct(), "links"), []
    ranked = lambda node: F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))
    while not rounds or not links.isEmpty():
        both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        lowest = both.groupBy("a").agg(F.min(ranked("b")).alias("other"))
        joined = lowest.select(F.col("a").alias("node"), F.least(ranked("a"), "other")["node"].alias("joined"))
        joined = save(joined, "joined-nodes")
        rounds.append(joined)
        for end in ("a", "b"):
            links = links.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("joined", end)
        links = save(links.filter("a <> b").distinct(), "links")

    def follow(later: DataFrame, joined: DataFrame) -> DataFrame:
        later = later.select(F.col("node").alias("joined"), F.col("joined").alias("root"))
        return joined.join(later, "joined", "left").select("node", F.coalesce("root", "joined").alias("joined"))

    roots = save(reduce(follow, reversed(rounds)), "roots")
    smallest = save(roots.groupBy("joined").agg(F.min("node").alias("component")), "smallest-nodes")
    return roots.join(smallest, "joined").select("node", "component")
