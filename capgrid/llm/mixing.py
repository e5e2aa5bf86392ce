"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order, again from the front after the last. A document's
virtual finish time is its source's words up to and with it, divided by the source's
weight. Sorted by finish time over all sources and cut at the total budget, the queue holds each
source in proportion to its weight, until a source runs out of allowed repeats and the others share
the rest.

Everything is DataFrame functions on narrow rows without texts. Running sums are taken in parts of a
bounded number of rows, so that a source with a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capgrid.llm.tables import save, small

WORDS = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
ROWS_IN_PART = 2_000


def source_targets(counted: DataFrame, weights: int = 3) -> DataFrame:
    """Per source: size, weight and target, in words.

    Sources weigh 1, 2, ... ``weights`` and so on, by code point with null last, and share all words.
    No target is above ``MAX_REPEATS`` times its source's size; what is over goes to the
    others by weight. Sources are filled up in the order in which they reach that limit: the water
    level, words per weight, is the highest that any number of filled sources leaves for the rest.
    The windows have one row for each source.
    """
    sources = counted.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    limit = F.col("source_size") * MAX_REPEATS
    filled_first = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    earlier = filled_first.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    words_left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    sources = sources.withColumn("weight", (1 + place % weights).cast("long"))
    level = F.max("level").over(every)
    target = F.least(limit.cast("double"), F.col("weight") * level)
    return sources.withColumn("level", words_left / weight_left).withColumn("target", target).drop("level")


def _running_sum(rows: DataFrame, parts: list[str], order: list[str], keys: list[str]) -> DataFrame:
    """``rows`` with ``running``, the sum of ``size`` up to each row by part and then by ``order``.

    ``parts``: columns that cut the rows, the last one in the running order. ``keys``: the first of
    them, within which the sum runs.
    """
    totals = rows.groupBy(*parts).agg(F.sum("size").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy(parts[-1]).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_total").over(earlier), F.lit(0))
    totals = small(totals.select(*[F.col(x).alias(f"_{x}") for x in parts], before.alias("_before")))
    inside = F.sum("size").over(Window.partitionBy(*parts).orderBy(*order))
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in parts]
    placed = rows.withColumn("_inside", inside).join(totals, same)
    return placed.withColumn("running", F.col("_inside") + F.col("_before")).select(*rows.columns, "running")


def plan_mix(documents: DataFrame) -> DataFrame:
    """How often each document goes into the mix: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``repeats`` and ``taken`` (words, repeats counted).

    Rows that share ``doc_id`` and ``source`` are one document. Null texts have no words; documents
    without words are taken with what precedes them in the queue.
    """
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORDS)), F.lit(0)).cast("bigint")
    sized = documents.select("doc_id", "source", words.alias("size"))
    counted = save(sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "mix-sizes")
    total = counted.agg(F.sum("size").alias("words")).first()
    budget = total.words or 0

    sources = small(save(source_targets(counted), "mix-sources").withColumnRenamed("source", "_source"))
    queue = counted.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    queue = queue.withColumn("turn", F.xxhash64("doc_id", F.lit("turn")))
    parts, share = F.floor(F.col("source_rows") / ROWS_IN_PART) + 1, F.col("turn") / F.lit(2.0**64) + 0.5
    queue = queue.withColumn("part", F.floor(share * parts))
    queue = _running_sum(queue, ["source", "part"], ["turn", "doc_id"], ["source"])
    # a source is queued as often as its target may need it
    passes = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(MAX_REPEATS - 1))
    queue = queue.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("bigint"), passes.cast("bigint"))))
    finish = (F.col("pass") * F.col("source_size") + F.col("running")) / F.col("weight")
    queue = queue.select("doc_id", "source", "size", "source_size", "target", "pass", finish.alias("finish"))

    ranged = queue.repartitionByRange("finish", "doc_id").withColumn("range", F.spark_partition_id())
    ranged = _running_sum(save(ranged, "mix-queue"), ["range"], ["finish", "doc_id", "source", "pass"], [])
    chosen = (F.col("running") <= budget).cast("bigint")
    return ranged.groupBy("doc_id", "source").agg(
        *[F.first(x).alias(x) for x in ("size", "source_size", "target")],
        F.sum(chosen).alias("repeats"),
        F.sum(chosen * F.col("size")).alias("taken"),
    )


def mix(documents: DataFrame) -> DataFrame:
    """``documents`` as mixed: each row as often as :func:`plan_mix` takes it, with the same columns."""
    plan = plan_mix(documents).filter("repeats > 0")
    plan = small(save(plan.select(F.col("doc_id").alias("_id"), F.col("source").alias("_from"), "repeats"), "mix"))
    plan = plan.withColumnRenamed("repeats", "_repeats")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_from"))
    chosen = documents.join(plan, same)
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_repeats"))).select(documents.columns)
