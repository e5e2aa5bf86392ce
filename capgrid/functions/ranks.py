"""Exact order statistics per group without gathering a group into one task.

``exact_quantiles`` returns, per group, the value at rank ``ceil(q * n)`` (1-based,
ascending, at least 1). A Greenwald-Khanna sketch (``percentile_approx``) first
brackets that rank within ``2 * n / accuracy`` positions; one more pass counts the
values below the bracket and ranks only the values inside it. The ranking window
therefore sees at most about ``4 * n / accuracy`` distinct values per group instead
of ``n`` rows (repeated values are counted first), and a group holding a third of
all rows is still spread over all tasks until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame, keys: list[str], value: str, targets: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """One row per group of ``keys`` with one column per entry of ``targets``."""
    margin = 2.0 / accuracy
    vals = df.select(*keys, F.col(value).alias("__v")).where(F.col("__v").isNotNull())
    names = list(targets)
    qs = [targets[n] for n in names]
    probes = [max(0.0, q - margin) for q in qs] + [min(1.0, q + margin) for q in qs]
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.percentile_approx("__v", probes, accuracy).alias("__p")
    )
    per_target = stats.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("t"),
                        F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("__n"))).cast("long").alias("k"),
                        F.col("__p")[i].alias("lo"),
                        F.col("__p")[len(names) + i].alias("hi"),
                    )
                    for i, (name, q) in enumerate(zip(names, qs))
                ]
            )
        ).alias("b"),
    ).select(*keys, "b.t", "b.k", "b.lo", "b.hi")
    located = vals.join(per_target, keys)
    below = located.groupBy(*keys, "t").agg(F.count(F.when(F.col("__v") < F.col("lo"), 1)).alias("c_lo"))
    # Rows inside the bracket are counted per distinct value before ranking, so a value
    # repeated by a large share of the group is one row for the window, not many.
    in_band = (F.col("__v") >= F.col("lo")) & (F.col("__v") <= F.col("hi"))
    band = located.where(in_band).groupBy(*keys, "t", "k", "__v").agg(F.count(F.lit(1)).alias("__c"))
    band = band.join(below, [*keys, "t"])
    w = Window.partitionBy(*keys, "t").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = band.withColumn("__cum", F.sum("__c").over(w)).where(F.col("__cum") >= F.col("k") - F.col("c_lo"))
    picked = reached.groupBy(*keys, "t").agg(F.min("__v").alias("__v"))
    return picked.groupBy(*keys).agg(
        *[F.first(F.when(F.col("t") == name, F.col("__v")), ignorenulls=True).alias(name) for name in names]
    )
