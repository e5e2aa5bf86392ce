"""How report headers change over time, per target."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def schema_drift(parsed: DataFrame) -> DataFrame:
    """Gas days on which a target's set of column names differs from its previous day.

    ``parsed`` holds usable parsed documents with source, target, post_date and header.
    """
    names = parsed.select("source", "target", "post_date", F.explode("header").alias("name")).distinct()
    per_day = names.groupBy("source", "target", "post_date").agg(F.array_sort(F.collect_list("name")).alias("names"))
    w = Window.partitionBy("source", "target").orderBy("post_date")
    d = per_day.withColumn("previous_day", F.lag("post_date").over(w)).withColumn("prev", F.lag("names").over(w))
    d = d.where(F.col("previous_day").isNotNull() & (F.col("names") != F.col("prev")))
    return d.select(
        "source",
        "target",
        "post_date",
        "previous_day",
        F.array_sort(F.array_except("names", "prev")).alias("added"),
        F.array_sort(F.array_except("prev", "names")).alias("removed"),
    )
