"""Capacity of each location across all sources, read from report cells by column name.

Sites name the same quantity differently; ``CAPACITY_COLUMNS`` lists the names that count for each
output column. Letter case does not matter, white space does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capgrid.operators.cells import materialize, null_token

REPORT_KEY = ("source", "target", "post_date", "cycle")

CAPACITY_COLUMNS = {
    "location": ("Loc",),
    "location_name": ("Loc Name",),
    "design_capacity": ("DC", "Design Capacity"),
    "operating_capacity": ("OPC", "Operating Capacity"),
    "scheduled_quantity": ("TSQ", "Scheduled Quantity", "Total Scheduled", "Total Scheduled Quantity"),
    "available_capacity": ("OAC", "Available", "Operationally Available", "Operationally Available Capacity"),
}
FLOW_COLUMNS = CAPACITY_COLUMNS | {"flow": ("Flow Ind",)}
"""The same with the direction of flow: ``R`` for a receipt, ``D`` for a delivery."""
TEXT_COLUMNS = ("location", "location_name", "flow")


def quantity(text: Column) -> Column:
    """A number written with an optional sign, fraction and commas between digits; null for other text."""
    plain = F.regexp_replace(text, "(?<=[0-9]),(?=[0-9])", "")
    return F.when(plain.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), plain.try_cast("double"))


def capacity_by_location(
    cells: DataFrame, columns: dict[str, tuple[str, ...]] = CAPACITY_COLUMNS, key: tuple[str, ...] = REPORT_KEY
) -> DataFrame:
    """One row per data row of ``cells``, with its location and quantities.

    If several report columns match, the first one counts, even where it is null. ``key`` names a report.
    """

    def first_match(names: tuple[str, ...]) -> Column:
        matches = F.lower("column_name").isin(*[name.lower() for name in names])
        return F.min_by(F.struct("value"), F.when(matches, F.col("col_pos")))["value"]

    found = cells.groupBy(*key, "row_idx").agg(*[first_match(names).alias(c) for c, names in columns.items()])
    return _with_quantities(found, columns, key)


def _with_quantities(found: DataFrame, columns: dict[str, tuple[str, ...]], key: tuple[str, ...]) -> DataFrame:
    typed = [F.col(c) if c in TEXT_COLUMNS else quantity(F.col(c)).alias(c) for c in columns]
    return found.select(*key, "row_idx", *typed)


def capacity_of_documents(
    parsed: DataFrame, columns: dict[str, tuple[str, ...]] = CAPACITY_COLUMNS, key: tuple[str, ...] = REPORT_KEY
) -> DataFrame:
    """The rows of :func:`capacity_by_location`, taken from parsed documents, each of which is there once.

    A row is found by the names in its own document's header, so no cell is moved to meet the others of its row.
    """

    def place(names: tuple[str, ...]) -> Column:
        matches = F.transform("header", lambda name: F.lower(name).isin(*[n.lower() for n in names]))
        return F.array_position(matches, True).cast("int")

    places = F.struct(*[F.nullif(place(names), F.lit(0)).alias(c) for c, names in columns.items()])
    docs = parsed.where(F.col("parse_error").isNull()).select(*key, "rows", places.alias("places"))
    rows = materialize(docs, ["places"]).select(*key, "places", F.posexplode("rows").alias("row_idx", "fields"))
    values = {c: F.try_element_at("fields", F.col("places")[c]) for c in columns}
    found = rows.select(*key, F.col("row_idx").cast("int"), *[F.when(~null_token(v), v).alias(c) for c, v in values.items()])
    return _with_quantities(found, columns, key)


def changes_between_cycles(capacity: DataFrame) -> DataFrame:
    """Each location's scheduled and available totals in a report and in the one of the cycle before.

    A location that only one of the two reports lists has nulls for the other. Every total is sent
    to its own report and to the next one, so the two sides meet in one aggregation, without a self-join.
    """
    rows = capacity.where(F.col("location").isNotNull() & F.col("cycle").isNotNull())
    totals = rows.groupBy(*REPORT_KEY, "location").agg(
        F.sum("scheduled_quantity").alias("scheduled"), F.sum("available_capacity").alias("available")
    )
    by_cycle = Window.partitionBy("source", "target", "post_date").orderBy("cycle")
    reports = rows.select(*REPORT_KEY).distinct().select(
        *REPORT_KEY, F.lag("cycle").over(by_cycle).alias("previous"), F.lead("cycle").over(by_cycle).alias("next")
    )
    nothing = F.lit(None).cast("double")
    own = F.struct(
        F.col("cycle").alias("cycle"),
        F.col("previous").alias("previous_cycle"),
        nothing.alias("previous_scheduled"),
        F.col("scheduled").alias("scheduled"),
        nothing.alias("previous_available"),
        F.col("available").alias("available"),
    )
    following = F.struct(
        F.col("next").alias("cycle"),
        F.col("cycle").alias("previous_cycle"),
        F.col("scheduled").alias("previous_scheduled"),
        nothing.alias("scheduled"),
        F.col("available").alias("previous_available"),
        nothing.alias("available"),
    )
    sides = totals.join(reports, list(REPORT_KEY)).select(
        "source", "target", "post_date", "location", F.inline(F.array(own, following))
    )
    sides = sides.where(F.col("cycle").isNotNull() & F.col("previous_cycle").isNotNull())
    quantities = ("previous_scheduled", "scheduled", "previous_available", "available")
    key = [*REPORT_KEY, "previous_cycle", "location"]
    return sides.groupBy(*key).agg(*[F.max(x).alias(x) for x in quantities])


def capacity_outages(capacity: DataFrame) -> DataFrame:
    """Spells of consecutive gas days on which a location had no capacity available.

    Only a day's last reported cycle counts. A location is out if it has quantities there and none is above 0.
    """
    day = ["source", "target", "post_date"]
    best = capacity.groupBy(*REPORT_KEY, "location").agg(F.max("available_capacity").alias("available"))
    last = capacity.groupBy(*day).agg(F.max("cycle").alias("last_cycle"))
    out = best.join(last, day).where(F.col("cycle").eqNullSafe(F.col("last_cycle")))
    out = out.where(F.col("location").isNotNull() & (F.col("available") <= 0))
    place = F.row_number().over(Window.partitionBy("source", "target", "location").orderBy("post_date"))
    spells = out.withColumn("spell", F.date_sub("post_date", place)).groupBy("source", "target", "location", "spell")
    return spells.agg(
        F.min("post_date").alias("first_day"), F.max("post_date").alias("last_day"), F.count("*").cast("int").alias("days")
    ).drop("spell")


def scheduled_above_capacity(capacity: DataFrame) -> DataFrame:
    """Rows that schedule more than the location can take, with the ``excess``. Each row is judged alone."""
    above = capacity.where(F.col("scheduled_quantity") > F.col("operating_capacity"))
    return above.withColumn("excess", F.col("scheduled_quantity") - F.col("operating_capacity"))


def pipeline_flow_balance(capacity: DataFrame, targets: DataFrame) -> DataFrame:
    """Scheduled quantities into and out of each pipeline, per gas day and cycle.

    ``capacity`` has the column ``flow``. Targets with the same ``pipeline_code`` are one pipeline; a target
    without code is one of its own.
    """
    pipeline = F.coalesce("pipeline_code", "target").alias("pipeline")
    rows = capacity.join(targets.select("source", "target", pipeline), ["source", "target"])
    flow = F.when(F.col("flow").isin("R", "D"), F.col("flow")).otherwise("")
    total = lambda kind: F.coalesce(F.sum(F.when(flow == kind, F.col("scheduled_quantity"))), F.lit(0.0))
    sums = rows.groupBy("source", "pipeline", "post_date", "cycle").agg(
        total("R").alias("receipts"),
        total("D").alias("deliveries"),
        total("").alias("undirected"),
        F.count_if(F.col("scheduled_quantity").isNull()).alias("unknown"),
    )
    balance = (F.col("receipts") - F.col("deliveries")).alias("balance")
    return sums.select("source", "pipeline", "post_date", "cycle", "receipts", "deliveries", "undirected", balance, "unknown")


def monthly_utilization(capacity: DataFrame) -> DataFrame:
    """Mean and peak share of its operating capacity that each location had scheduled, per month.

    Only a day's last reported cycle counts, and of its rows those with both quantities.
    """
    day = ["source", "target", "post_date"]
    last = capacity.groupBy(*day).agg(F.max("cycle").alias("last_cycle"))
    rows = capacity.join(last, day).where(F.col("cycle").eqNullSafe(F.col("last_cycle")) & F.col("location").isNotNull())
    rows = rows.where(F.col("scheduled_quantity").isNotNull() & F.col("operating_capacity").isNotNull())
    days = rows.groupBy(*day, "location").agg(F.sum("scheduled_quantity").alias("scheduled"), F.sum("operating_capacity").alias("operating"))
    days = days.where("operating > 0").withColumn("used", F.col("scheduled") / F.col("operating"))
    month = F.trunc("post_date", "month").alias("month")
    return days.groupBy("source", "target", "location", month).agg(
        F.count("*").cast("int").alias("days"),
        F.mean("used").alias("mean_utilization"),
        F.max("used").alias("peak_utilization"),
        F.min_by("post_date", F.struct(-F.col("used"), "post_date")).alias("peak_day"),
    )


def capacity_history(capacity: DataFrame) -> DataFrame:
    """Every version of each location's figures, from the report that first showed it to the one that ended it.

    ``capacity`` has the rows of all reports, with ``response_id`` and ``fetched_at``. The reports of one target,
    gas day and cycle replace one another in the order of fetching. A location listed several times in a
    report has the sum of its rows there.
    """
    report = [*REPORT_KEY, "response_id", "fetched_at"]
    figures = {"operating": "operating_capacity", "scheduled": "scheduled_quantity", "available": "available_capacity"}
    listed = capacity.where(F.col("location").isNotNull())
    # sums of the same fractions may differ in their last digits
    sums = [F.round(F.sum(column), 6).alias(name) for name, column in figures.items()]
    listed = listed.groupBy(*report, "location").agg(*sums)
    order = Window.partitionBy(*REPORT_KEY).orderBy("fetched_at", "response_id")
    reports = listed.select(*report).distinct()
    reports = reports.select("response_id", F.row_number().over(order).alias("place"), F.lead("fetched_at").over(order).alias("replaced_at"))
    versions = listed.join(reports, "response_id")
    by_location = Window.partitionBy(*REPORT_KEY, "location").orderBy("place")
    before = F.lag(F.struct("place", *figures)).over(by_location)
    same = F.struct(*figures).eqNullSafe(F.struct(*(before[x].alias(x) for x in figures)))
    new = ~(same & F.coalesce(before["place"] == F.col("place") - 1, F.lit(False)))
    versions = versions.withColumn("new", new.cast("int")).withColumn("version", F.sum("new").over(by_location))
    first = F.min_by(F.struct("response_id", "fetched_at", *figures), "place").alias("first")
    versions = versions.groupBy(*REPORT_KEY, "location", "version").agg(first, F.max_by("replaced_at", "place").alias("known_until"))
    return versions.select(
        *REPORT_KEY, "location", "first.response_id", F.col("first.fetched_at").alias("known_from"), "known_until", *(f"first.{x}" for x in figures)
    )
