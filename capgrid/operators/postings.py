"""Index pages: their links, the postings they list, and each task's posting.

An index page lists report postings as links whose text (before the first line
feed) names a gas day as MM/dd/yyyy and, after it, a cycle name. A task takes the
first link in document order naming its day and then its cycle; the posting's
sequence number is the first run of digits in that link's href.

Tasks meet links through an equi-join on (page, date text): each link is exploded
over the dates its first line contains, so a task only meets links that name its
day, never every link of its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capgrid.operators.reports import good_responses
from capgrid.sources.archive import Tables
from capgrid.sources.markup import page_anchors

DATE_TEXT = r"[0-9]{2}/[0-9]{2}/[0-9]{4}"
DIGITS = r"([0-9]+)"
REVISED = "(revised)"


def first_line(text: Column) -> Column:
    return F.substring_index(text, "\n", 1)


def sequence_number(href: Column) -> Column:
    """The first maximal run of digits anywhere in the href, as text; null when none."""
    return F.nullif(F.regexp_extract(href, DIGITS, 1), F.lit(""))


def index_pages(tables: Tables) -> DataFrame:
    """Good index pages of indexed_csv sources (copies once), body included."""
    return good_responses(tables, "page", ("indexed_csv",))


def extract_anchors(tables: Tables) -> DataFrame:
    """Every link of every good index page: (response_id, pos, href, text)."""
    pages = index_pages(tables).select("response_id", "body", "encoding")
    return page_anchors(pages, ["response_id"])


def anchors_by_date(anchors: DataFrame) -> DataFrame:
    """Links exploded over the distinct date texts in their first line (``date_text``)."""
    fl = first_line(F.col("text"))
    return anchors.withColumn("first_line", fl).withColumn(
        "date_text", F.explode(F.array_distinct(F.regexp_extract_all(F.col("first_line"), F.lit(DATE_TEXT), 0)))
    )


def names_cycle_after_date(date_text: Column, cycle_name: Column) -> Column:
    """The first line holds ``cycle_name`` after the first occurrence of ``date_text``."""
    after = F.instr(F.col("first_line"), date_text) + F.length(date_text)
    return F.call_function("locate", cycle_name, F.col("first_line"), after) > 0


def match_postings(task_pages: DataFrame, anchors: DataFrame) -> DataFrame:
    """Links of each task's index page that name its day and then its cycle.

    ``task_pages`` holds (task columns, page_response_id, request_date, cycle_name);
    ``anchors`` holds (response_id, pos, href, text).
    """
    by_date = anchors_by_date(anchors).withColumnRenamed("response_id", "page_response_id")
    joined = task_pages.join(
        by_date,
        (task_pages["page_response_id"] == by_date["page_response_id"])
        & (task_pages["request_date"] == by_date["date_text"]),
    ).drop(by_date["page_response_id"])
    return joined.where(names_cycle_after_date(F.col("date_text"), F.col("cycle_name")))


def first_posting(matches: DataFrame, key: list[str]) -> DataFrame:
    """Per task, the matching link with the smallest position (its href may be null)."""
    best = F.min_by(F.struct("pos", "href"), F.col("pos"))
    return matches.groupBy(*key).agg(best.alias("m")).select(*key, F.col("m.pos").alias("pos"), F.col("m.href").alias("href"))


# ----------------------------------------------------------------- page catalogue


def posting_index_catalog(tables: Tables) -> DataFrame:
    """Every posting link of every good index page: gas day, cycle name, revision, seq."""
    pages = index_pages(tables).select("response_id", "source", "target", "body", "encoding")
    anchors = page_anchors(pages, ["response_id", "source", "target"])
    anchors = anchors.join(tables.cycle_names(), "source")
    fl = F.col("first_line")
    date_text = F.regexp_extract(fl, DATE_TEXT, 0)
    start = F.instr(fl, F.col("date_text")) + F.length(F.col("date_text"))
    candidates = F.filter(
        F.transform(
            "names",
            lambda n: F.struct(F.call_function("locate", n, fl, start).alias("p"), (-F.length(n)).alias("l"), n.alias("name")),
        ),
        lambda c: c["p"] > 0,
    )
    a = anchors.withColumn("first_line", first_line(F.col("text"))).withColumn("date_text", F.nullif(date_text, F.lit("")))
    a = a.withColumn("pick", F.array_min(candidates))
    a = a.where(F.col("date_text").isNotNull() & F.col("pick").isNotNull())
    a = a.withColumn("gas_day", F.try_to_date(F.col("date_text"), "MM/dd/yyyy"))
    return a.where(F.col("gas_day").isNotNull()).select(
        "response_id",
        "target",
        "pos",
        "gas_day",
        F.col("pick.name").alias("cycle_name"),
        F.col("text").contains(REVISED).alias("revised"),
        sequence_number(F.col("href")).alias("seq"),
    )


def _numeric_order(seqs: Column) -> Column:
    keyed = F.transform(
        seqs,
        lambda s: F.struct(
            F.length(F.regexp_replace(s, "^0+", "")).alias("n"), F.regexp_replace(s, "^0+", "").alias("d"), s.alias("s")
        ),
    )
    return F.transform(F.array_sort(keyed), lambda x: x["s"])


def posting_revisions(tables: Tables) -> DataFrame:
    """Gas days and cycles listed with two or more distinct postings on the index pages."""
    cat = posting_index_catalog(tables).where(F.col("seq").isNotNull())
    distinct = cat.select("target", "gas_day", "cycle_name", "seq").distinct()
    grouped = distinct.groupBy("target", "gas_day", "cycle_name").agg(F.collect_list("seq").alias("seqs"))
    return grouped.where(F.size("seqs") >= 2).select(
        "target", "gas_day", "cycle_name", F.size("seqs").cast("long").alias("postings"), _numeric_order(F.col("seqs")).alias("seqs")
    )


def uncollected_postings(tables: Tables) -> DataFrame:
    """Listed postings for which the archive holds no report for that target, day and cycle."""
    pages = index_pages(tables).select("response_id", "source")
    cat = posting_index_catalog(tables).where(F.col("seq").isNotNull()).join(pages, "response_id")
    cat = cat.join(tables.cycles(), ["source", "cycle_name"])
    reports = (
        tables.responses.where(F.col("kind") == "report")
        .select("source", "target", F.col("post_date").alias("gas_day"), "cycle")
        .distinct()
    )
    missing = cat.join(reports, ["source", "target", "gas_day", "cycle"], "left_anti")
    return missing.select("target", "gas_day", "cycle_name", "seq").distinct()
