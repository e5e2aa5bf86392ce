"""Comma- and tab-separated report documents, parsed inside the JVM.

The whole body is split into records with one regular expression that opens a
quoted field only at the start of a field, so quoted separators and line breaks
stay inside their field and a stray quote in the middle of a field (``12" main``)
is data. Each record is split into fields the same way, quotes are removed and
``""`` becomes ``"``. Blank lines are skipped, the first record is the header, the
rest are data rows. Every step is a built-in SQL expression; only decoding the
bytes by their declared charset runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capgrid.functions.udfs import decode_text
from capgrid.operators.cells import materialize, with_named_columns

# Java-regex spelling of each supported separator.
_SEP = {",": ",", "\t": "\\t"}

# Possessive groups: a field of any length is matched without recursion.
QUOTED_FIELD = r'^"((?:[^"]++|"")*+)"(.*)$'


def record_pattern(sep: str) -> str:
    s = _SEP[sep]
    return rf'(?:(?<![^{s}\r\n])"(?:[^"]++|"")*+"|[^\r\n])++'


def field_pattern(sep: str) -> str:
    s = _SEP[sep]
    return rf'{s}("(?:[^"]++|"")*+"[^{s}]*|[^{s}]*)'


def blank_pattern(sep: str) -> str:
    # A line of spaces (and tabs, unless the tab separates fields) is blank.
    return r"^[ ]*$" if sep == "\t" else r"^[ \t]*$"


def _unquote(field):
    return F.when(
        field.startswith('"') & field.rlike(QUOTED_FIELD),
        F.concat(
            F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"')),
            F.regexp_extract(field, QUOTED_FIELD, 2),
        ),
    ).otherwise(field)


def split_fields(text: Column, sep: str) -> Column:
    """Non-blank records of ``text``, each split into unquoted fields."""
    records = F.filter(
        F.regexp_extract_all(text, F.lit(record_pattern(sep)), 0),
        lambda r: ~r.rlike(blank_pattern(sep)),
    )
    fields = F.lit(field_pattern(sep))
    return F.transform(records, lambda r: F.transform(F.regexp_extract_all(F.concat(F.lit(sep), r), fields, 1), _unquote))


def header_record(split: Column) -> Column:
    return F.when(F.size(split) > 0, F.try_element_at(split, F.lit(1)))


def data_records(split: Column) -> Column:
    return F.when(F.size(split) > 0, F.slice(split, 2, F.greatest(F.size(split) - 1, F.lit(0))))


def delimited_error(split: Column, header: Column, rows: Column) -> Column:
    width = F.size(header)
    return F.when(F.size(split) == 0, F.lit("no_header")).when(F.exists(rows, lambda r: F.size(r) > width), F.lit("ragged_row"))


def parse_delimited(docs: DataFrame, sep: str, text: str = "text") -> DataFrame:
    """Add ``header``, ``rows`` and ``parse_error`` to each document.

    ``parse_error`` is ``no_header`` for a body of blank lines and ``ragged_row`` when
    a data row has more fields than the header; such documents give no cells.
    """
    out = docs.withColumn("__split", split_fields(F.col(text), sep))
    out = out.withColumn("__raw_header", header_record(F.col("__split")))
    out = with_named_columns(out, "__raw_header", "header")
    out = out.withColumn("rows", data_records(F.col("__split")))
    out = out.withColumn("parse_error", delimited_error(F.col("__split"), F.col("header"), F.col("rows")))
    out = out.drop("__split", "__raw_header")
    return materialize(out, ["header", "rows", "parse_error"])


def decoded(docs: DataFrame) -> DataFrame:
    """Documents with ``text``: the body decoded by its ``encoding`` (UTF-8 when null)."""
    return docs.withColumn("text", decode_text(F.col("body"), F.col("encoding"))).drop("body")


def parse_csv_documents(docs: DataFrame) -> DataFrame:
    return parse_delimited(decoded(docs), ",").drop("text")


def parse_tsv_documents(docs: DataFrame) -> DataFrame:
    return parse_delimited(decoded(docs), "\t").drop("text")
