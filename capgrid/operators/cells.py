"""The parsed-document form shared by every report format, and its cell table.

A parsed document is one row holding ``header`` (its column names after the naming
rules) and ``rows`` (its data rows, each an array of cell texts), plus a
``parse_error`` that is null when the document is usable. ``document_cells``
explodes that into one row per cell. Everything is a narrow, per-row transform:
parsing a document never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The missing-value tokens that read as null (pandas' default list), exactly and
# case-sensitively; the empty string is one of them.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

UNNAMED_PREFIX = "Unnamed"


def with_named_columns(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Apply the header naming rules to the array column ``raw`` into ``out``.

    A blank (empty or null) name at 0-based position i becomes ``Unnamed: i``; the
    k-th repeat of a name (k >= 1, counted over the names before it) becomes
    ``name.k``. Names are otherwise kept exactly, white space and case included.
    """
    tmp = f"__named_{out}"
    df = df.withColumn(
        tmp,
        F.transform(
            F.col(raw),
            lambda x, i: F.when(x.isNull() | (x == ""), F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(x),
        ),
    )
    named = F.col(tmp)
    df = df.withColumn(
        out,
        F.transform(
            named,
            lambda x, i: F.when(
                F.size(F.filter(F.slice(named, 1, i), lambda y: y == x)) > 0,
                F.concat(x, F.lit("."), F.size(F.filter(F.slice(named, 1, i), lambda y: y == x)).cast("string")),
            ).otherwise(x),
        ),
    )
    return df.drop(tmp)


def materialize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute ``columns`` once per row and hide how they were computed.

    The columns come out of a one-element generator, so later filters and
    projections refer to its output instead of inlining (and so repeating) the
    expressions that produced them, such as a whole-document regular expression.
    """
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))


def document_cells(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per header name (row_idx and value null) and per cell of every data row.

    Short rows are padded with null cells; ``docs`` must hold only usable
    documents (no row longer than its header).
    """
    empty = F.array().cast("array<string>")
    items = F.concat(
        F.array(F.struct(F.lit(None).cast("int").alias("row_idx"), empty.alias("fields"))),
        F.transform(F.col("rows"), lambda r, i: F.struct(i.cast("int").alias("row_idx"), r.alias("fields"))),
    )
    rows = docs.select(*keys, "header", F.inline(items))
    zipped = F.arrays_zip(F.col("header").alias("n"), F.col("fields").alias("v"))
    cells = rows.select(*keys, "row_idx", F.posexplode(zipped).alias("col_pos", "nv"))
    return cells.select(
        *keys,
        "row_idx",
        F.col("col_pos").cast("int"),
        F.col("nv.n").alias("column_name"),
        F.when(F.col("row_idx").isNotNull(), F.col("nv.v")).alias("value"),
    )


def null_token(value: Column) -> Column:
    return value.isin(*NULL_TOKENS)


def normalize_nulls(cells: DataFrame) -> DataFrame:
    """Missing-value tokens in data cells become null; header rows are unchanged."""
    return cells.withColumn(
        "value", F.when(F.col("row_idx").isNotNull() & null_token(F.col("value")), F.lit(None)).otherwise(F.col("value"))
    )


def unnamed(name: Column) -> Column:
    return name.startswith(UNNAMED_PREFIX)


def drop_unnamed_columns(cells: DataFrame) -> DataFrame:
    """Cells of columns whose name starts with 'Unnamed' removed, header rows included."""
    return cells.where(~unnamed(F.col("column_name")))
