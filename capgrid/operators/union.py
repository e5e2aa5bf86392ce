"""Per-source union of collected documents by column name, and column profiles.

The union's columns are a source's distinct column names in first-seen order.
They form a table with one row per source, which is joined to the documents; the
union rows are then produced per document, with no shuffle of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capgrid.operators.cells import null_token, unnamed
from capgrid.session import cut_lineage
from capgrid.sources.archive import bounded_broadcast

BROADCAST_NAMES = 200_000

LINEAGE_NAMES = ("source", "target", "target_ord", "post_date", "cycle", "row_idx", "job_id")

INT_TEXT = r"^[+-]?[0-9]+\z"
DEC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_FLOAT = r"(?i)^[+-]?(inf|infinity|nan)\z"
BOOL_TEXT = ("True", "TRUE", "true", "False", "FALSE", "false")


def union_columns(cells_with_headers: DataFrame) -> DataFrame:
    """(source, column_name, col_order): names by first appearance, documents ordered by
    target_ord, post_date, cycle, run_id and names by col_pos within a document."""
    first = cells_with_headers.where(F.col("row_idx").isNull()).groupBy("source", "column_name").agg(
        F.min(F.struct("target_ord", "post_date", "cycle", "run_id", "col_pos")).alias("first_seen")
    )
    w = Window.partitionBy("source").orderBy("first_seen", "column_name")
    return first.select("source", "column_name", (F.row_number().over(w) - 1).cast("int").alias("col_order"))


def union_layout(cells_with_headers: DataFrame) -> DataFrame:
    """(source, __names): each source's union column names in order, one row per source.

    It is broadcast while all names together, counted, are few; names can grow with the data.
    """
    columns = cut_lineage(union_columns(cells_with_headers))
    ordered = F.array_sort(F.collect_list(F.struct("col_order", "column_name")))
    layout = columns.groupBy("source").agg(ordered["column_name"].alias("__names"))
    return F.broadcast(layout) if columns.count() <= BROADCAST_NAMES else layout


def union_rows(parsed: DataFrame, layout: DataFrame, keys: list[str]) -> DataFrame:
    """One row per data row of every usable document and per union column of its source.

    Values come from the document's own header position for that name (null when
    the document lacks it); missing-value tokens are null.
    """
    docs = parsed.where(F.col("parse_error").isNull()).join(layout, "source")
    docs = docs.withColumn("__idx", F.transform("__names", lambda n: F.array_position(F.col("header"), n).cast("int")))
    rows = docs.select(*keys, "__names", "__idx", F.posexplode("rows").alias("row_idx", "fields"))
    values = F.transform(
        "__idx", lambda i: F.when(i > 0, F.try_element_at(F.col("fields"), i))
    )
    cells = rows.select(*keys, F.col("row_idx").cast("int"), F.posexplode(F.arrays_zip(F.col("__names").alias("n"), values.alias("v"))).alias("col_order", "nv"))
    value = F.col("nv.v")
    return cells.select(
        *keys,
        "row_idx",
        F.col("col_order").cast("int"),
        F.col("nv.n").alias("column_name"),
        F.when(null_token(value), F.lit(None)).otherwise(value).alias("value"),
    )


def filled_cells(header: Column, rows: Column) -> Column:
    """Per header name of a document, how many of its data rows hold a value."""
    return F.transform(
        header, lambda name, at: F.size(F.filter(rows, lambda row: ~null_token(F.try_element_at(row, at + 1)))).cast("long")
    )


def document_columns(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """A row per usable document and header name: ``col_pos``, ``column_name``, ``filled`` and the document's ``rows``.

    ``parsed`` must hold ``filled`` (see :func:`filled_cells`). Unnamed columns of ``indexed_csv`` reports are left out.
    """
    docs = parsed.where(F.col("parse_error").isNull())
    names = F.posexplode(F.arrays_zip(F.col("header").alias("name"), F.col("filled").alias("filled"))).alias("col_pos", "x")
    columns = docs.select(*keys, "exchange", F.size("rows").alias("rows"), names)
    columns = columns.select(*keys, "exchange", "rows", "col_pos", F.col("x.name").alias("column_name"), F.col("x.filled").alias("filled"))
    return columns.where(~((F.col("exchange") == "indexed_csv") & unnamed(F.col("column_name"))))


def column_counts(parsed: DataFrame) -> DataFrame:
    """Per source and union column: non-null cells and the source's data rows.

    Documents count their own cells when they are parsed; here only these counts are added up.
    """
    counts = document_columns(parsed, ["source"]).groupBy("source", "column_name").agg(F.sum("filled").alias("non_null"))
    rows = parsed.where(F.col("parse_error").isNull()).groupBy("source").agg(F.sum(F.size("rows")).alias("rows"))
    return counts.join(rows, "source").select("source", "column_name", "non_null", "rows")


def literal_types(value: Column):
    is_int = value.rlike(INT_TEXT) & value.try_cast("bigint").isNotNull()
    is_dec = value.rlike(DEC_TEXT) | value.rlike(SPECIAL_FLOAT)
    is_bool = value.isin(*BOOL_TEXT)
    return is_int, is_dec, is_bool


def narrowest_type(all_int: Column, all_dec: Column, all_bool: Column) -> Column:
    """The type of values of which all are of a kind; a column without values is a string."""
    return (
        F.when(all_int, F.lit("bigint"))
        .when(all_dec, F.lit("double"))
        .when(all_bool, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def infer_column_types(cells_with_headers: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group (default source and column_name): the narrowest of bigint, double,
    boolean and string that fits every non-null value, and the non-null count."""
    by = by or ["source", "column_name"]
    filled = F.col("value").isNotNull()
    is_int, is_dec, is_bool = (F.bool_and(F.when(filled, fits)) for fits in literal_types(F.col("value")))
    typed = cells_with_headers.where(F.col("row_idx").isNotNull()).groupBy(*by).agg(
        F.count("value").alias("non_null"), is_int.alias("all_int"), is_dec.alias("all_dec"), is_bool.alias("all_bool")
    )
    return typed.select(
        *by,
        narrowest_type(F.col("all_int"), F.col("all_dec"), F.col("all_bool")).alias("inferred_type"),
        F.col("non_null").cast("long"),
    )


def value_types_by_day(cells: DataFrame) -> DataFrame:
    """The narrowest type of each column's values per gas day, and the type on the latest day before
    that had values. Days without any give no row."""
    types = infer_column_types(cells, ["source", "column_name", "post_date"]).where("non_null > 0")
    earlier = Window.partitionBy("source", "column_name").orderBy("post_date")
    return types.select(
        "source",
        "column_name",
        "post_date",
        F.col("inferred_type").alias("value_type"),
        F.lag("inferred_type").over(earlier).alias("previous_type"),
        "non_null",
    )


def typed_cells(cells: DataFrame, types: DataFrame) -> DataFrame:
    """``cells`` with their column's type as ``value_type``, and the value in the one column of that type."""
    types = types.select("source", "column_name", F.col("inferred_type").alias("value_type"))
    types = bounded_broadcast(types, types.count())
    typed = [
        F.when(F.col("value_type") == name, F.col("value").try_cast(name)).alias(f"{name}_value")
        for name in ("bigint", "double", "boolean", "string")
    ]
    return cells.join(types, ["source", "column_name"]).select(*cells.columns, "value_type", *typed).drop("value")


def type_conflicts(cells_with_headers: DataFrame, doc_key: list[str]) -> DataFrame:
    """Columns whose values get different types document by document."""
    values = cells_with_headers.where(F.col("row_idx").isNotNull() & F.col("value").isNotNull())
    is_int, is_dec, is_bool = literal_types(F.col("value"))
    per_doc = values.groupBy("source", "column_name", *doc_key).agg(
        F.bool_and(is_int).alias("i"), F.bool_and(is_dec).alias("d"), F.bool_and(is_bool).alias("b")
    )
    per_doc = per_doc.withColumn("t", narrowest_type(F.col("i"), F.col("d"), F.col("b")))
    counted = per_doc.groupBy("source", "column_name", "t").agg(F.count(F.lit(1)).alias("docs"))
    grouped = counted.groupBy("source", "column_name").agg(
        F.array_sort(F.collect_list("t")).alias("types"), F.sum("docs").cast("long").alias("documents")
    )
    return grouped.where(F.size("types") >= 2)


def case_colliding_columns(columns: DataFrame) -> DataFrame:
    """Names of a source equal after lower-casing, including clashes with lineage names."""
    lineage = columns.select("source").distinct().select(
        "source", F.explode(F.array(*[F.lit(n) for n in LINEAGE_NAMES])).alias("column_name")
    ).withColumn("is_lineage", F.lit(True))
    names = columns.select("source", "column_name", F.lit(False).alias("is_lineage")).unionByName(lineage)
    names = names.groupBy("source", "column_name").agg(F.bool_or("is_lineage").alias("is_lineage"))
    grouped = names.groupBy("source", F.lower("column_name").alias("folded")).agg(
        F.array_sort(F.collect_list("column_name")).alias("names"), F.bool_or("is_lineage").alias("lineage")
    )
    return grouped.where(F.size("names") >= 2)


def column_distinct_counts(union: DataFrame) -> DataFrame:
    """Exact distinct non-null values per source and column, with smallest and largest text.

    Distinct (column, value) pairs are formed first with map-side partial
    aggregation, so a hot column never gathers its raw values in one task.
    """
    pairs = union.where(F.col("value").isNotNull()).select("source", "column_name", "value").distinct()
    counted = pairs.groupBy("source", "column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    names = union.select("source", "column_name").distinct()
    return names.join(counted, ["source", "column_name"], "left").select(
        "source",
        "column_name",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_value",
        "max_value",
    )


def approx_distinct_column_values(union: DataFrame, lg_size: int = 14) -> DataFrame:
    """Different non-null values per source and column, from one HyperLogLog sketch of 2^``lg_size`` buckets each.

    The relative error is about 1 / 2^(``lg_size`` / 2); up to some hundred values the count is exact.
    """
    return union.groupBy("source", "column_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_size)).alias("approx_distinct"),
        F.count("value").alias("non_null"),
    )
