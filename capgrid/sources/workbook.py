"""XLSX report workbooks: first sheet to a grid, then the info and detail blocks.

Layout of a report sheet: row 0 holds info names and row 1 their values, row 2 is
ignored, row 3 holds the detail names, data rows follow, and the last four rows
are a footer. The Python step only unzips the workbook and reads the first sheet
into a grid of rows; cutting the blocks, pairing names with values and naming the
combined columns are array expressions on the grid, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capgrid.functions.udfs import NAME_ROW, workbook_grid
from capgrid.operators.cells import materialize, with_named_columns

HEADER_ROW = NAME_ROW
FOOTER_ROWS = 4
MIN_ROWS = HEADER_ROW + 1 + 1 + FOOTER_ROWS  # names, one data row, footer


def read_grids(docs: DataFrame) -> DataFrame:
    """Add ``grid`` (rows of cell texts), ``sheets`` and
    ``workbook_error`` (null for a readable workbook); the body is dropped."""
    g = workbook_grid(F.col("body"))
    return (
        docs.withColumn("__g", g)
        .select("*", F.col("__g.rows").alias("grid"), F.col("__g.sheets").alias("sheets"), F.col("__g.error").alias("workbook_error"))
        .drop("__g", "body")
    )


def read_grids_materialized(docs: DataFrame) -> DataFrame:
    return materialize(read_grids(docs), ["grid", "sheets", "workbook_error"])


def unusable(grids: DataFrame, keys: list[str]) -> DataFrame:
    """Bodies that are no workbook, and sheets too short to hold a report, each with its reason."""
    reason = F.when(F.col("workbook_error").isNotNull(), "bad_workbook").when(F.size("grid") < MIN_ROWS, "short_sheet")
    return grids.select(*keys, reason.alias("reason")).where(F.col("reason").isNotNull())


def grid_cells(grids: DataFrame, keys: list[str]) -> DataFrame:
    """One row per non-empty cell: (row_idx, col_idx, value)."""
    rows = grids.where(F.col("workbook_error").isNull()).select(*keys, F.posexplode("grid").alias("row_idx", "cells"))
    cells = rows.select(*keys, "row_idx", F.posexplode("cells").alias("col_idx", "value"))
    return cells.where(F.col("value").isNotNull()).select(
        *keys, F.col("row_idx").cast("int"), F.col("col_idx").cast("int"), "value"
    )


def grid_shape(grids: DataFrame) -> DataFrame:
    """Add ``n_rows`` and ``width`` of each grid (trailing blank rows not counted)."""
    return grids.withColumn("n_rows", F.size("grid")).withColumn("width", grid_width(F.col("grid")))


def grid_width(grid: Column) -> Column:
    return F.coalesce(F.array_max(F.transform(grid, lambda r: F.size(r))), F.lit(0))


def detail_rows(grid):
    n = F.size(grid)
    return F.slice(grid, HEADER_ROW + 2, F.greatest(n - (HEADER_ROW + 1 + FOOTER_ROWS), F.lit(0)))


def detail_block(grids: DataFrame, keys: list[str]) -> DataFrame:
    """Detail cells of usable sheets: every data row and position, named by row 3."""
    usable = grid_shape(grids).where(F.col("workbook_error").isNull() & (F.col("n_rows") >= MIN_ROWS))
    rows = usable.select(
        *keys,
        F.try_element_at("grid", F.lit(HEADER_ROW + 1)).alias("names"),
        F.posexplode(detail_rows(F.col("grid"))).alias("row_idx", "cells"),
    )
    cells = rows.select(*keys, "row_idx", F.posexplode(F.arrays_zip("names", "cells")).alias("col_idx", "nv"))
    return cells.select(
        *keys,
        F.col("row_idx").cast("int"),
        F.col("col_idx").cast("int"),
        F.col("nv.names").alias("column_name"),
        F.col("nv.cells").alias("value"),
    )


def info_names(grid):
    row0 = F.coalesce(F.try_element_at(grid, F.lit(1)), F.array().cast("array<string>"))
    return F.array_distinct(F.filter(row0, lambda x: x.isNotNull()))


def info_values(grid, names):
    row0 = F.coalesce(F.try_element_at(grid, F.lit(1)), F.array().cast("array<string>"))
    row1 = F.coalesce(F.try_element_at(grid, F.lit(2)), F.array().cast("array<string>"))
    # A repeated name keeps its first position and the value at its last one.

    def last(x):
        return F.size(row0) - F.array_position(F.reverse(row0), x) + 1

    return F.transform(names, lambda x: F.try_element_at(row1, last(x).cast("int")))


def info_record(grids: DataFrame, keys: list[str]) -> DataFrame:
    """One row per workbook and distinct row-0 name with its row-1 value."""
    ok = grids.where(F.col("workbook_error").isNull() & (F.size("grid") >= 1))
    ok = ok.withColumn("__names", info_names(F.col("grid")))
    ok = ok.withColumn("__values", info_values(F.col("grid"), F.col("__names")))
    out = ok.select(*keys, F.posexplode(F.arrays_zip("__names", "__values")).alias("info_pos", "nv"))
    return out.select(
        *keys, F.col("info_pos").cast("int"), F.col("nv.__names").alias("column_name"), F.col("nv.__values").alias("value")
    )


def flatten_workbooks(grids: DataFrame) -> DataFrame:
    """Turn grids into the parsed-document form: ``header`` is the info names then the
    detail names (naming rules applied to the combined list), each data row is the
    info values then the detail row. Sheets under 9 rows get ``parse_error``."""
    g = grid_shape(grids)
    g = g.withColumn("__info_names", info_names(F.col("grid")))
    g = g.withColumn("__info_values", info_values(F.col("grid"), F.col("__info_names")))
    g = g.withColumn(
        "__raw_header", F.concat("__info_names", F.coalesce(F.try_element_at("grid", F.lit(HEADER_ROW + 1)), F.array().cast("array<string>")))
    )
    g = with_named_columns(g, "__raw_header", "header")
    g = g.withColumn("rows", F.transform(detail_rows(F.col("grid")), lambda r: F.concat(F.col("__info_values"), r)))
    error = F.when(F.col("workbook_error").isNotNull(), F.lit("bad_workbook")).when(
        F.col("n_rows") < MIN_ROWS, F.lit("short_sheet")
    )
    g = g.withColumn("parse_error", error).drop("__info_names", "__info_values", "__raw_header", "grid")
    return materialize(g, ["header", "rows", "parse_error", "n_rows", "width"])
