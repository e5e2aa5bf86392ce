"""Arrow-batched pandas UDFs around the per-document helpers in ``kernels``.

Every UDF takes whole columns (one Arrow batch at a time) and returns a column, so
the Python boundary is crossed once per batch, not once per row. They are the only
Python in the hot path; everything around them is built-in Spark SQL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capgrid.functions import kernels

FORM_STATE_IDS = (
    "__VIEWSTATE",
    "__EVENTARGUMENT",
    "__EVENTTARGET",
    "__VIEWSTATEGENERATOR",
    "__EVENTVALIDATION",
)

DECODED = T.StructType(
    [T.StructField("text", T.StringType()), T.StructField("replaced", T.IntegerType())]
)
VALIDITY = T.StructType(
    [T.StructField("valid_declared", T.BooleanType()), T.StructField("valid_utf8", T.BooleanType())]
)
LINKS = T.ArrayType(
    T.StructType([T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])
)
INPUTS = T.ArrayType(
    T.StructType([T.StructField("input_id", T.StringType()), T.StructField("value", T.StringType())])
)
GRID = T.StructType(
    [
        T.StructField("sheets", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)


@F.pandas_udf(T.StringType())
def decode_text(body: pd.Series, encoding: pd.Series) -> pd.Series:
    """Body bytes to text by declared charset (UTF-8 when null), never failing."""
    return pd.Series(
        [kernels.decode_body(b, e)[0] for b, e in zip(body, encoding)], dtype=object
    )


@F.pandas_udf(DECODED)
def decode_counted(body: pd.Series, encoding: pd.Series) -> pd.DataFrame:
    """Like ``decode_text`` and also counts the replacement characters added."""
    out = [kernels.decode_body(b, e) for b, e in zip(body, encoding)]
    return pd.DataFrame(
        {"text": [t for t, _ in out], "replaced": pd.array([r for _, r in out], dtype="Int32")}
    )


@F.pandas_udf(VALIDITY)
def text_validity(body: pd.Series, encoding: pd.Series) -> pd.DataFrame:
    """Whether each body is valid in its declared charset, and valid as UTF-8."""
    declared = [kernels.is_valid(b, e) for b, e in zip(body, encoding)]
    utf8 = [kernels.is_valid(b, None) for b in body]
    return pd.DataFrame(
        {"valid_declared": pd.array(declared, dtype="boolean"), "valid_utf8": pd.array(utf8, dtype="boolean")}
    )


@F.pandas_udf(LINKS)
def page_links(text: pd.Series) -> pd.Series:
    """Every ``<a>`` of each page in document order as (href, text)."""
    return pd.Series(
        [[{"href": h, "text": t} for h, t in kernels.parse_markup(x, input_ids=())[0]] for x in text],
        dtype=object,
    )


@F.pandas_udf(INPUTS)
def page_form_inputs(text: pd.Series) -> pd.Series:
    """The form-state ``<input>`` elements of each page in document order."""
    return pd.Series(
        [
            [{"input_id": i, "value": v} for i, v in kernels.parse_markup(x, input_ids=FORM_STATE_IDS)[1]]
            for x in text
        ],
        dtype=object,
    )


NAME_ROW = 3
"""The row of a report sheet that names its columns."""


def _grid(body):
    if body is None:
        return {"sheets": None, "error": None, "rows": None}
    try:
        sheets, cells = kernels.read_first_sheet(body)
    except kernels.WorkbookError as exc:
        return {"sheets": None, "error": str(exc), "rows": None}
    if not cells:
        return {"sheets": sheets, "error": None, "rows": []}
    n = max(r for r, _, _ in cells) + 1
    widths = [0] * n
    for r, c, _ in cells:
        widths[r] = max(widths[r], c + 1)
    if n > NAME_ROW:
        widths[NAME_ROW] = max(widths)
    rows = [[None] * w for w in widths]
    for r, c, v in cells:
        rows[r][c] = v
    return {"sheets": sheets, "error": None, "rows": rows}


@F.pandas_udf(GRID)
def workbook_grid(body: pd.Series) -> pd.DataFrame:
    """First sheet of each workbook as rows of cell texts.

    Rows run to the last row holding a value, so blank rows inside the sheet keep their position and
    trailing ones disappear. Each row ends at its last value; only the row of column names is padded to the
    widest. One stray cell far from the others then costs no memory for the cells between.
    """
    out = [_grid(b) for b in body]
    return pd.DataFrame(
        {
            "sheets": pd.array([o["sheets"] for o in out], dtype="Int32"),
            "error": [o["error"] for o in out],
            "rows": [o["rows"] for o in out],
        }
    )
