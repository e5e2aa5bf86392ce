"""HTML index pages and form pages: links and hidden form-state inputs.

A pandas UDF walks each page once with the standard library's HTML parser and
returns its links (or form inputs) as an array; exploding with position gives one
row per element in document order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.functions.udfs import FORM_STATE_IDS, decode_text, page_form_inputs, page_links


def page_anchors(pages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``<a>`` element: (pos, href, text); pages decoded by their charset."""
    text = decode_text(F.col("body"), F.col("encoding"))
    links = pages.select(*keys, page_links(text).alias("links"))
    out = links.select(*keys, F.posexplode("links").alias("pos", "a"))
    return out.select(*keys, F.col("pos").cast("int"), F.col("a.href").alias("href"), F.col("a.text").alias("text"))


def page_inputs(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Per page, the array ``inputs`` of form-state (id, value) in document order."""
    text = decode_text(F.col("body"), F.col("encoding"))
    return pages.select(*keys, page_form_inputs(text).alias("inputs"))


def form_state(pages_with_inputs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per page and form-state id: found, value of the first such input, copies."""
    ids = F.array(*[F.lit(i) for i in FORM_STATE_IDS])
    per_id = pages_with_inputs.select(*keys, "inputs", F.posexplode(ids).alias("id_pos", "input_id"))
    matches = F.filter("inputs", lambda x: x["input_id"] == F.col("input_id"))
    return per_id.select(
        *keys,
        "id_pos",
        "input_id",
        (F.size(matches) > 0).alias("found"),
        F.try_element_at(matches, F.lit(1))["value"].alias("value"),
        F.size(matches).alias("copies"),
    )
