"""Unusual documents fail at most their own task: long fields, damaged workbooks, odd character sets.

All documents here are made up for the tests.
"""

import io
import os
import zipfile

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from capgrid.functions import kernels
from capgrid.operators import union
from capgrid.plans import queries
from capgrid.sources.delimited import split_fields


def test_quoted_field_of_a_megabyte(spark):
    field = 'x""y,\n' * 170_000
    rows = spark.createDataFrame([(f'a,b\n"{field}",2\n',)], "text string").select(split_fields(F.col("text"), ",").alias("r"))
    assert rows.first().r == [["a", "b"], [field.replace('""', '"'), "2"]]


def test_damaged_workbooks_are_workbook_errors():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("xl/workbook.xml", "<workbook>" + "<sheet/>" * 500 + "</workbook>")
    whole = buffer.getvalue()
    for at in range(40, len(whole), 7):
        damaged = whole[:at] + bytes([whole[at] ^ 0xFF]) + whole[at + 1 :]
        with pytest.raises(kernels.WorkbookError):
            kernels.read_first_sheet(damaged)


@pytest.mark.parametrize("charset", ["hex", "rot13", "undefined", "no-such", "", None])
def test_odd_character_sets_read_as_utf8(charset):
    assert kernels.decode_body("é".encode(), charset) == ("é", 0)


def test_inferred_types(spark):
    values = {"int": ["7", "-12"], "line": ["5\n"], "zeros": ["007"], "thousands": ["1,200"], "big": ["9" * 30], "none": [None]}
    rows = [("s", name, i, v) for name, vs in values.items() for i, v in enumerate(vs)] + [("s", "header only", None, None)]
    table = spark.createDataFrame(rows, "source string, column_name string, row_idx int, value string")
    found = {r.column_name: (r.inferred_type, r.non_null) for r in union.infer_column_types(table).collect()}
    assert found == {
        "int": ("bigint", 2),
        "line": ("string", 1),
        "zeros": ("bigint", 1),
        "thousands": ("string", 1),
        "big": ("double", 1),
        "none": ("string", 0),
    }


def test_streams_read_an_archive_folder(spark, tmp_path):
    root = sf_dir("sf0.001")
    for name in ("runs", "pipelines", "cycle_codes"):
        os.symlink(f"{root}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{root}/responses.parquet").repartition(3).write.parquet(f"{tmp_path}/responses.parquet")
    for query in (queries.stream_dedup_responses, queries.stream_column_counts):
        assert sorted(query(spark, str(tmp_path)).collect(), key=str) == sorted(query(spark, root).collect(), key=str)
