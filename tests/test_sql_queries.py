"""Queries with a SQL statement of their result match DuckDB over the same tables."""

import glob
import os

import pytest

from capgrid.plans import queries
from conftest import assert_same, data_root

SQL_FILES = sorted(glob.glob(os.path.join(os.path.dirname(queries.__file__), "..", "operators", "sql", "*.sql")))
NAMES = [os.path.basename(p)[:-4] for p in SQL_FILES]


def _scales():
    found = [s for s in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), s))]
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if "odd" not in found and os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("scale", _scales())
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, scale):
    root = scale if os.path.isabs(scale) else os.path.join(data_root(), scale)
    with open(SQL_FILES[NAMES.index(name)]) as fh:
        sql = fh.read()
    assert_same(getattr(queries, name)(spark, root), sql, root)
