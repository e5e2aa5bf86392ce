import math
import os
import tempfile

import duckdb
import pytest

from capgrid.session import build_session

TABLES = ("runs", "pipelines", "cycle_codes", "responses")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="capgrid-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=4)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, root: str):
    """The Spark result and the DuckDB reference hold the same rows (as multisets)."""
    want_rel = duck(root).execute(sql)
    want_cols = [d[0] for d in want_rel.description]
    want = _sorted([tuple(_norm(x) for x in r) for r in want_rel.fetchall()])
    assert list(df.columns) == want_cols, (list(df.columns), want_cols)
    got = _sorted([tuple(_norm(x) for x in r) for r in df.collect()])
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for a, b in zip(got, want):
        assert a == b, f"\n got {a}\nwant {b}"
