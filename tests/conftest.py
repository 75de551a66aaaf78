"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA, "sf0.001")
ODD = os.path.join(DATA, "odd")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               # a fresh folder: no streaming job may take up what an earlier run left
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ck-", dir="/tmp")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9,
                                                                 abs_tol=1e-9)
    if isinstance(a, dict):
        a = tuple(a.values())
    if isinstance(b, dict):
        b = tuple(b.values())
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _row_key(row) -> str:
    return repr(tuple(_norm(x) for x in row))


def assert_same_rows(actual, expected) -> None:
    """Equal as multisets of rows; floats equal to 1e-9 relative."""
    assert len(actual) == len(expected)
    for a, b in zip(sorted(actual, key=_row_key), sorted(expected, key=_row_key)):
        assert _close(tuple(a), tuple(b)), (tuple(a), tuple(b))
