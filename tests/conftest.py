"""Shared fixtures: a local Spark session, the test-table folders and a
DuckDB connection with views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("books", "users", "ratings", "reviews", "feed_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfwise-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.local.dir", os.path.join(scratch, "local"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(small_dir):
    con = duck_views(small_dir)
    yield con
    con.close()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="shelfwise-case-", dir="/tmp")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(left: list[tuple], right: list[tuple], rel=1e-9, abs_tol=1e-9) -> None:
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted(left, key=lambda r: _sort_key(r))
    rs = sorted(right, key=lambda r: _sort_key(r))
    for i, (a, b) in enumerate(zip(ls, rs)):
        assert close(a, b, rel, abs_tol), f"row {i} differs:\n  {a}\n  {b}"


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((1, round(x, 6)))
        elif x is None:
            out.append((0, ""))
        else:
            out.append((2, repr(x)))
    return tuple(out)
