"""Shared fixtures: one local Spark session, the test tables and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from shopwright.sources.raw import RAW_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="shopwright-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shopwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="shopwright-run-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _normalise(value.item())
        except (ValueError, AttributeError):
            return value
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if type(value).__name__ == "Decimal":
        return float(value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_normalise(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_normalise(v) for v in row) for row in cur.fetchall()]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and type(a).__name__ != type(b).__name__:
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None) -> None:
    """The Spark result and the DuckDB statement hold the same multiset of rows."""
    got_cols = spark_df.columns
    want_cols, want = rows_of_duck(con, sql)
    if columns is not None:
        assert got_cols == columns, f"columns {got_cols} != {columns}"
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], f"{got_cols} vs {want_cols}"
    got = rows_of_spark(spark_df)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_sorted = sorted(got, key=_sort_key)
    want_sorted = sorted(want, key=_sort_key)
    for g, w in zip(got_sorted, want_sorted):
        if not all(_close(a, b) for a, b in zip(g, w)):
            raise AssertionError(f"row differs:\n spark  {g}\n duckdb {w}")


@pytest.fixture()
def no_broadcasts(spark):
    """Has every join fail that builds a table in the driver's memory."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


@pytest.fixture()
def compare():
    return assert_same_rows


@pytest.fixture()
def duckdb_over():
    return duck
