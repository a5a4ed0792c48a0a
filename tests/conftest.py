"""Shared fixtures: one local Spark session, the test table folders and a DuckDB
connection with the landed tables registered as views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF001 = os.path.join(DATA_ROOT, "sf0.001")
SF01 = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelstat-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reelstat-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="reelstat-case-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples, for order-insensitive multiset checks."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def spark_bag(df) -> list[tuple]:
    return bag(df.collect())
