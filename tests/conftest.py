"""Shared fixtures: one local Spark session, the test table folders and a DuckDB reader."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidings-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session zone, so tests run in a non-UTC one.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(path)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{path}/{f}')")
    return con


def norm(v):
    """A comparable form of a value from Spark or DuckDB."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()  # Spark returns naive local times
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def multiset(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, con, sql: str):
    got = multiset(spark_df.collect())
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = multiset(res.fetchall())
    assert list(spark_df.columns) == cols
    assert len(got) == len(want)
    assert got == want
