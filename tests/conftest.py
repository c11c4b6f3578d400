"""Shared fixtures: a local Spark session, table folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("refinery-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="refinery-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables() -> str:
    """The sf0.01 tables."""
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    """The sf0.001 tables."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(_data_root(), "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="refinery-test-")


def oracle(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalised(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, type(v).__name__, str(v)) for v in r))


def assert_same_rows(got, expected, digits: int = 6) -> None:
    g, e = normalised(got, digits), normalised(expected, digits)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if g != e:
        missing = [r for r in e if r not in set(g)][:3]
        extra = [r for r in g if r not in set(e)][:3]
        raise AssertionError(f"rows differ; missing {missing}, unexpected {extra}")
