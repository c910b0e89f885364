"""Shared fixtures: a local Spark session, the test data folder and a DuckDB connection over it."""

from __future__ import annotations

import datetime as _dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from herdrecon.session import build_session

TABLES = (
    "inspections", "packs", "attendees", "locations", "contacts", "animals", "findings", "remarks", "answers",
    "inspection_queue", "delivery_ledger", "batch_manifest", "inspection_events", "error_log", "cattle_register", "movements",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return os.path.join(data_root, "odd")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001: str) -> duckdb.DuckDBPyConnection:
    return duck_over(sf001)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rows, name: str = "") -> None:
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duck_rows)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")


@pytest.fixture(scope="session")
def duck_odd(odd: str) -> duckdb.DuckDBPyConnection:
    return duck_over(odd)
