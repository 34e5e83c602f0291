"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from polytally.session import default_checkpoint_dir, local_session

TABLES = ("name_files", "name_lines", "inbox_lines", "name_records")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="polytally-tests")
    session.sparkContext.setLogLevel("ERROR")
    default_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(spark_rows, duck_rows) -> bool:
    key = lambda r: tuple((v is None, repr(v)) for v in r)
    return sorted(map(tuple, spark_rows), key=key) == sorted(map(tuple, duck_rows), key=key)
