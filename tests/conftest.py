"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from reelscope.session import build_session

TABLES = ("movies", "users", "ratings", "feed_lines", "reviews", "stopwords")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="reelscope-tests",
        shuffle_partitions=4,
        extra={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Only when the installation names no shared folder: a private one for this test run.
        folder = os.path.join(tempfile.mkdtemp(prefix="reelscope-tests-"), "checkpoints")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return table_folder("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return table_folder("odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cons = {}

    def get(folder: str):
        if folder not in cons:
            cons[folder] = duck_for(folder)
        return cons[folder]

    return get
