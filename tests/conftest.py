"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB reference."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from dealmart.session import build_session
from dealmart.sources.schemas import LOG_SCHEMAS, SOURCE_SCHEMAS


def data_dir(scale: str) -> str:
    """Folder of one data scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="dealmart-tests",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dealmart-test-ckpt-"))
    yield session
    session.stop()


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source of ``root`` registered as a view."""
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS | LOG_SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
