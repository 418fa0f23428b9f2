"""Shared fixtures: one local Spark session, the stored tables and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from fleetpulse.schemas import TABLES
from fleetpulse.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; required, there is no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="fleetpulse-test-checkpoints-")
    session = build_session("local[8]", "fleetpulse-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return ("ts", v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    """The DataFrame holds exactly the rows of ``sql`` (as a multiset unless ``ordered``)."""
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalize(got), normalize(want)
        for a, b in zip(g, w):
            assert a == b, f"{a} != {b}"
