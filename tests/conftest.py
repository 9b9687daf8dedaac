"""Shared fixtures: one local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with NULLs, repeats and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
import uuid

import duckdb
import pytest
from pyspark.sql import SparkSession

from crashlens import schema
from crashlens.session import shared_folder

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def scratch_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch_root) -> SparkSession:
    session = (SparkSession.builder.master("local[4]").appName("crashlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "6g")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not shared_folder(session):
        session.sparkContext.setCheckpointDir(os.path.join(scratch_root, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch(scratch_root) -> str:
    """A new folder for one test; never reused, never deleted."""
    path = os.path.join(scratch_root, uuid.uuid4().hex[:12])
    os.makedirs(path)
    return path


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in schema.TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v) for v in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of plain tuples (a bag: order-free, repeats kept)."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=_sort_key)
