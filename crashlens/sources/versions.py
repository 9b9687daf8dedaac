"""A stored table that changes as a whole, one version after another.

Every change writes the whole table to a new ``version-*`` folder below the
table's path.  Spark adds the ``_SUCCESS`` marker to it when all files are in
place, and readers take the newest folder that has one.  So that one small file
switches the table: a run that stops earlier leaves the old version in force, and
what it wrote is never read.  Old versions stay, for running readers and for
going back, until the owner of the table clears them.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.skew import rows_without_keys
from crashlens.sources.sink import newest_complete


def _newest(spark: SparkSession, path: str) -> str:
    return newest_complete(spark, f"{path.rstrip('/')}/version-*")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The version of the table that is in force now; it stays readable after later changes."""
    return spark.read.parquet(_newest(spark, path))


def write_version(df: DataFrame, path: str) -> None:
    """Make ``df`` the content of the table; it may be computed from the version before."""
    try:
        last = int(_newest(df.sparkSession, path).rsplit("version-", 1)[1].split("-")[0])
    except FileNotFoundError:
        last = 0
    df.write.parquet(f"{path.rstrip('/')}/version-{last + 1:09d}-{uuid.uuid4().hex[:8]}")


def replace_by_key(spark: SparkSession, path: str, arriving: DataFrame, key: str) -> None:
    """Replace all stored rows of the keys in ``arriving`` by its rows.

    ``arriving`` must hold every row of each key it names.  New keys are added,
    other keys stay as they are, and doing it again changes nothing.  NULL is a
    key like any other.  Columns and types must be those of the stored table.
    """
    stored = read_table(spark, path)
    if sorted(stored.dtypes) != sorted(arriving.dtypes):
        differing = set(stored.dtypes) ^ set(arriving.dtypes)
        raise ValueError(f"arriving rows differ from the table in {', '.join(sorted({c for c, _ in differing}))}")
    kept = rows_without_keys(stored, arriving.select(key).distinct(), key)
    write_version(kept.unionByName(arriving), path)
