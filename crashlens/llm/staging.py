"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import checkpoint_dir


def new_path(spark: SparkSession, label: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/crashlens-{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it from there.

    The table cuts the lineage: later steps, and tasks run again after an
    executor is lost, read it instead of computing it anew.  The results of
    the operators are lazy and may still need their tables, so these stay
    until the owner of the folder clears ``crashlens-*`` from it.
    """
    spark = df.sparkSession
    path = new_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_results(df: DataFrame, record: str, **columns) -> DataFrame:
    """The columns of the struct ``record`` again, with ``columns`` added; a
    result replaces an input column of the same name."""
    names = {c.lower() for c in columns}
    fields = [f.name for f in df.schema[record].dataType if f.name.lower() not in names]
    return df.select(*(df[record][f].alias(f) for f in fields),
                     *(c.alias(n) for n, c in columns.items()))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    Spark evaluates an expression inside a lambda for every element.  Bound as
    the element of a one-element array, it is evaluated a single time.
    """
    return F.transform(F.array(value), use)[0]
