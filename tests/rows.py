"""Building small crash tables from a few hand-written rows.

Only the columns a test cares about are written; every other declared column
is NULL.  All values here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens import schema
from crashlens.sources.tables import CrashTables


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    st = schema.struct_type(name)
    cols = [f.name for f in st.fields]
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], st)


def tables(spark: SparkSession, **rows: list[dict]) -> CrashTables:
    frames = {name: table(spark, name, rows.get(name, [])) for name in schema.TABLES}
    return CrashTables.of(**frames)
