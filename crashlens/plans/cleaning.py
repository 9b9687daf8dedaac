"""Preparing the crash tables for analysis: repeats, strays and spellings.

Each job writes new tables and leaves the source tables as they are.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schema
from crashlens.operators.profile import value_counts
from crashlens.session import checkpoint_dir
from crashlens.sources.tables import CrashTables

CATCH_ALL_CRASH = 9_999_999
ROWS_PER_TASK = 100_000  # whole rows that a task compares in memory
CLEAN, CATCH_ALL, UNLINKED = "clean", "catch_all", "unlinked"
_SPACE_RUN = r"[ \t\n\x0B\f\r]+"
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _new_folder(spark: SparkSession, label: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def split_tables(t: CrashTables, folder: str, catch_all: int = CATCH_ALL_CRASH) -> DataFrame:
    """Sort the rows of all tables into clean, catch-all and unlinked ones.

    Exact copies of a row are kept once.  Each remaining row goes to one place:
    ``catch_all`` if its crash is the one that stands for no real crash,
    ``unlinked`` if no units row has its crash, ``clean`` otherwise.  Every table
    is written in one pass to ``folder/<table>``, partitioned by ``place``, so
    its three parts appear together or not at all; read them with
    :func:`read_part`.  ``folder`` must not hold the tables yet.

    Whole rows are shuffled once: dealt by crash, they meet the known crashes and
    their own copies in the same task.  Units, many of which can belong to the
    catch-all crash, are dealt by all their columns.

    Returns ``table_name, rows, repeated_rows, catch_all_rows, unlinked_rows, clean_rows``.
    """
    known = t.units.select(F.col("CRASH_ID").alias("_known")).distinct()
    counts = []
    for name in schema.TABLES:
        n_rows = t.table(name).count()
        tasks = max(1, -(-n_rows // ROWS_PER_TASK))
        linked = F.lit(True)
        if name == schema.UNITS:
            rows = t.table(name).repartition(tasks, *t.table(name).columns)
        else:
            rows = t.table(name).repartition(tasks, "CRASH_ID").join(
                known.repartition(tasks, "_known"), F.col("CRASH_ID") == F.col("_known"), "left")
            linked = F.col("_known").isNotNull()
        rows = rows.distinct()
        place = (F.when(F.col("CRASH_ID") == catch_all, CATCH_ALL).when(linked, CLEAN).otherwise(UNLINKED))
        path = f"{folder.rstrip('/')}/{name}"
        rows.withColumn("place", place).drop("_known").write.partitionBy("place").parquet(path)
        places = _read_places(t.spark, path, t.table(name).schema).groupBy().agg(
            *(F.count_if(F.col("place") == p).alias(f"{p}_rows") for p in (CATCH_ALL, UNLINKED, CLEAN)))
        n = places.withColumn("rows", F.lit(n_rows).cast("bigint"))
        counts.append(n.select(F.lit(name).alias("table_name"), "rows",
                               (F.col("rows") - F.col("catch_all_rows") - F.col("unlinked_rows") - F.col("clean_rows"))
                               .alias("repeated_rows"), "catch_all_rows", "unlinked_rows", "clean_rows"))
    return reduce(DataFrame.unionByName, counts)


def _read_places(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*columns.fields, T.StructField("place", T.StringType())])).parquet(path)


def read_part(spark: SparkSession, folder: str, place: str = CLEAN) -> CrashTables:
    """The tables of one place in a folder that :func:`split_tables` wrote."""
    def load(name: str) -> DataFrame:
        stored = _read_places(spark, f"{folder.rstrip('/')}/{name}", schema.struct_type(name))
        return stored.where(F.col("place") == place).drop("place")
    return CrashTables(spark, {name: (lambda name=name: load(name)) for name in schema.TABLES})


def clean_crash_tables(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """:func:`split_tables` for the tables of ``folder``, written to ``path``,
    by default a new folder below the shared checkpoint folder."""
    return split_tables(CrashTables.from_folder(spark, folder), path or _new_folder(spark, "clean-tables"))


CLEAN_CRASH_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS rows, "
    f"((SELECT count(*) FROM {name}) - count(*))::BIGINT AS repeated_rows, "
    f"(count(*) FILTER (CRASH_ID = 9999999))::BIGINT AS catch_all_rows, "
    f"(count(*) FILTER (CRASH_ID <> 9999999 AND CRASH_ID NOT IN (SELECT CRASH_ID FROM units)))::BIGINT AS unlinked_rows, "
    f"(count(*) FILTER (CRASH_ID <> 9999999 AND CRASH_ID IN (SELECT CRASH_ID FROM units)))::BIGINT AS clean_rows "
    f"FROM (SELECT DISTINCT * FROM {name})"
    for name in schema.TABLES)


def label_columns(df: DataFrame) -> list[str]:
    """The text columns that hold coded labels: names ending in _ID or _FL."""
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name.endswith(("_ID", "_FL"))]


def same_label(value: Column) -> Column:
    """What all spellings of a label have in common: ASCII case and white space are ignored."""
    return F.translate(F.trim(F.regexp_replace(value, _SPACE_RUN, " ")), _LOWER, _UPPER)


def replaced_spellings(df: DataFrame) -> DataFrame:
    """``column_name, value, standard, rows`` of every spelling that is not the most frequent one.

    Of equally frequent spellings the first by code point is the standard.
    """
    spelled = value_counts(df, label_columns(df)).where("value is not null").withColumn("label", same_label(F.col("value")))
    first = Window.partitionBy("column_name", "label").orderBy(F.col("count").desc(), "value")
    return (spelled.withColumn("standard", F.first("value").over(first)).where("value <> standard")
            .select("column_name", "value", "standard", F.col("count").alias("rows")))


def with_standard_labels(df: DataFrame, replaced: DataFrame) -> DataFrame:
    """``df`` with the spellings in ``replaced`` exchanged for their standards.

    ``replaced`` is read once per column that has any, so pass a stored table.
    """
    columns = df.columns
    for i, name in enumerate(sorted(r["column_name"] for r in replaced.select("column_name").distinct().collect())):
        old, new = f"_old{i}", f"_new{i}"
        spellings = replaced.where(F.col("column_name") == name).select(F.col("value").alias(old), F.col("standard").alias(new))
        df = df.join(spellings, F.col(name) == F.col(old), "left").withColumn(name, F.coalesce(new, name)).drop(old, new)
    return df.select(*columns)


def standardise_labels(t: CrashTables, folder: str) -> DataFrame:
    """Write all tables with one spelling per label to ``folder/<table>.parquet``.

    Returns ``table_name, column_name, value, standard, rows``: the replaced
    spellings and how many rows held each.  No row and no other column changes.
    """
    folder, found = folder.rstrip("/"), []
    for name in schema.TABLES:
        rows = t.table(name)
        if label_columns(rows):
            listed = f"{folder}/replaced/{name}"
            replaced_spellings(rows).write.parquet(listed)
            replaced = t.spark.read.parquet(listed)
            found.append(replaced.select(F.lit(name).alias("table_name"), "*"))
            rows = with_standard_labels(rows, replaced)
        rows.write.parquet(f"{folder}/{name}.parquet")
    return reduce(DataFrame.unionByName, found)


def standard_labels(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """:func:`standardise_labels` for the tables of ``folder``, written to ``path``,
    by default a new folder below the shared checkpoint folder."""
    return standardise_labels(CrashTables.from_folder(spark, folder), path or _new_folder(spark, "standard-labels"))


def _standard_labels_sql(table: str, column: str) -> str:
    label = (f"translate(trim(regexp_replace({column}, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' '), "
             f"'{_LOWER}', '{_UPPER}')")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, value, standard, rows FROM ("
            f"SELECT value, n AS rows, first_value(value) OVER (PARTITION BY label ORDER BY n DESC, value) AS standard "
            f"FROM (SELECT {column} AS value, {label} AS label, count(*) AS n FROM {table} WHERE {column} IS NOT NULL "
            f"GROUP BY ALL)) WHERE value <> standard")


STANDARD_LABELS_SQL = " UNION ALL ".join(
    _standard_labels_sql(table, name) for table in schema.TABLES for name, kind in schema.COLUMN_TYPES[table]
    if isinstance(kind, T.StringType) and name.endswith(("_ID", "_FL")))
