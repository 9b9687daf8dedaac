"""Data-quality checks: repeats, amendments, orphans and malformed values.

The extract has no declared keys.  Rows are re-sent as exact copies, units and
persons come back as amended copies, and persons, charges or damages can
arrive before the units of their crash.  These checks measure that, without
changing any table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators.expand import replicate_rows
from crashlens.operators.profile import duplicate_summary, null_profile, with_text_digest
from crashlens.operators.skew import collapse_copies
from crashlens.session import checkpoint_dir
from crashlens.sources.sink import read_report, write_report
from crashlens.sources.tables import CrashTables, crash_query


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@crash_query
def repeated_rows_by_table(t: CrashTables, tables=schema.TABLES) -> DataFrame:
    """Per table: rows, distinct rows (NULL equal to NULL) and exact repeats."""
    return _union_all([duplicate_summary(t.table(name), name) for name in tables])


REPEATED_ROWS_BY_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))::BIGINT AS distinct_rows, "
    f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT AS repeated_rows "
    f"FROM {name}"
    for name in schema.TABLES)


@crash_query
def amended_unit_records(t: CrashTables) -> DataFrame:
    """Units (crash and unit number) stored in two or more distinct versions.

    ``versions`` counts distinct rows of the unit, ``rows`` all of its rows.
    Rows are compared by their numbers and a digest of their texts, so the
    texts themselves are not shuffled.
    """
    versions = collapse_copies(with_text_digest(t.units), "_m")
    return (versions.groupBy("CRASH_ID", "UNIT_NBR")
                    .agg(F.count(F.lit(1)).alias("versions"), F.sum("_m").cast("bigint").alias("rows"))
                    .where(F.col("versions") >= 2))


AMENDED_UNIT_RECORDS_SQL = """
SELECT CRASH_ID, UNIT_NBR, count(*)::BIGINT AS versions, sum(m)::BIGINT AS rows
FROM (SELECT *, count(*) AS m FROM units GROUP BY ALL)
GROUP BY CRASH_ID, UNIT_NBR HAVING count(*) >= 2
"""


# Tables that refer to a crash through CRASH_ID, checked against units.
REFERRING_TABLES = (schema.PERSONS, schema.CHARGES, schema.DAMAGES,
                    schema.ENDORSEMENTS, schema.RESTRICTIONS)


@crash_query
def orphan_crash_refs(t: CrashTables) -> DataFrame:
    """Per referring table, crash ids absent from units, with their row count.

    All crash ids used are counted in one aggregation, then anti-joined with the
    distinct unit crash ids (already partitioned by crash after their own
    aggregation, so only one side shuffles for the join).
    """
    refs = _union_all([t.table(n).select(F.lit(n).alias("table_name"), "CRASH_ID")
                       for n in REFERRING_TABLES])
    counted = refs.groupBy("table_name", "CRASH_ID").agg(F.count(F.lit(1)).alias("rows"))
    known = t.units.select("CRASH_ID").distinct()
    return counted.join(known, "CRASH_ID", "left_anti").select("table_name", "CRASH_ID", "rows")


ORPHAN_CRASH_REFS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CRASH_ID, count(*)::BIGINT AS rows FROM {n} "
    f"WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM units) GROUP BY CRASH_ID"
    for n in REFERRING_TABLES)


@crash_query
def person_unit_orphans(t: CrashTables) -> DataFrame:
    """Person rows whose crash and unit number match no units row.

    Repeated person keys are collapsed with their number before the
    anti-join, so a key sent many times shuffles as one row, and expanded
    again after it.
    """
    units = t.units.select("CRASH_ID", "UNIT_NBR").distinct()
    persons = collapse_copies(t.persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR"))
    orphans = persons.join(units, ["CRASH_ID", "UNIT_NBR"], "left_anti")
    return replicate_rows(orphans, "_copies")


PERSON_UNIT_ORPHANS_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR FROM primary_person p
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
"""


@crash_query
def crash_fanout(t: CrashTables) -> DataFrame:
    """Per crash: its rows in units, persons, charges and damages, and the
    number of rows a unit-person join on the crash gives for it.

    One aggregation over the tagged union of the four key columns: one
    shuffle, partial counts before it.
    """
    tagged = _union_all([t.table(n).select("CRASH_ID", F.lit(i).alias("_src"))
                         for i, n in enumerate((schema.UNITS, schema.PERSONS,
                                                schema.CHARGES, schema.DAMAGES))])
    src = F.col("_src")
    return (tagged.groupBy("CRASH_ID")
                  .agg(F.count_if(src == 0).alias("unit_rows"), F.count_if(src == 1).alias("person_rows"),
                       F.count_if(src == 2).alias("charge_rows"), F.count_if(src == 3).alias("damage_rows"))
                  .withColumn("unit_person_pairs", F.col("unit_rows") * F.col("person_rows")))


CRASH_FANOUT_SQL = """
WITH ids AS (SELECT CRASH_ID FROM units UNION SELECT CRASH_ID FROM primary_person
             UNION SELECT CRASH_ID FROM charges UNION SELECT CRASH_ID FROM damages),
u AS (SELECT CRASH_ID, count(*) n FROM units GROUP BY 1),
p AS (SELECT CRASH_ID, count(*) n FROM primary_person GROUP BY 1),
c AS (SELECT CRASH_ID, count(*) n FROM charges GROUP BY 1),
d AS (SELECT CRASH_ID, count(*) n FROM damages GROUP BY 1)
SELECT ids.CRASH_ID, coalesce(u.n, 0)::BIGINT AS unit_rows, coalesce(p.n, 0)::BIGINT AS person_rows,
       coalesce(c.n, 0)::BIGINT AS charge_rows, coalesce(d.n, 0)::BIGINT AS damage_rows,
       (coalesce(u.n, 0) * coalesce(p.n, 0))::BIGINT AS unit_person_pairs
FROM ids LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID)
LEFT JOIN c USING (CRASH_ID) LEFT JOIN d USING (CRASH_ID)
"""

# A valid driver ZIP: exactly five ASCII digits.
_ZIP5 = r"\A[0-9]{5}\z"


@crash_query
def invalid_driver_zips(t: CrashTables) -> DataFrame:
    """Person rows whose driver ZIP is present but not five ASCII digits."""
    z = F.col("DRVR_ZIP")
    return t.persons.where(z.isNotNull() & ~z.rlike(_ZIP5)).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "DRVR_ZIP")


INVALID_DRIVER_ZIPS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_ZIP FROM primary_person
WHERE DRVR_ZIP IS NOT NULL AND NOT regexp_full_match(DRVR_ZIP, '[0-9]{5}')
"""


def quarantine_invalid_driver_zips(t: CrashTables, path: str, fmt: str = "parquet") -> DataFrame:
    """Write :func:`invalid_driver_zips` to a quarantine folder, in parallel,
    and return the rows as read back.  The person table is not changed."""
    write_report(invalid_driver_zips(t), path, fmt, single_file=False)
    return read_report(t.spark, path, fmt)


def driver_zip_quarantine(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Set aside the person rows of ``folder`` with a malformed driver ZIP.

    They are stored in ``path``, by default a new folder below the shared
    checkpoint folder, and returned as stored.
    """
    path = path or f"{checkpoint_dir(spark).rstrip('/')}/driver-zip-quarantine-{uuid.uuid4().hex}"
    return quarantine_invalid_driver_zips(CrashTables.from_folder(spark, folder), path)


@crash_query
def column_null_profile(t: CrashTables, tables=schema.TABLES) -> DataFrame:
    """Per column of every table: rows, NULLs and exact sentinel labels."""
    return _union_all([null_profile(t.table(n), n) for n in tables])


def _null_profile_sql(table: str) -> str:
    parts = []
    for name, dtype in schema.COLUMN_TYPES[table]:
        sentinel = (f"count(*) FILTER (WHERE {name} IN ('NA', 'UNKNOWN', 'NOT REPORTED'))"
                    if dtype.typeName() == "string" else "0")
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*)::BIGINT AS rows, "
                     f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS null_count, "
                     f"({sentinel})::BIGINT AS sentinel_count FROM {table}")
    return " UNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(_null_profile_sql(t) for t in schema.TABLES)
