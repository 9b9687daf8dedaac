"""One row per crash that brings the six tables together.

Joining the tables on the crash multiplies their rows.  The summary counts each
table's items by themselves, so analyses of crashes can start from it without
a join.  Every table is first reduced to its distinct items (a unit, a person, a
row), which are spread over tasks by their whole key; only then are they counted
per crash, with a partial count in every task.  The crash that collects strays
therefore loads no single task, however many rows it has.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.session import checkpoint_dir
from crashlens.sources.tables import CrashTables, crash_query

COUNTS = ("units", "persons", "killed", "charges", "damages", "endorsements", "restrictions")
FLAGS = ("hit_and_run", "alcohol", "speeding")


def _items(df: DataFrame, key: list[str], counted: str, **marks: Column) -> DataFrame:
    """One row per distinct ``key``: 1 in the column ``counted``, and whether
    some row of the item meets each of ``marks``."""
    items = df.groupBy(*key).agg(F.lit(1).alias(counted), *(F.max(F.coalesce(c, F.lit(False))).alias(n) for n, c in marks.items()))
    found = {counted, *marks}
    return items.select("CRASH_ID", *((F.col(c) if c in found else F.lit(0)).cast("int").alias(c) for c in COUNTS),
                        *((F.col(c) if c in found else F.lit(False)).alias(c) for c in FLAGS))


@crash_query
def crash_summary(t: CrashTables) -> DataFrame:
    """Per crash of any table: its distinct units, persons, killed persons and
    rows of the other tables, and whether it involves a hit and run, alcohol or speeding.

    Exact copies of rows change nothing; counts are 0 and flags false where nothing qualifies.
    """
    alcohol = F.concat_ws("\n", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID").contains("ALCOHOL")
    parts = [
        _items(t.units, ["CRASH_ID", "UNIT_NBR"], "units", hit_and_run=F.col("VEH_HNR_FL") == "Y", alcohol=alcohol),
        _items(t.persons, ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"], "persons", killed=F.col("PRSN_INJRY_SEV_ID") == "KILLED"),
        _items(t.charges, t.charges.columns, "charges", speeding=F.col("CHARGE").contains("SPEED")),
        *(_items(t.table(name), t.table(name).columns, name)
          for name in (schema.DAMAGES, schema.ENDORSEMENTS, schema.RESTRICTIONS)),
    ]
    return (reduce(DataFrame.unionByName, parts).groupBy("CRASH_ID")
            .agg(*(F.sum(c).cast("bigint").alias(c) for c in COUNTS), *(F.max(c).alias(c) for c in FLAGS)))


CRASH_SUMMARY_SQL = """
WITH ids AS (SELECT CRASH_ID FROM units UNION SELECT CRASH_ID FROM primary_person UNION SELECT CRASH_ID FROM charges
             UNION SELECT CRASH_ID FROM damages UNION SELECT CRASH_ID FROM endorsements UNION SELECT CRASH_ID FROM restrictions),
u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) n, bool_or(VEH_HNR_FL = 'Y') hnr,
             bool_or(contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')) alcohol FROM units GROUP BY 1),
p AS (SELECT CRASH_ID, count(DISTINCT (UNIT_NBR, PRSN_NBR)) n,
             count(DISTINCT (UNIT_NBR, PRSN_NBR)) FILTER (PRSN_INJRY_SEV_ID = 'KILLED') k FROM primary_person GROUP BY 1),
c AS (SELECT CRASH_ID, count(*) n, bool_or(contains(CHARGE, 'SPEED')) speed FROM (SELECT DISTINCT * FROM charges) GROUP BY 1),
d AS (SELECT CRASH_ID, count(*) n FROM (SELECT DISTINCT * FROM damages) GROUP BY 1),
e AS (SELECT CRASH_ID, count(*) n FROM (SELECT DISTINCT * FROM endorsements) GROUP BY 1),
r AS (SELECT CRASH_ID, count(*) n FROM (SELECT DISTINCT * FROM restrictions) GROUP BY 1)
SELECT ids.CRASH_ID, coalesce(u.n, 0)::BIGINT AS units, coalesce(p.n, 0)::BIGINT AS persons, coalesce(p.k, 0)::BIGINT AS killed,
       coalesce(c.n, 0)::BIGINT AS charges, coalesce(d.n, 0)::BIGINT AS damages, coalesce(e.n, 0)::BIGINT AS endorsements,
       coalesce(r.n, 0)::BIGINT AS restrictions, coalesce(u.hnr, false) AS hit_and_run, coalesce(u.alcohol, false) AS alcohol,
       coalesce(c.speed, false) AS speeding
FROM ids LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID)
LEFT JOIN d USING (CRASH_ID) LEFT JOIN e USING (CRASH_ID) LEFT JOIN r USING (CRASH_ID)
"""


def stored_crash_summary(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store :func:`crash_summary` of the tables in ``folder`` and return it as stored.

    ``path`` is replaced as a whole; by default it is a new folder below the shared checkpoint folder.
    """
    path = path or f"{checkpoint_dir(spark).rstrip('/')}/crash-summary-{uuid.uuid4().hex}"
    summary = crash_summary(spark, folder)
    summary.write.mode("overwrite").parquet(path)
    return spark.read.schema(summary.schema).parquet(path)
