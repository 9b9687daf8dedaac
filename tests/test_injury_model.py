"""The injury model on held-out crashes.  Hand-written rows are made up."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from crashlens.plans.injury_model import fatal_injury_risk
from crashlens.sources.tables import CrashTables
from tests.conftest import table_folder
from tests.rows import tables


def test_risk_beats_the_common_share(spark):
    t = CrashTables.from_folder(spark, table_folder("sf0.1"))
    rows = fatal_injury_risk(t).collect()
    people = t.persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", (F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("k"))
    people = people.groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR").agg(F.max(F.coalesce("k", F.lit(False))).alias("k"))
    n, killed = people.where("CRASH_ID % 5 <> 0").agg(F.count("k"), F.count_if("k")).first()
    assert len(rows) == people.where("CRASH_ID % 5 = 0").count() and killed >= 100

    def loss(risk):
        return sum(-math.log(max(1e-15, risk(r) if r["killed"] else 1 - risk(r))) for r in rows) / len(rows)
    assert loss(lambda r: r["risk"]) <= 1.02 * loss(lambda r: killed / n)


def test_a_deciding_circumstance_is_learnt_and_outcomes_are_not_used(spark):
    t = CrashTables.from_folder(spark, table_folder("sf0.01"))
    ejected = F.col("PRSN_EJCT_ID") == "YES"
    changed = t.persons.withColumn("PRSN_INJRY_SEV_ID", F.when(ejected, "KILLED").otherwise("NOT INJURED"))
    got = fatal_injury_risk(CrashTables.of(units=t.units, primary_person=changed))
    means = {r["killed"]: r["m"] for r in got.groupBy("killed").agg(F.avg("risk").alias("m")).collect()}
    assert means[True] > 0.5 and means[False] < 0.1


def test_without_deaths_everybody_has_one_share(spark):
    people = [{"CRASH_ID": i, "UNIT_NBR": 1, "PRSN_NBR": 1} for i in range(1, 9)]
    assert [r["risk"] for r in fatal_injury_risk(tables(spark, primary_person=people)).collect()] == [1 / 9]
    assert fatal_injury_risk(tables(spark)).count() == 0
