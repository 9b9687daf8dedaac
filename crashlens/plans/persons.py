"""What the records say about persons: deaths, protection and offences.

A person is a distinct crash, unit and person number.  Repeated and amended
rows of a person count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.cleaning import same_label
from crashlens.sources.tables import CrashTables, crash_query

UNIT = ["CRASH_ID", "UNIT_NBR"]
PERSON = [*UNIT, "PRSN_NBR"]
PROTECTION = ("PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_EJCT_ID")


def was_killed():
    """Aggregate: whether some row of a person says KILLED."""
    return F.max(F.coalesce(F.col("PRSN_INJRY_SEV_ID") == "KILLED", F.lit(False)))


@crash_query
def death_record_conflicts(t: CrashTables) -> DataFrame:
    """Units whose deaths disagree between the unit's rows and its persons'.

    They conflict when the killed persons differ from the persons' death
    counts, or either is greater than the unit's own count, which alone may be
    greater: not everybody in a unit has a person row.
    """
    deaths = F.max(F.coalesce("DEATH_CNT", F.lit(0)))
    units = t.units.groupBy(*UNIT).agg(deaths.alias("unit_deaths"))
    persons = (t.persons.groupBy(*PERSON).agg(deaths.alias("deaths"), was_killed().alias("killed"))
               .groupBy(*UNIT).agg(F.count_if("killed").alias("persons_killed"), F.sum("deaths").alias("person_deaths")))
    return units.join(persons, UNIT).where(
        (F.col("persons_killed") != F.col("person_deaths"))
        | (F.greatest("persons_killed", "person_deaths") > F.col("unit_deaths")))


DEATH_RECORD_CONFLICTS_SQL = """
WITH u AS (SELECT CRASH_ID, UNIT_NBR, max(coalesce(DEATH_CNT, 0)) AS unit_deaths FROM units GROUP BY 1, 2),
p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, max(coalesce(DEATH_CNT, 0)) AS d,
             coalesce(bool_or(PRSN_INJRY_SEV_ID = 'KILLED'), false) AS k FROM primary_person GROUP BY 1, 2, 3),
s AS (SELECT CRASH_ID, UNIT_NBR, (count(*) FILTER (k))::BIGINT AS persons_killed, sum(d)::BIGINT AS person_deaths FROM p GROUP BY 1, 2)
SELECT CRASH_ID, UNIT_NBR, unit_deaths, persons_killed, person_deaths FROM u JOIN s USING (CRASH_ID, UNIT_NBR)
WHERE persons_killed <> person_deaths OR greatest(persons_killed, person_deaths) > unit_deaths
"""


@crash_query
def death_risk_by_protection(t: CrashTables) -> DataFrame:
    """Per value of the protection columns: persons with it, those killed, their
    share, and that share over the share among all persons without the value.

    NULL is a value.  ``relative_risk`` is NULL when nobody else was killed.
    """
    held = F.collect_set(F.struct(*PROTECTION)).alias("held")
    people = t.persons.groupBy(*PERSON).agg(was_killed().alias("killed"), held)
    everyone = people.agg(F.count(F.lit(1)).alias("n"), F.count_if("killed").alias("k"))
    pairs = F.flatten(F.transform("held", lambda row: F.array(
        *(F.struct(F.lit(c).alias("column_name"), row[c].alias("value")) for c in PROTECTION))))
    counted = (people.select("killed", F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair.column_name", "pair.value")
               .agg(F.count(F.lit(1)).alias("persons"), F.count_if("killed").alias("killed")))
    rate = F.col("killed") / F.col("persons")
    others, others_killed = F.col("_n") - F.col("persons"), F.col("_k") - F.col("killed")
    return (counted.withColumn("_n", everyone.select("n").scalar()).withColumn("_k", everyone.select("k").scalar())
            .select("column_name", "value", "persons", "killed", rate.alias("death_rate"),
                    F.when(others_killed > 0, rate / (others_killed / others)).alias("relative_risk")))


DEATH_RISK_BY_PROTECTION_SQL = """
WITH p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, coalesce(bool_or(PRSN_INJRY_SEV_ID = 'KILLED'), false) AS k
           FROM primary_person GROUP BY 1, 2, 3),
v AS (""" + " UNION ALL ".join(
    f"SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, '{c}' AS column_name, {c} AS value FROM primary_person" for c in PROTECTION) + """),
g AS (SELECT column_name, value, count(*)::BIGINT AS persons, (count(*) FILTER (k))::BIGINT AS killed
      FROM v JOIN p USING (CRASH_ID, UNIT_NBR, PRSN_NBR) GROUP BY 1, 2),
a AS (SELECT count(*) AS n, count(*) FILTER (k) AS kn FROM p)
SELECT column_name, value, persons, killed, killed / persons AS death_rate,
       CASE WHEN kn > killed THEN (killed / persons) / ((kn - killed) / (n - persons)) END AS relative_risk FROM g, a
"""


@crash_query
def charges_filed_together(t: CrashTables) -> DataFrame:
    """Pairs of different offences charged against the same persons, and how
    much more often than chance would have it (``lift``).

    An offence is a charge without regard to ASCII case, spacing and numbers.
    """
    offence = F.regexp_replace(same_label(F.col("CHARGE")), "[0-9]+", "#")
    filed = t.charges.where("CHARGE is not null").select(*PERSON, offence.alias("offence")).distinct()
    a, b = filed.withColumnRenamed("offence", "offence_a"), filed.withColumnRenamed("offence", "offence_b")
    both = a.join(b, PERSON).where("offence_a < offence_b").groupBy("offence_a", "offence_b").agg(F.count(F.lit(1)).alias("persons"))
    each = filed.groupBy("offence").agg(F.count(F.lit(1)).alias("n"))
    everyone = filed.select(*PERSON).distinct().agg(F.count(F.lit(1))).scalar()
    for side in "ab":
        both = both.join(each.select(F.col("offence").alias(f"offence_{side}"), F.col("n").alias(f"n_{side}")), f"offence_{side}")
    lift = F.col("persons").cast("double") * F.col("_all") / F.col("n_a") / F.col("n_b")
    return both.withColumn("_all", everyone).select("offence_a", "offence_b", "persons", lift.alias("lift"))


CHARGES_FILED_TOGETHER_SQL = r"""
WITH f AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, regexp_replace(translate(trim(regexp_replace(
             CHARGE, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
             '[0-9]+', '#', 'g') AS offence FROM charges WHERE CHARGE IS NOT NULL),
n AS (SELECT offence, count(*) AS n FROM f GROUP BY 1),
g AS (SELECT a.offence AS offence_a, b.offence AS offence_b, count(*)::BIGINT AS persons
      FROM f a JOIN f b USING (CRASH_ID, UNIT_NBR, PRSN_NBR) WHERE a.offence < b.offence GROUP BY 1, 2)
SELECT offence_a, offence_b, persons,
       persons::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM f)) / x.n / y.n AS lift
FROM g JOIN n x ON x.offence = offence_a JOIN n y ON y.offence = offence_b
"""
