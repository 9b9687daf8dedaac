"""The report questions answered as they are worded.

Several standard reports compute something other than their title (see
:mod:`crashlens.plans.reports`).  These analyses answer the titles: per crash
rather than per person row, a person matched to their own unit rather than to
every unit of the crash, distinct crashes rather than pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.predicates import alcohol_factor, licensed, speeding
from crashlens.operators.fanout import join_counts, pair_count
from crashlens.operators.ranking import frequency, keep_top_values, top_k, top_per_group
from crashlens.plans import reports
from crashlens.sources.tables import CrashTables, crash_query


@crash_query
def crashes_over_two_male_deaths(t: CrashTables, min_deaths: int = 2) -> DataFrame:
    """Crashes whose ``MALE`` person rows add up to more than two deaths."""
    males = t.persons.where(F.col("PRSN_GNDR_ID") == "MALE")
    return (males.groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").cast("bigint").alias("male_deaths"))
                 .where(F.col("male_deaths") > min_deaths))


CRASHES_OVER_TWO_MALE_DEATHS_SQL = """
SELECT CRASH_ID, sum(DEATH_CNT)::BIGINT AS male_deaths FROM primary_person
WHERE PRSN_GNDR_ID = 'MALE' GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2
"""


@crash_query
def fatal_no_airbag_makes_by_unit(t: CrashTables, k: int = 5) -> DataFrame:
    """Top makes of units whose own person (same crash and unit number) was
    killed with the airbag not deployed."""
    units = t.units.where(F.col("VEH_MAKE_ID") != "NA")
    killed = t.persons.where((F.col("PRSN_INJRY_SEV_ID") == "KILLED")
                             & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED"))
    counts = pair_count([(units, ["VEH_MAKE_ID"]), (killed, [])], ["CRASH_ID", "UNIT_NBR"],
                        ["VEH_MAKE_ID"])
    return top_k(counts, k, "count", "VEH_MAKE_ID")


FATAL_NO_AIRBAG_MAKES_BY_UNIT_SQL = """
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS "count"
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID <> 'NA'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""


@crash_query
def hit_and_run_licensed_by_unit(t: CrashTables) -> DataFrame:
    """Hit-and-run unit rows whose own unit has a licensed person (a unit
    counts once however many of its persons are licensed)."""
    hnr = (t.units.where(F.col("VEH_HNR_FL") == "Y")
                  .groupBy("CRASH_ID", "UNIT_NBR").agg(F.count(F.lit(1)).alias("_rows")))
    lic = t.persons.where(licensed()).select("CRASH_ID", "UNIT_NBR").distinct()
    return (hnr.join(lic, ["CRASH_ID", "UNIT_NBR"], "left_semi")
               .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("count")))


HIT_AND_RUN_LICENSED_BY_UNIT_SQL = """
SELECT count(*)::BIGINT AS "count" FROM units u
WHERE u.VEH_HNR_FL = 'Y' AND EXISTS (
  SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
"""


@crash_query
def no_female_crash_states(t: CrashTables) -> DataFrame:
    """Per licence state, the crashes with no ``FEMALE`` person row.

    One aggregation per crash collects whether a female is present and the
    set of its persons' states (bounded by the number of states, however
    large the crash); a second counts crashes per state.
    """
    per_crash = t.persons.groupBy("CRASH_ID").agg(
        F.bool_or(F.coalesce(F.col("PRSN_GNDR_ID") == "FEMALE", F.lit(False))).alias("_female"),
        F.collect_set(F.struct(F.col("DRVR_LIC_STATE_ID").alias("s"))).alias("_states"))
    states = (per_crash.where(~F.col("_female"))
                       .select(F.explode("_states").alias("_st"))
                       .select(F.col("_st.s").alias("DRVR_LIC_STATE_ID")))
    return frequency(states, "DRVR_LIC_STATE_ID", "crash_count")


NO_FEMALE_CRASH_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID)::BIGINT AS crash_count FROM primary_person
WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM primary_person WHERE PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID
"""


@crash_query
def female_crash_top_state(t: CrashTables) -> DataFrame:
    """The licence state with the most distinct crashes having a ``FEMALE``
    person row, with that number."""
    females = t.persons.where(F.col("PRSN_GNDR_ID") == "FEMALE")
    counts = females.groupBy("DRVR_LIC_STATE_ID").agg(F.count_distinct("CRASH_ID").alias("crash_count"))
    return top_k(counts, 1, "crash_count", "DRVR_LIC_STATE_ID")


FEMALE_CRASH_TOP_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID)::BIGINT AS crash_count FROM primary_person
WHERE PRSN_GNDR_ID = 'FEMALE' GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1
"""


@crash_query
def insured_severe_crash_count(t: CrashTables) -> DataFrame:
    """Distinct crashes with a no-property damages row and an insured unit
    damaged above scale 4: the count report 9's title asks for."""
    units = reports.insured_severe_units(t).select("CRASH_ID").distinct()
    damages = reports.no_property_damages(t).select("CRASH_ID").distinct()
    return units.join(damages, "CRASH_ID").agg(F.count(F.lit(1)).alias("crash_count"))


INSURED_SEVERE_CRASH_COUNT_SQL = """
SELECT count(DISTINCT CRASH_ID)::BIGINT AS crash_count FROM (
  SELECT d.CRASH_ID FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
  WHERE d.DAMAGED_PROPERTY = 'NONE'
    AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
    AND ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4'
          AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
      OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4'
          AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))))
"""


@crash_query
def speeding_top_makes_by_own_unit(t: CrashTables, k: int = 5) -> DataFrame:
    """Report 10 with each speeding charge tied to its own person and vehicle.

    A charge counts for a make when the charged person (same crash, unit and
    person number) is licensed and the person's unit (same crash and unit
    number) has a top-ten colour and a top-25 plate state.  Charges and
    persons are counted per person, then per unit, before meeting the units.
    """
    person_key = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    charged = join_counts([(t.charges.where(speeding()), []), (t.persons.where(licensed()), [])],
                          person_key)
    per_unit = charged.groupBy("CRASH_ID", "UNIT_NBR").agg(F.sum("_pairs").alias("_charges"))
    units = keep_top_values(keep_top_values(t.units, "VEH_LIC_STATE_ID", reports.top_plate_states(t)),
                            "VEH_COLOR_ID", reports.top_colors(t))
    unit_counts = units.groupBy("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("_units"))
    counts = (per_unit.join(unit_counts, ["CRASH_ID", "UNIT_NBR"])
                      .groupBy("VEH_MAKE_ID")
                      .agg(F.sum(F.col("_charges") * F.col("_units")).cast("bigint").alias("count")))
    return top_k(counts, k, "count", "VEH_MAKE_ID")


SPEEDING_TOP_MAKES_BY_OWN_UNIT_SQL = """
WITH top25 AS (
  SELECT VEH_LIC_STATE_ID FROM units
  WHERE NOT coalesce(regexp_matches(VEH_LIC_STATE_ID, '^\\s*[+-]?[0-9]+\\s*$'), false)
  GROUP BY 1 ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25),
top10 AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS "count"
FROM charges c
JOIN primary_person p ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
JOIN units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM top10)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM top25)
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""


@crash_query
def alcohol_crash_zips(t: CrashTables, k: int = 5) -> DataFrame:
    """Report 8's question as worded: driver ZIPs with the most distinct
    crashes in which the driver's own unit (same crash and unit number) has
    an alcohol contributing factor.  NULL ZIPs are left out.  Both sides are
    reduced to distinct keys before the semi-join, so repeated rows shuffle
    once."""
    alcohol_units = t.units.where(alcohol_factor()).select("CRASH_ID", "UNIT_NBR").distinct()
    drivers = (t.persons.where(F.col("DRVR_ZIP").isNotNull())
                .select("CRASH_ID", "UNIT_NBR", "DRVR_ZIP").distinct()
                .join(alcohol_units, ["CRASH_ID", "UNIT_NBR"], "left_semi"))
    counts = drivers.groupBy("DRVR_ZIP").agg(F.count_distinct("CRASH_ID").alias("crash_count"))
    return top_k(counts, k, "crash_count", "DRVR_ZIP")


ALCOHOL_CRASH_ZIPS_SQL = """
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID)::BIGINT AS crash_count FROM primary_person p
WHERE p.DRVR_ZIP IS NOT NULL AND EXISTS (
  SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
    AND (coalesce(contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL'), false)
         OR coalesce(contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'), false)))
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""


@crash_query
def top_ethnicity_by_own_body_style(t: CrashTables) -> DataFrame:
    """Report 7's question with each person counted for their own unit only
    (same crash and unit number): per body style, the most frequent
    ethnicity and its count, with report 7's exclusions."""
    units = t.units.where(~F.col("VEH_BODY_STYL_ID").isin(list(reports.EXCLUDED_BODY_STYLES)))
    persons = t.persons.where(~F.col("PRSN_ETHNICITY_ID").isin(list(reports.EXCLUDED_ETHNICITIES)))
    counts = pair_count([(units, ["VEH_BODY_STYL_ID"]), (persons, ["PRSN_ETHNICITY_ID"])],
                        ["CRASH_ID", "UNIT_NBR"], ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"])
    return top_per_group(counts, "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_BY_OWN_BODY_STYLE_SQL = """
WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*)::BIGINT AS "count"
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, "count" FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID
                               ORDER BY "count" DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS r
  FROM c) WHERE r = 1
"""


@crash_query
def licence_label_profile(t: CrashTables) -> DataFrame:
    """Per licence endorsement and restriction label: how many units (crash
    and unit number) hold it, and how many of those units are a hit and run
    or have a speeding charge.

    ``kind`` is ``endorsement`` or ``restriction``; NULL labels are a group.
    Each side is reduced to distinct unit keys before the joins, so repeated
    rows do not multiply a unit.
    """
    unit_key = ["CRASH_ID", "UNIT_NBR"]
    labels = (t.endorsements.select(F.lit("endorsement").alias("kind"),
                                    F.col("DRVR_LIC_ENDORS_ID").alias("label"), *unit_key)
              .unionByName(t.restrictions.select(F.lit("restriction").alias("kind"),
                                                 F.col("DRVR_LIC_RESTRIC_ID").alias("label"), *unit_key))
              .distinct())
    hit_and_run = (t.units.where(F.col("VEH_HNR_FL") == "Y").select(*unit_key).distinct()
                   .withColumn("_hnr", F.lit(1)))
    speeding_units = (t.charges.where(speeding()).select(*unit_key).distinct()
                      .withColumn("_speeding", F.lit(1)))
    flagged = (labels.join(hit_and_run, unit_key, "left").join(speeding_units, unit_key, "left"))
    return (flagged.groupBy("kind", "label")
                   .agg(F.count(F.lit(1)).alias("units"),
                        F.count("_hnr").alias("hit_and_run_units"),
                        F.count("_speeding").alias("speeding_units")))


LICENCE_LABEL_PROFILE_SQL = """
WITH labels AS (
  SELECT DISTINCT 'endorsement' AS kind, DRVR_LIC_ENDORS_ID AS label, CRASH_ID, UNIT_NBR FROM endorsements
  UNION
  SELECT DISTINCT 'restriction', DRVR_LIC_RESTRIC_ID, CRASH_ID, UNIT_NBR FROM restrictions),
hnr AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE VEH_HNR_FL = 'Y'),
spd AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges WHERE contains(CHARGE, 'SPEED'))
SELECT l.kind, l.label, count(*)::BIGINT AS units,
       count(h.CRASH_ID)::BIGINT AS hit_and_run_units, count(s.CRASH_ID)::BIGINT AS speeding_units
FROM labels l
LEFT JOIN hnr h ON l.CRASH_ID = h.CRASH_ID AND l.UNIT_NBR = h.UNIT_NBR
LEFT JOIN spd s ON l.CRASH_ID = s.CRASH_ID AND l.UNIT_NBR = s.UNIT_NBR
GROUP BY l.kind, l.label
"""


@crash_query
def two_wheelers_booked(t: CrashTables) -> DataFrame:
    """Motorcycles with a charge filed against their own unit: distinct units
    and unit rows.  A unit counts once however many charges it has."""
    booked = t.charges.select("CRASH_ID", "UNIT_NBR").distinct()
    bikes = (t.units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"))
                    .groupBy("CRASH_ID", "UNIT_NBR").agg(F.count(F.lit(1)).alias("_rows")))
    return (bikes.join(booked, ["CRASH_ID", "UNIT_NBR"], "left_semi")
                 .agg(F.count(F.lit(1)).alias("two_wheelers"),
                      F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("unit_rows")))


TWO_WHEELERS_BOOKED_SQL = """
SELECT count(DISTINCT (CRASH_ID, UNIT_NBR))::BIGINT AS two_wheelers, count(*)::BIGINT AS unit_rows FROM units u
WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE') AND EXISTS (
  SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)
"""


@crash_query
def male_death_crash_count(t: CrashTables) -> DataFrame:
    """The number of crashes in which a ``MALE`` person was killed."""
    killed = t.persons.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > 0))
    return killed.select("CRASH_ID").distinct().agg(F.count(F.lit(1)).alias("crash_count"))


MALE_DEATH_CRASH_COUNT_SQL = """
SELECT count(DISTINCT CRASH_ID)::BIGINT AS crash_count FROM primary_person
WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 0
"""


@crash_query
def driver_death_no_airbag_car_makes(t: CrashTables, k: int = 5) -> DataFrame:
    """Top makes of passenger cars whose own driver was killed with the airbag
    not deployed; each car (crash and unit number) counts once per make."""
    unit = ["CRASH_ID", "UNIT_NBR"]
    cars = (t.units.where((F.col("VEH_MAKE_ID") != "NA") & F.col("VEH_BODY_STYL_ID").contains("PASSENGER CAR"))
                   .select(*unit, "VEH_MAKE_ID").distinct())
    killed = t.persons.where((F.col("PRSN_TYPE_ID") == "DRIVER") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
                             & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")).select(*unit)
    return top_k(frequency(cars.join(killed, unit, "left_semi"), "VEH_MAKE_ID"), k, "count", "VEH_MAKE_ID")


DRIVER_DEATH_NO_AIRBAG_CAR_MAKES_SQL = """
SELECT VEH_MAKE_ID, count(DISTINCT (CRASH_ID, UNIT_NBR))::BIGINT AS "count" FROM units u
WHERE VEH_MAKE_ID <> 'NA' AND contains(VEH_BODY_STYL_ID, 'PASSENGER CAR') AND EXISTS (
  SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
    AND p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED')
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""

# The crash that collects units the source could not link to a real one.
CATCH_ALL_CRASH = 9999999


@crash_query
def unit_casualty_ranking_by_crash(t: CrashTables) -> DataFrame:
    """Makes ranked by injuries plus deaths in real crashes; those of the
    catch-all crash are summed apart and don't count for the rank."""
    casualties = F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")
    caught = F.col("CRASH_ID") == CATCH_ALL_CRASH
    sums = (t.units.where(F.col("VEH_MAKE_ID") != "NA").groupBy("VEH_MAKE_ID")
                   .agg(F.sum(F.when(~caught, casualties)).alias("casualties"),
                        F.sum(F.when(caught, casualties)).alias("catch_all_casualties")))
    return sums.withColumn("rank", F.rank().over(Window.orderBy(F.col("casualties").desc_nulls_last())))


UNIT_CASUALTY_RANKING_BY_CRASH_SQL = """
SELECT *, rank() OVER (ORDER BY casualties DESC NULLS LAST)::INT AS rank FROM (
  SELECT VEH_MAKE_ID, sum(TOT_INJRY_CNT + DEATH_CNT) FILTER (WHERE CRASH_ID <> 9999999)::BIGINT AS casualties,
         sum(TOT_INJRY_CNT + DEATH_CNT) FILTER (WHERE CRASH_ID = 9999999)::BIGINT AS catch_all_casualties
  FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY 1)
"""
