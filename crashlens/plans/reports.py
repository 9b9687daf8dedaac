"""The ten standard crash reports and their headline answers.

Each report keeps its established definition, which in several cases is not
what its title promises; the docstrings say where.
Reports 3, 4, 7, 8, 9 and 10 are defined over inner joins on ``CRASH_ID``
alone, so they count every unit-person (or charge-person-unit) pair of a
crash, whether or not the person belongs to the unit.  Those joins are
computed by eager aggregation (:mod:`crashlens.operators.fanout`), and bag
results are expanded from counts (:mod:`crashlens.operators.expand`).

Rankings break ties by key ascending (NULL last), so every cut-off is stable.

Each ``*_SQL`` constant states the same result as one plain SQL query over
tables registered under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import (
    LICENSED_TYPES,
    alcohol_factor,
    casualties,
    is_numeric_code,
    licensed,
    severe,
    speeding,
)
from crashlens.operators.expand import replicate_rows
from crashlens.operators.fanout import join_counts, pair_count
from crashlens.operators.ranking import (
    frequency,
    keep_top_values,
    rank_slice,
    top_k,
    top_per_group,
)
from crashlens.operators.skew import collapse_copies, salted_join
from crashlens.sources.tables import CrashTables, crash_query

# Body styles report 7 leaves out; the last label has two spaces before "(".
EXCLUDED_BODY_STYLES = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")
# Ethnicity labels reports 7 leaves out.
EXCLUDED_ETHNICITIES = ("NA", "UNKNOWN")
# The only insurance label report 9 accepts.
LIABILITY_PROOF = "PROOF OF LIABILITY INSURANCE"


# ---------------------------------------------------------------- report 1

@crash_query
def male_multi_fatality(t: CrashTables, gender: str = "MALE", min_deaths: int = 2) -> DataFrame:
    """Report 1: person rows of males whose own ``DEATH_CNT`` exceeds 2.

    Titled "crashes with more than two males killed", the report never groups
    by crash: it keeps single person rows, repeats included, every column.
    :func:`crashlens.plans.questions.crashes_over_two_male_deaths` answers the
    question per crash.
    """
    p = t.persons
    return p.where((F.col("PRSN_GNDR_ID") == gender) & (F.col("DEATH_CNT") > min_deaths))


MALE_MULTI_FATALITY_SQL = """
SELECT * FROM primary_person WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
"""


@crash_query
def male_multi_fatality_answer(t: CrashTables) -> DataFrame:
    """Headline of report 1: its row count, as one ``count`` row."""
    return male_multi_fatality(t).agg(F.count(F.lit(1)).alias("count"))


MALE_MULTI_FATALITY_ANSWER_SQL = f"""
SELECT count(*)::BIGINT AS "count" FROM ({MALE_MULTI_FATALITY_SQL})
"""


# ---------------------------------------------------------------- report 2

@crash_query
def two_wheeler_units(t: CrashTables, keyword: str = "MOTORCYCLE") -> DataFrame:
    """Report 2: unit rows whose body style contains ``MOTORCYCLE``.

    Police motorcycles are included and charges are not consulted, although
    the title asks for two-wheelers "booked".
    """
    return t.units.where(F.col("VEH_BODY_STYL_ID").contains(keyword))


TWO_WHEELER_UNITS_SQL = """
SELECT * FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""


@crash_query
def two_wheeler_units_answer(t: CrashTables) -> DataFrame:
    """Headline of report 2: its row count."""
    return two_wheeler_units(t).agg(F.count(F.lit(1)).alias("count"))


TWO_WHEELER_UNITS_ANSWER_SQL = f"""
SELECT count(*)::BIGINT AS "count" FROM ({TWO_WHEELER_UNITS_SQL})
"""


# ---------------------------------------------------------------- report 3

@crash_query
def fatal_no_airbag_makes(t: CrashTables, k: int = 5) -> DataFrame:
    """Report 3: top makes over unit-person pairs of a crash where the person
    was killed and the airbag did not deploy; make ``NA`` left out.

    The person need not be in the unit or be its driver.  Counts are pairs:
    killed persons per crash times units of the make in that crash.
    """
    units = t.units.where(F.col("VEH_MAKE_ID") != "NA")
    killed = t.persons.where((F.col("PRSN_INJRY_SEV_ID") == "KILLED")
                             & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED"))
    counts = pair_count([(units, ["VEH_MAKE_ID"]), (killed, [])], "CRASH_ID", ["VEH_MAKE_ID"])
    return top_k(counts, k, "count", "VEH_MAKE_ID")


FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS "count"
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
  AND u.VEH_MAKE_ID <> 'NA'
GROUP BY u.VEH_MAKE_ID
ORDER BY "count" DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


# ---------------------------------------------------------------- report 4

def _hit_and_run_sides(t: CrashTables):
    hnr = t.units.where(F.col("VEH_HNR_FL") == "Y")
    lic = t.persons.where(licensed())
    return hnr, lic


@crash_query
def hit_and_run_licensed(t: CrashTables) -> DataFrame:
    """Report 4: unit-person pairs of a crash where the unit is a hit and run
    (``VEH_HNR_FL = 'Y'``) and the person holds a valid licence.

    The person may be in another vehicle, so a unit counts once per licensed
    person of its crash.  One row per pair, repeats kept.  Pairs are counted
    per crash and licence type, then expanded back into rows.
    """
    hnr, lic = _hit_and_run_sides(t)
    counted = join_counts([(hnr, ["VEH_HNR_FL"]), (lic, ["DRVR_LIC_TYPE_ID"])], "CRASH_ID")
    return replicate_rows(counted, "_pairs").select("CRASH_ID", "VEH_HNR_FL", "DRVR_LIC_TYPE_ID")


HIT_AND_RUN_LICENSED_SQL = f"""
SELECT u.CRASH_ID, u.VEH_HNR_FL, p.DRVR_LIC_TYPE_ID
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_HNR_FL = 'Y' AND p.DRVR_LIC_TYPE_ID IN {LICENSED_TYPES!r}
"""


@crash_query
def hit_and_run_licensed_answer(t: CrashTables) -> DataFrame:
    """Headline of report 4: the number of its pairs, without building them."""
    hnr, lic = _hit_and_run_sides(t)
    return pair_count([(hnr, []), (lic, [])], "CRASH_ID")


HIT_AND_RUN_LICENSED_ANSWER_SQL = f"""
SELECT count(*)::BIGINT AS "count" FROM ({HIT_AND_RUN_LICENSED_SQL})
"""


# ---------------------------------------------------------------- report 5

@crash_query
def non_female_by_state(t: CrashTables) -> DataFrame:
    """Report 5: person rows whose gender is not ``FEMALE``, per licence state.

    Titled "accidents with no female involved", it counts rows, not crashes:
    unknown genders count, NULL gender does not, and a crash with a female
    still contributes its other rows.  NULL and ``NA`` states are groups.  See
    :func:`crashlens.plans.questions.no_female_crash_states` for the crash view.
    """
    kept = t.persons.where(F.col("PRSN_GNDR_ID") != "FEMALE")
    return frequency(kept, "DRVR_LIC_STATE_ID")


NON_FEMALE_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*)::BIGINT AS "count"
FROM primary_person WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
"""


@crash_query
def non_female_by_state_answer(t: CrashTables) -> DataFrame:
    """Headline of report 5: the state at the top of its ranking (may be NULL)."""
    return top_k(non_female_by_state(t), 1, "count", "DRVR_LIC_STATE_ID").select("DRVR_LIC_STATE_ID")


NON_FEMALE_BY_STATE_ANSWER_SQL = f"""
SELECT DRVR_LIC_STATE_ID FROM ({NON_FEMALE_BY_STATE_SQL})
ORDER BY "count" DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""


# ---------------------------------------------------------------- report 6

def casualty_totals(t: CrashTables, excluded_make: str = "NA") -> DataFrame:
    """Summed injuries plus deaths per make, make ``NA`` (and NULL) left out.

    A unit with either count NULL contributes nothing; a make none of whose
    units contributes has a NULL total.
    """
    units = t.units.where(F.col("VEH_MAKE_ID") != excluded_make)
    return (units.groupBy("VEH_MAKE_ID")
                 .agg(F.sum(casualties()).cast("bigint").alias("TOT_CASUALTIES_CNT_AGG")))


CASUALTY_TOTALS_SQL = """
SELECT VEH_MAKE_ID, sum(TOT_INJRY_CNT + DEATH_CNT)::BIGINT AS TOT_CASUALTIES_CNT_AGG
FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID
"""


@crash_query
def casualty_makes_3_to_5(t: CrashTables, start: int = 3, stop: int = 5) -> DataFrame:
    """Report 6: makes at positions 3 to 5 of the casualty ranking."""
    return rank_slice(casualty_totals(t), start, stop, "TOT_CASUALTIES_CNT_AGG", "VEH_MAKE_ID")


CASUALTY_MAKES_3_TO_5_SQL = f"""
SELECT * FROM ({CASUALTY_TOTALS_SQL})
ORDER BY TOT_CASUALTIES_CNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 3 OFFSET 2
"""


# ---------------------------------------------------------------- report 7

def ethnicity_by_body_style(t: CrashTables, excluded_styles=EXCLUDED_BODY_STYLES,
                            excluded_ethnicities=EXCLUDED_ETHNICITIES) -> DataFrame:
    """Unit-person pairs of a crash per body style and ethnicity, as ``count``.

    Every person of a crash counts towards every unit of it.
    """
    units = t.units.where(~F.col("VEH_BODY_STYL_ID").isin(list(excluded_styles)))
    persons = t.persons.where(~F.col("PRSN_ETHNICITY_ID").isin(list(excluded_ethnicities)))
    return pair_count([(units, ["VEH_BODY_STYL_ID"]), (persons, ["PRSN_ETHNICITY_ID"])],
                      "CRASH_ID", ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"])


@crash_query
def top_ethnicity_by_body_style(t: CrashTables) -> DataFrame:
    """Report 7: per body style, the ethnicity met most often among
    unit-person pairs of a crash (ties: the smallest label)."""
    counts = ethnicity_by_body_style(t)
    return (top_per_group(counts, "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID")
            .select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"))


TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID
                               ORDER BY n DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS r
  FROM c) WHERE r = 1
"""


# ---------------------------------------------------------------- report 8

@crash_query
def alcohol_top_zips(t: CrashTables, k: int = 5) -> DataFrame:
    """Report 8: top driver ZIPs over unit-person pairs of a crash where the
    unit's first or second contributing factor mentions alcohol.

    Sober drivers of such crashes count too, and ``CONTRIB_FACTR_P1_ID`` is
    not consulted.  ZIPs are text; NULL ZIPs are left out.
    """
    units = t.units.where(alcohol_factor())
    persons = t.persons.where(F.col("DRVR_ZIP").isNotNull())
    counts = pair_count([(units, []), (persons, ["DRVR_ZIP"])], "CRASH_ID", ["DRVR_ZIP"])
    return top_k(counts, k, "count", "DRVR_ZIP")


ALCOHOL_TOP_ZIPS_SQL = """
SELECT p.DRVR_ZIP, count(*)::BIGINT AS "count"
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE p.DRVR_ZIP IS NOT NULL
  AND (coalesce(contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL'), false)
       OR coalesce(contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'), false))
GROUP BY p.DRVR_ZIP
ORDER BY "count" DESC, p.DRVR_ZIP ASC NULLS LAST
LIMIT 5
"""


# ---------------------------------------------------------------- report 9

def insured_severe_units(t: CrashTables, exact_insurance: bool = True) -> DataFrame:
    """Units with liability-insurance proof and a damage scale above 4."""
    fin = F.col("FIN_RESP_TYPE_ID")
    insured = (fin == LIABILITY_PROOF) if exact_insurance else fin.contains(LIABILITY_PROOF)
    return t.units.where(insured & (severe(1) | severe(2)))


def no_property_damages(t: CrashTables, label: str = "NONE") -> DataFrame:
    """Damages rows recording no damaged property (exact label)."""
    return t.damages.where(F.col("DAMAGED_PROPERTY") == label)


@crash_query
def insured_severe_no_property(t: CrashTables, rows_per_salt: int = 1_000_000) -> DataFrame:
    """Report 9: damages-unit pairs of a crash with no damaged property,
    ``PROOF OF LIABILITY INSURANCE`` and a damage scale above 4.

    Titled as a count of distinct crashes, the report stores one row per pair,
    so crash ids repeat; crashes without a damages row drop out.  Columns: the
    crash id, the damages columns, then every other units column.

    Damages rows are counted per crash and value, and exact copies of a unit
    row are collapsed with their number.  The unit rows meet the counts in a
    join that spreads each heavy crash over tasks of about
    ``rows_per_salt`` rows (see
    :func:`crashlens.operators.skew.salted_join`), and each row is then
    repeated as many times as it stands for.
    """
    units = insured_severe_units(t)
    damages = no_property_damages(t)
    dmg_cols = [c for c in damages.columns if c != "CRASH_ID"]
    renamed = {c: (f"DAMAGES_{c}" if c in units.columns else c) for c in dmg_cols}
    dmg_counts = (damages.groupBy("CRASH_ID", *dmg_cols).agg(F.count(F.lit(1)).alias("_dmg_copies"))
                         .select("CRASH_ID", *[F.col(c).alias(renamed[c]) for c in dmg_cols], "_dmg_copies"))
    unit_rows = collapse_copies(units, "_unit_copies")
    pairs = (salted_join(unit_rows, dmg_counts, "CRASH_ID", rows_per_salt, hot_from=units)
             .withColumn("_copies", F.col("_unit_copies") * F.col("_dmg_copies")))
    unit_cols = [c for c in units.columns if c != "CRASH_ID"]
    return (replicate_rows(pairs, "_copies")
            .select("CRASH_ID", *[renamed[c] for c in dmg_cols], *unit_cols))


INSURED_SEVERE_NO_PROPERTY_SQL = """
SELECT d.CRASH_ID, d.DAMAGED_PROPERTY, u.* EXCLUDE (CRASH_ID)
FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE'
  AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4'
        AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4'
        AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
"""


# ---------------------------------------------------------------- report 10

def top_plate_states(t: CrashTables, k: int = 25) -> DataFrame:
    """The ``k`` most frequent plate states over all units, numeric codes left
    out; NULL and ``NA`` take places like any value."""
    kept = t.units.where(~F.coalesce(is_numeric_code("VEH_LIC_STATE_ID"), F.lit(False)))
    return top_k(frequency(kept, "VEH_LIC_STATE_ID"), k, "count", "VEH_LIC_STATE_ID")


def top_colors(t: CrashTables, k: int = 10, excluded: str = "NA") -> DataFrame:
    """The ``k`` most frequent vehicle colours, NULL and ``NA`` left out."""
    kept = t.units.where(F.col("VEH_COLOR_ID") != excluded)
    return top_k(frequency(kept, "VEH_COLOR_ID"), k, "count", "VEH_COLOR_ID")


def speeding_make_counts(t: CrashTables, states: DataFrame | None = None,
                         colors: DataFrame | None = None) -> DataFrame:
    """Speeding-charge, licensed-person and unit triples of a crash per make,
    for units with a colour in ``colors`` and a plate state in ``states``.

    By default the states are the 25 most frequent over unit rows (not over
    offences, whatever the title says) and the colours the ten most frequent.
    Both sets are at most 25 rows and are broadcast to a semi-join.
    """
    states = top_plate_states(t) if states is None else states
    colors = top_colors(t) if colors is None else colors
    units = keep_top_values(keep_top_values(t.units, "VEH_LIC_STATE_ID", states),
                            "VEH_COLOR_ID", colors)
    charges = t.charges.where(speeding())
    persons = t.persons.where(licensed())
    return pair_count([(charges, []), (persons, []), (units, ["VEH_MAKE_ID"])],
                      "CRASH_ID", ["VEH_MAKE_ID"])


@crash_query
def speeding_top_makes(t: CrashTables, k: int = 5) -> DataFrame:
    """Report 10: top makes over charge-person-unit triples of a crash with a
    speeding charge, a licensed person, a top-ten colour and a top-25 state.

    Make ``NA`` and NULL can rank.
    """
    return top_k(speeding_make_counts(t), k, "count", "VEH_MAKE_ID")


SPEEDING_TRIPLES_SQL = """
WITH top25 AS (
  SELECT VEH_LIC_STATE_ID FROM units
  WHERE NOT coalesce(regexp_matches(VEH_LIC_STATE_ID, '^\\s*[+-]?[0-9]+\\s*$'), false)
  GROUP BY 1 ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25),
top10 AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS "count"
FROM charges c JOIN primary_person p ON c.CRASH_ID = p.CRASH_ID
JOIN units u ON c.CRASH_ID = u.CRASH_ID
WHERE contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM top10)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM top25)
GROUP BY u.VEH_MAKE_ID
"""

SPEEDING_TOP_MAKES_SQL = f"""
SELECT * FROM ({SPEEDING_TRIPLES_SQL})
ORDER BY "count" DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""
