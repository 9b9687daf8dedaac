"""Exploratory analyses behind the reports.

Variants of the reports (whole rankings instead of cut-offs, other rank
windows, looser matching), the lookups the reports depend on, and value
listings of the codes they match.  They share their building blocks with
:mod:`crashlens.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import (
    ALCOHOL,
    is_numeric_code,
    licensed,
    rated,
    speeding,
)
from crashlens.operators.expand import replicate_rows
from crashlens.operators.fanout import join_counts, pair_count
from crashlens.operators.profile import distinct_values
from crashlens.operators.ranking import frequency, rank_slice, top_k, top_per_group
from crashlens.plans import reports
from crashlens.sources.tables import CrashTables, crash_query


@crash_query
def top_state_female(t: CrashTables, gender: str = "FEMALE") -> DataFrame:
    """Licence state with the most person rows of exactly ``FEMALE`` gender."""
    kept = t.persons.where(F.col("PRSN_GNDR_ID") == gender)
    return top_k(frequency(kept, "DRVR_LIC_STATE_ID"), 1, "count", "DRVR_LIC_STATE_ID") \
        .select("DRVR_LIC_STATE_ID")


TOP_STATE_FEMALE_SQL = """
SELECT DRVR_LIC_STATE_ID FROM primary_person WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY 1 ORDER BY count(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""


@crash_query
def unit_casualties(t: CrashTables) -> DataFrame:
    """Per unit row: injuries, deaths and their sum (NULL if either is NULL)."""
    return t.units.select("TOT_INJRY_CNT", "DEATH_CNT",
                          (F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).alias("TOT_CASUALTIES_CNT"))


UNIT_CASUALTIES_SQL = """
SELECT TOT_INJRY_CNT, DEATH_CNT, TOT_INJRY_CNT + DEATH_CNT AS TOT_CASUALTIES_CNT FROM units
"""


@crash_query
def casualties_by_make(t: CrashTables) -> DataFrame:
    """Summed injuries plus deaths of every make but ``NA`` (whole ranking)."""
    return reports.casualty_totals(t)


CASUALTIES_BY_MAKE_SQL = reports.CASUALTY_TOTALS_SQL


@crash_query
def casualty_makes_6_to_15(t: CrashTables) -> DataFrame:
    """Makes at positions 6 to 15 of the casualty ranking (the top 15 minus
    the top 5)."""
    return rank_slice(reports.casualty_totals(t), 6, 15, "TOT_CASUALTIES_CNT_AGG", "VEH_MAKE_ID")


CASUALTY_MAKES_6_TO_15_SQL = f"""
SELECT * FROM ({reports.CASUALTY_TOTALS_SQL})
ORDER BY TOT_CASUALTIES_CNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 10 OFFSET 5
"""


@crash_query
def casualty_makes_5_to_15(t: CrashTables) -> DataFrame:
    """Makes at positions 5 to 15 of the casualty ranking, as the question
    for this ranking is worded."""
    return rank_slice(reports.casualty_totals(t), 5, 15, "TOT_CASUALTIES_CNT_AGG", "VEH_MAKE_ID")


CASUALTY_MAKES_5_TO_15_SQL = f"""
SELECT * FROM ({reports.CASUALTY_TOTALS_SQL})
ORDER BY TOT_CASUALTIES_CNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 11 OFFSET 4
"""


@crash_query
def make_frequency(t: CrashTables) -> DataFrame:
    """Unit rows per make; NULL, ``NA`` and spelling variants are groups."""
    return frequency(t.units, "VEH_MAKE_ID")


MAKE_FREQUENCY_SQL = """
SELECT VEH_MAKE_ID, count(*)::BIGINT AS "count" FROM units GROUP BY 1
"""


@crash_query
def plate_state_frequency(t: CrashTables) -> DataFrame:
    """Unit rows per plate state, numeric state codes left out, NULL kept."""
    kept = t.units.where(~F.coalesce(is_numeric_code("VEH_LIC_STATE_ID"), F.lit(False)))
    return frequency(kept, "VEH_LIC_STATE_ID")


PLATE_STATE_FREQUENCY_SQL = """
SELECT VEH_LIC_STATE_ID, count(*)::BIGINT AS "count" FROM units
WHERE NOT coalesce(regexp_matches(VEH_LIC_STATE_ID, '^\\s*[+-]?[0-9]+\\s*$'), false)
GROUP BY 1
"""


@crash_query
def top_25_plate_states(t: CrashTables) -> DataFrame:
    """The 25 most frequent non-numeric plate states (report 10's state set)."""
    return reports.top_plate_states(t, 25).select("VEH_LIC_STATE_ID")


TOP_25_PLATE_STATES_SQL = f"""
SELECT VEH_LIC_STATE_ID FROM ({PLATE_STATE_FREQUENCY_SQL})
ORDER BY "count" DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
"""


@crash_query
def top_10_colors(t: CrashTables) -> DataFrame:
    """The ten most frequent colours but ``NA`` (report 10's colour set)."""
    return reports.top_colors(t, 10).select("VEH_COLOR_ID")


TOP_10_COLORS_SQL = """
SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
GROUP BY 1 ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10
"""


@crash_query
def speeding_breakdown(t: CrashTables) -> DataFrame:
    """Speeding-charge, licensed-person and unit triples of a crash per
    colour, plate state and make, with no colour or state filter."""
    charges = t.charges.where(speeding())
    persons = t.persons.where(licensed())
    keys = ["VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_MAKE_ID"]
    return pair_count([(charges, []), (persons, []), (t.units, keys)], "CRASH_ID", keys)


SPEEDING_BREAKDOWN_SQL = """
SELECT u.VEH_COLOR_ID, u.VEH_LIC_STATE_ID, u.VEH_MAKE_ID, count(*)::BIGINT AS "count"
FROM charges c JOIN primary_person p ON c.CRASH_ID = p.CRASH_ID
JOIN units u ON c.CRASH_ID = u.CRASH_ID
WHERE contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
GROUP BY 1, 2, 3
"""


@crash_query
def speeding_all_makes(t: CrashTables) -> DataFrame:
    """Report 10 without its top-five cut: every make with its triples."""
    return reports.speeding_make_counts(t)


SPEEDING_ALL_MAKES_SQL = reports.SPEEDING_TRIPLES_SQL


def offence_states(t: CrashTables, k: int = 25) -> DataFrame:
    """The ``k`` plate states with most charge-unit pairs of a crash (non-NULL,
    non-numeric states): states ranked by offences rather than by units."""
    units = t.units.where(F.col("VEH_LIC_STATE_ID").isNotNull()
                          & ~is_numeric_code("VEH_LIC_STATE_ID"))
    counts = pair_count([(t.charges, []), (units, ["VEH_LIC_STATE_ID"])], "CRASH_ID",
                        ["VEH_LIC_STATE_ID"])
    return top_k(counts, k, "count", "VEH_LIC_STATE_ID")


@crash_query
def speeding_top_makes_by_offence_states(t: CrashTables, k: int = 5) -> DataFrame:
    """Report 10 with its 25 states ranked by charges, as its question asks."""
    counts = reports.speeding_make_counts(t, states=offence_states(t))
    return top_k(counts, k, "count", "VEH_MAKE_ID")


SPEEDING_TOP_MAKES_BY_OFFENCE_STATES_SQL = """
WITH states25 AS (
  SELECT u.VEH_LIC_STATE_ID FROM charges c JOIN units u ON c.CRASH_ID = u.CRASH_ID
  WHERE u.VEH_LIC_STATE_ID IS NOT NULL
    AND NOT regexp_matches(u.VEH_LIC_STATE_ID, '^\\s*[+-]?[0-9]+\\s*$')
  GROUP BY 1 ORDER BY count(*) DESC, u.VEH_LIC_STATE_ID ASC LIMIT 25),
top10 AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
SELECT u.VEH_MAKE_ID, count(*)::BIGINT AS "count"
FROM charges c JOIN primary_person p ON c.CRASH_ID = p.CRASH_ID
JOIN units u ON c.CRASH_ID = u.CRASH_ID
WHERE contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM top10)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states25)
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""


@crash_query
def top_ethnicity_with_count(t: CrashTables) -> DataFrame:
    """Report 7 keeping the count, with only body styles ``NA`` and
    ``UNKNOWN`` left out."""
    counts = reports.ethnicity_by_body_style(t, excluded_styles=("NA", "UNKNOWN"))
    return top_per_group(counts, "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_WITH_COUNT_SQL = """
WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*)::BIGINT AS "count"
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, "count" FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID
                               ORDER BY "count" DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS r
  FROM c) WHERE r = 1
"""


@crash_query
def motorcycle_counts(t: CrashTables) -> DataFrame:
    """Unit rows whose body style contains ``MOTORCYCLE``, contains
    ``POLICE MOTORCYCLE``, or is exactly ``MOTORCYCLE``."""
    s = F.col("VEH_BODY_STYL_ID")
    return t.units.agg(
        F.count_if(s.contains("MOTORCYCLE")).alias("any_motorcycle"),
        F.count_if(s.contains("POLICE MOTORCYCLE")).alias("police_motorcycle"),
        F.count_if(s == "MOTORCYCLE").alias("plain_motorcycle"),
    )


MOTORCYCLE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE'))::BIGINT AS any_motorcycle,
       count(*) FILTER (WHERE contains(VEH_BODY_STYL_ID, 'POLICE MOTORCYCLE'))::BIGINT AS police_motorcycle,
       count(*) FILTER (WHERE VEH_BODY_STYL_ID = 'MOTORCYCLE')::BIGINT AS plain_motorcycle
FROM units
"""


@crash_query
def insured_severe_detail(t: CrashTables) -> DataFrame:
    """Report 9 with insurance matched by substring (so ``EXPIRED PROOF OF
    LIABILITY INSURANCE`` qualifies), showing scales, insurance and property.

    One row per damages-unit pair of a crash, repeats kept; built from counts
    per crash and shown columns, then expanded.
    """
    units = reports.insured_severe_units(t, exact_insurance=False)
    damages = reports.no_property_damages(t)
    shown = ["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID"]
    counted = join_counts([(units, shown), (damages, ["DAMAGED_PROPERTY"])], "CRASH_ID")
    return replicate_rows(counted, "_pairs").select("CRASH_ID", *shown, "DAMAGED_PROPERTY")


INSURED_SEVERE_DETAIL_SQL = """
SELECT u.CRASH_ID, u.VEH_DMAG_SCL_1_ID, u.VEH_DMAG_SCL_2_ID, u.FIN_RESP_TYPE_ID, d.DAMAGED_PROPERTY
FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE'
  AND contains(u.FIN_RESP_TYPE_ID, 'PROOF OF LIABILITY INSURANCE')
  AND ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4'
        AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4'
        AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
"""


@crash_query
def secondary_damage_count(t: CrashTables) -> DataFrame:
    """Unit-damages pairs of a crash where a damage scale is rated, scale 2
    compares above ``DAMAGED 4`` and the damages row records no property.

    By this definition a sentinel in scale 2 passes whenever scale 1 is
    rated, and insurance is not tested.
    """
    units = t.units.where((rated(1) | rated(2)) & (F.col("VEH_DMAG_SCL_2_ID") > "DAMAGED 4"))
    damages = reports.no_property_damages(t)
    return pair_count([(units, []), (damages, [])], "CRASH_ID")


SECONDARY_DAMAGE_COUNT_SQL = """
SELECT count(*)::BIGINT AS "count"
FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
WHERE ((u.VEH_DMAG_SCL_1_ID IS NOT NULL AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID IS NOT NULL AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
  AND u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4'
  AND d.DAMAGED_PROPERTY = 'NONE'
"""


@crash_query
def speeding_charge_texts(t: CrashTables) -> DataFrame:
    """Distinct charge texts that count as speeding."""
    return t.charges.where(speeding()).select("CHARGE").distinct()


SPEEDING_CHARGE_TEXTS_SQL = """
SELECT DISTINCT CHARGE FROM charges WHERE contains(CHARGE, 'SPEED')
"""


@crash_query
def valid_license_types(t: CrashTables) -> DataFrame:
    """Distinct licence types present in the data that count as licensed."""
    return t.persons.where(licensed()).select("DRVR_LIC_TYPE_ID").distinct()


VALID_LICENSE_TYPES_SQL = """
SELECT DISTINCT DRVR_LIC_TYPE_ID FROM primary_person
WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""


@crash_query
def alcohol_second_factor(t: CrashTables) -> DataFrame:
    """Second contributing factors mentioning alcohol, one per unit row."""
    return t.units.where(F.col("CONTRIB_FACTR_2_ID").contains(ALCOHOL)).select("CONTRIB_FACTR_2_ID")


ALCOHOL_SECOND_FACTOR_SQL = """
SELECT CONTRIB_FACTR_2_ID FROM units WHERE contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
"""


@crash_query
def crash_ethnicity_pairs(t: CrashTables) -> DataFrame:
    """Distinct crash and person-ethnicity pairs (NULL is a value)."""
    return t.persons.select("CRASH_ID", "PRSN_ETHNICITY_ID").distinct()


CRASH_ETHNICITY_PAIRS_SQL = """
SELECT DISTINCT CRASH_ID, PRSN_ETHNICITY_ID FROM primary_person
"""


@crash_query
def parked_flag_present(t: CrashTables) -> DataFrame:
    """Parked flags of unit rows where the flag is present, repeats kept."""
    return t.units.dropna(subset=["VEH_PARKED_FL"]).select("VEH_PARKED_FL")


PARKED_FLAG_PRESENT_SQL = """
SELECT VEH_PARKED_FL FROM units WHERE VEH_PARKED_FL IS NOT NULL
"""

# Columns whose value domains are profiled: the codes the reports match on.
PROFILED_UNIT_COLUMNS = ("VEH_COLOR_ID", "VEH_BODY_STYL_ID", "CONTRIB_FACTR_P1_ID", "VEH_DMAG_SCL_2_ID")
PROFILED_PERSON_COLUMNS = ("DRVR_ZIP",)


@crash_query
def column_domains(t: CrashTables) -> DataFrame:
    """Distinct values (NULL included) of the inspected unit and person columns."""
    return distinct_values(t.units, PROFILED_UNIT_COLUMNS).unionByName(
        distinct_values(t.persons, PROFILED_PERSON_COLUMNS))


COLUMN_DOMAINS_SQL = """
SELECT DISTINCT 'VEH_COLOR_ID' AS column_name, VEH_COLOR_ID AS value FROM units
UNION ALL SELECT DISTINCT 'VEH_BODY_STYL_ID', VEH_BODY_STYL_ID FROM units
UNION ALL SELECT DISTINCT 'CONTRIB_FACTR_P1_ID', CONTRIB_FACTR_P1_ID FROM units
UNION ALL SELECT DISTINCT 'VEH_DMAG_SCL_2_ID', VEH_DMAG_SCL_2_ID FROM units
UNION ALL SELECT DISTINCT 'DRVR_ZIP', DRVR_ZIP FROM primary_person
"""


@crash_query
def table_row_counts(t: CrashTables) -> DataFrame:
    """Row counts of the damages, endorsements and primary_person tables."""
    parts = [t.table(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("count"))
             for name in ("damages", "endorsements", "primary_person")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


TABLE_ROW_COUNTS_SQL = """
SELECT 'damages' AS table_name, count(*)::BIGINT AS "count" FROM damages
UNION ALL SELECT 'endorsements', count(*)::BIGINT FROM endorsements
UNION ALL SELECT 'primary_person', count(*)::BIGINT FROM primary_person
"""
