"""Profiles of the coded columns the reports filter on.

The reports match labels exactly, so a lower-case or padded copy of a label
silently falls out of a result.  These profiles show every value as stored,
with its frequency, and estimate column cardinalities and dominant values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.operators.profile import approx_distinct_counts, heavy_hitters, value_counts
from crashlens.sources.tables import CrashTables, crash_query

# Coded unit and person columns the reports filter on.
FILTERED_UNIT_COLUMNS = (
    "VEH_MAKE_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID", "VEH_BODY_STYL_ID", "VEH_HNR_FL",
    "FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID",
    "CONTRIB_FACTR_2_ID",
)
FILTERED_PERSON_COLUMNS = (
    "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID",
    "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID",
)


@crash_query
def column_value_counts(t: CrashTables) -> DataFrame:
    """Every value (NULL included) of the filtered columns, with its rows."""
    return value_counts(t.units, FILTERED_UNIT_COLUMNS).unionByName(
        value_counts(t.persons, FILTERED_PERSON_COLUMNS))


COLUMN_VALUE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS \"count\" FROM units GROUP BY {c}"
     for c in FILTERED_UNIT_COLUMNS]
    + [f"SELECT '{c}', {c}, count(*)::BIGINT FROM primary_person GROUP BY {c}"
       for c in FILTERED_PERSON_COLUMNS])


@crash_query
def approx_column_cardinality(t: CrashTables) -> DataFrame:
    """Estimated distinct non-NULL values of every units column."""
    return approx_distinct_counts(t.units)


@crash_query
def approx_plate_state_heavy_hitters(t: CrashTables, share: float = 0.01) -> DataFrame:
    """Plate states (NULL included) holding at least 1% of unit rows."""
    return heavy_hitters(t.units, "VEH_LIC_STATE_ID", share)


APPROX_PLATE_STATE_HEAVY_HITTERS_SQL = """
SELECT VEH_LIC_STATE_ID, count(*)::DOUBLE AS approx_count FROM units
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM units)
"""
