"""Table layouts, sentinel labels and column checks for the crash tables.

Column order and types follow the published data dictionary of the crash
extract.  Code columns (``*_ID``, ``*_FL``) hold case-sensitive text labels, so
every one of them is a string; only keys and counts are numeric.  ZIP codes are
text so that leading zeros survive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Logical table names used throughout the library.
UNITS = "units"
PERSONS = "primary_person"
CHARGES = "charges"
DAMAGES = "damages"
ENDORSEMENTS = "endorsements"
RESTRICTIONS = "restrictions"

TABLES = (UNITS, PERSONS, CHARGES, DAMAGES, ENDORSEMENTS, RESTRICTIONS)

# Names the crash extract ships its CSV files under, mapped to our table names.
EXTRACT_NAMES = {
    "Charges": CHARGES,
    "Damages": DAMAGES,
    "Endorse": ENDORSEMENTS,
    "Primary_Person": PERSONS,
    "Units": UNITS,
    "Restrict": RESTRICTIONS,
}

# Sentinel labels that stand for "no value" in code columns (NULL is separate).
SENTINELS = ("NA", "UNKNOWN", "NOT REPORTED")

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampType()

# Column layout of each table, in stored order.
COLUMN_TYPES: dict[str, list[tuple[str, T.DataType]]] = {
    UNITS: [
        ("CRASH_ID", _L), ("UNIT_NBR", _I), ("UNIT_DESC_ID", _S), ("VEH_PARKED_FL", _S),
        ("VEH_HNR_FL", _S), ("VEH_LIC_STATE_ID", _S), ("VIN", _S), ("VEH_MOD_YEAR", _S),
        ("VEH_COLOR_ID", _S), ("VEH_MAKE_ID", _S), ("VEH_MOD_ID", _S), ("VEH_BODY_STYL_ID", _S),
        ("EMER_RESPNDR_FL", _S), ("OWNR_ZIP", _S), ("FIN_RESP_PROOF_ID", _S),
        ("FIN_RESP_TYPE_ID", _S), ("VEH_DMAG_AREA_1_ID", _S), ("VEH_DMAG_SCL_1_ID", _S),
        ("FORCE_DIR_1_ID", _S), ("VEH_DMAG_AREA_2_ID", _S), ("VEH_DMAG_SCL_2_ID", _S),
        ("FORCE_DIR_2_ID", _S), ("VEH_INVENTORIED_FL", _S), ("VEH_TRANSP_NAME", _S),
        ("VEH_TRANSP_DEST", _S), ("CONTRIB_FACTR_1_ID", _S), ("CONTRIB_FACTR_2_ID", _S),
        ("CONTRIB_FACTR_P1_ID", _S), ("VEH_TRVL_DIR_ID", _S), ("FIRST_HARM_EVT_INV_ID", _S),
        ("INCAP_INJRY_CNT", _I), ("NONINCAP_INJRY_CNT", _I), ("POSS_INJRY_CNT", _I),
        ("NON_INJRY_CNT", _I), ("UNKN_INJRY_CNT", _I), ("TOT_INJRY_CNT", _I), ("DEATH_CNT", _I),
    ],
    PERSONS: [
        ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("PRSN_TYPE_ID", _S),
        ("PRSN_OCCPNT_POS_ID", _S), ("PRSN_INJRY_SEV_ID", _S), ("PRSN_AGE", _I),
        ("PRSN_ETHNICITY_ID", _S), ("PRSN_GNDR_ID", _S), ("PRSN_EJCT_ID", _S),
        ("PRSN_REST_ID", _S), ("PRSN_AIRBAG_ID", _S), ("PRSN_HELMET_ID", _S),
        ("PRSN_SOL_FL", _S), ("PRSN_ALC_SPEC_TYPE_ID", _S), ("PRSN_ALC_RSLT_ID", _S),
        ("PRSN_BAC_TEST_RSLT", _S), ("PRSN_DRG_SPEC_TYPE_ID", _S), ("PRSN_DRG_RSLT_ID", _S),
        ("DRVR_DRG_CAT_1_ID", _S), ("PRSN_DEATH_TIME", _TS), ("INCAP_INJRY_CNT", _I),
        ("NONINCAP_INJRY_CNT", _I), ("POSS_INJRY_CNT", _I), ("NON_INJRY_CNT", _I),
        ("UNKN_INJRY_CNT", _I), ("TOT_INJRY_CNT", _I), ("DEATH_CNT", _I),
        ("DRVR_LIC_TYPE_ID", _S), ("DRVR_LIC_STATE_ID", _S), ("DRVR_LIC_CLS_ID", _S),
        ("DRVR_ZIP", _S),
    ],
    CHARGES: [
        ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("CHARGE", _S),
        ("CITATION_NBR", _S),
    ],
    DAMAGES: [("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S)],
    ENDORSEMENTS: [("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_ENDORS_ID", _S)],
    RESTRICTIONS: [("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_RESTRIC_ID", _S)],
}

# Columns that must stay text even where their values look numeric.
TEXT_PINNED = ("DRVR_ZIP", "OWNR_ZIP")

# Columns each report reads; the batch job checks them before running anything.
REPORT_COLUMNS: dict[str, list[str]] = {
    UNITS: [
        "CRASH_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID",
        "VEH_HNR_FL", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID",
        "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "TOT_INJRY_CNT", "DEATH_CNT",
    ],
    PERSONS: [
        "CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID",
        "PRSN_ETHNICITY_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP",
    ],
    CHARGES: ["CRASH_ID", "CHARGE"],
    DAMAGES: ["CRASH_ID", "DAMAGED_PROPERTY"],
    ENDORSEMENTS: [],
    RESTRICTIONS: [],
}


class MissingColumnError(ValueError):
    """A table lacks a column an analysis needs."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table {table!r} has no column {column!r}")
        self.table = table
        self.column = column


def struct_type(table: str) -> T.StructType:
    """The full declared schema of ``table``."""
    return T.StructType([T.StructField(n, t, True) for n, t in COLUMN_TYPES[table]])


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the first missing column.

    Only the schema is inspected, so no Spark job runs.
    """
    present = {c.lower() for c in df.columns}
    for c in columns:
        if c.lower() not in present:
            raise MissingColumnError(table, c)
    return df
