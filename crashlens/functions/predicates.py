"""Predicates the reports filter on, as Spark ``Column`` builders.

All tests are exact and case-sensitive, and follow SQL three-valued logic: a
NULL value passes no equality, inequality, list or substring test (the
``where`` that uses them drops the row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence types that count as a valid licence; note the final dot.
LICENSED_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Substring that marks a speeding-related charge.
SPEED = "SPEED"

# Substring that marks an alcohol-related contributing factor.
ALCOHOL = "ALCOHOL"

# Damage-scale labels that are not a rating.
UNRATED_SCALES = ("NA", "NO DAMAGE", "INVALID VALUE")

# Damage scales must compare above this label, as text, to count as severe.
SEVERE_ABOVE = "DAMAGED 4"

# A plate-state code that is a number: optional sign and digits, spaces around.
_NUMERIC_CODE = r"^\s*[+-]?[0-9]+\s*$"


def licensed(col: str = "DRVR_LIC_TYPE_ID", types=LICENSED_TYPES) -> Column:
    """The person holds a valid licence type (exact match)."""
    return F.col(col).isin(list(types))


def speeding(col: str = "CHARGE", keyword: str = SPEED) -> Column:
    """The charge text contains ``keyword`` (case-sensitive)."""
    return F.col(col).contains(keyword)


def alcohol_factor(cols=("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"),
                   keyword: str = ALCOHOL) -> Column:
    """Any of the factor columns contains ``keyword``; a NULL factor does not
    hide a match in another one."""
    cond = None
    for c in cols:
        term = F.coalesce(F.col(c).contains(keyword), F.lit(False))
        cond = term if cond is None else cond | term
    return cond


def rated(i: int) -> Column:
    """Damage scale ``i`` (1 or 2) holds a rating: not NULL and not a sentinel."""
    c = F.col(f"VEH_DMAG_SCL_{i}_ID")
    return c.isNotNull() & ~c.isin(list(UNRATED_SCALES))


def severe(i: int, above: str = SEVERE_ABOVE) -> Column:
    """Damage scale ``i`` is rated and compares above ``above`` as text.

    Text comparison is by code point, so ``'DAMAGED 10'`` is not severe while
    ``'UNKNOWN'`` and ``'damaged 5'`` are.
    """
    return (F.col(f"VEH_DMAG_SCL_{i}_ID") > F.lit(above)) & rated(i)


def is_numeric_code(col: str = "VEH_LIC_STATE_ID") -> Column:
    """The code is a whole number (``'98'``, ``' 06'``); NULL for NULL input."""
    return F.col(col).rlike(_NUMERIC_CODE)


def casualties(injuries: str = "TOT_INJRY_CNT", deaths: str = "DEATH_CNT") -> Column:
    """Injuries plus deaths of a unit; NULL when either count is NULL."""
    return F.col(injuries) + F.col(deaths)
