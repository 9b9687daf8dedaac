"""Column expressions shared by the analyses (all built-in, JVM-side)."""

from crashlens.functions.predicates import (
    ALCOHOL,
    LICENSED_TYPES,
    SPEED,
    alcohol_factor,
    casualties,
    is_numeric_code,
    licensed,
    rated,
    severe,
    speeding,
)

__all__ = [
    "ALCOHOL", "LICENSED_TYPES", "SPEED", "alcohol_factor", "casualties",
    "is_numeric_code", "licensed", "rated", "severe", "speeding",
]
