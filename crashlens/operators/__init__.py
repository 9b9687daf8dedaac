"""Reusable DataFrame operators: ranking, join fan-out counting, bag expansion
and column profiling."""
