"""Analyses over the crash tables: the ten reports, exploratory and profiling
queries, data-quality checks and the batch job that stores the reports."""
