"""Road-crash analytics on Spark.

Reports, data-quality checks, profiling and streaming jobs over six flat crash
tables (units, primary persons, charges, damages, licence endorsements and
restrictions) that are related only through ``CRASH_ID``.

Every analysis is a lazy function from DataFrames to a DataFrame; nothing is
collected to the driver.  Writing results is a separate step
(:mod:`crashlens.sources.sink`), and the batch job that loads the tables, runs
the ten standard reports and stores each of them lives in
:mod:`crashlens.plans.batch`.
"""

__version__ = "0.1.0"
