"""Reading the crash tables (Parquet or CSV extracts) and storing results."""
