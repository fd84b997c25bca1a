"""Data sources and sinks: raw files, Parquet datasets, stored tables and databases."""
