"""Runnable jobs. Each function takes a session and the folder holding the tables
(one Parquet file per table) and returns the report as a DataFrame."""
