"""Sinks for Parquet tables, SQL databases, delimited feeds and time series."""
