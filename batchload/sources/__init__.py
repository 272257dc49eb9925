"""Data sources: delimited files, SQL queries, time-series results and in-memory rows."""
