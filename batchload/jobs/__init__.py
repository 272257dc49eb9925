"""Data warehouse jobs for a weather station network.

Each module has a companion ``<module>_sql`` that defines the expected output of its jobs in
DuckDB SQL. The tests compare job results against these reference queries.
"""
