"""Extracts from the source system."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from batchload.jobs.tables import read_table
from batchload.sources.query import Parameters, run_query

WARM_READINGS_SQL = """
    SELECT reading_id, station_id, time_zone, observed_at, value_num
    FROM readings JOIN stations USING (station_id)
    WHERE stations.city = :city AND observed_at >= :start AND value_num > :floor
"""
WARM_READINGS_PARAMS = MappingProxyType(
    {"city": "Tarnip's Reach", "start": datetime(2024, 3, 1), "floor": Decimal("0.0")}
)


def sql_scan_params(
    spark: SparkSession,
    data_dir: str,
    sql: str = WARM_READINGS_SQL,
    parameters: Parameters = WARM_READINGS_PARAMS,
) -> DataFrame:
    """Run a SQL query with named or positional parameters against readings and stations.

    By default it extracts one city's readings above freezing since the start of the month.
    """
    tables = {
        name: read_table(spark, data_dir, name) for name in ("readings", "stations")
    }
    return run_query(spark, sql, parameters, tables)
