"""Jobs that assign rows to batches and validate requested batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchload.functions.periods import GRAINS, lagged_local_time, floor_time
from batchload.jobs.tables import read_table
from batchload.operators.requests import (
    explode_batch_entries,
    label_requests,
    require_valid,
    validate_requests,
)


def read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load requests, dropping duplicates caused by redelivery."""
    return read_table(spark, data_dir, "load_requests").distinct()


def batch_assign_time(
    spark: SparkSession,
    data_dir: str,
    zone: str = "America/Los_Angeles",
    lag_secs: int = 60,
) -> DataFrame:
    """Assign each reading to a batch at every grain, using local time in ``zone`` minus the lag."""
    local_time = lagged_local_time("observed_at", zone, lag_secs)
    readings = read_table(spark, data_dir, "readings").withColumn("clock", local_time)
    batch_columns = [
        floor_time("clock", grain).alias(f"{grain}_batch") for grain in GRAINS
    ]
    return readings.select("reading_id", *batch_columns)


def batch_parse(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse each request's batch text into keys and values. If ``strict``, fail on invalid text."""
    return explode_batch_entries(read_distinct_requests(spark, data_dir), strict=strict)


def batch_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each requested batch's canonical JSON and label, and flag label collisions."""
    return label_requests(read_distinct_requests(spark, data_dir))


def batch_validate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each requested batch against its job. If ``strict``, fail on an invalid batch."""
    validate = require_valid if strict else validate_requests
    validated = validate(
        read_distinct_requests(spark, data_dir), read_table(spark, data_dir, "job_defs")
    )
    return validated.selectExpr(
        "request_id", "job_id", "reason IS NULL AS valid", "reason"
    )
