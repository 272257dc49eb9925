"""Read-only audit reports for planning loads and validating their results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from batchload.functions.periods import floor_time
from batchload.jobs.tables import read_table
from batchload.operators.audits import (
    find_ambiguous_keys,
    estimate_delay_percentiles,
    count_late_arrivals,
    reconcile,
    compute_upsert_impact,
)


def merge_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate and null keys that would make an upsert ambiguous or non-idempotent."""
    target_df = read_table(spark, data_dir, "dw_readings")
    changes_df = read_table(spark, data_dir, "reading_changes")
    return find_ambiguous_keys(target_df, changes_df, "reading_id", "change_id")


def load_partition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert and report how each affected daily partition would change."""
    target_df = read_table(spark, data_dir, "dw_readings")
    changes_df = read_table(spark, data_dir, "reading_changes")
    impact_df = compute_upsert_impact(
        target_df, changes_df, "reading_id", "change_id", floor_time("obs_day", "day")
    )
    return impact_df.withColumnRenamed("partition", "partition_day")


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse against its source by day to find the days that need reloading."""
    source_df = read_table(spark, data_dir, "readings")
    target_df = read_table(spark, data_dir, "dw_readings")
    day = floor_time("observed_at", "day")
    report_df = reconcile(
        source_df, target_df, "reading_id", day, ["weather", "value_int", "value_num"]
    )
    return report_df.withColumnRenamed("partition", "observed_day")


def batch_lag_misses(
    spark: SparkSession,
    data_dir: str,
    lags_secs: Sequence[int] = (0, 60, 900, 3600, 86400),
) -> DataFrame:
    """Count the late-arriving readings that each daily load would miss at each candidate lag."""
    readings_df = read_table(spark, data_dir, "readings")
    deduplicated_df = readings_df.select(
        "reading_id", "observed_at", "received_at"
    ).distinct()
    late_counts_df = count_late_arrivals(
        deduplicated_df, "observed_at", "received_at", lags_secs
    )
    return late_counts_df.selectExpr(
        "batch_day", "lag_secs", "rows AS readings", "missed"
    )


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per city, for tuning the lag of its jobs."""
    readings_df = read_table(spark, data_dir, "readings")
    delays_df = estimate_delay_percentiles(
        readings_df, "observed_at", "received_at", ["city"], [50, 95, 99]
    )
    return delays_df.withColumnRenamed("rows", "readings")
