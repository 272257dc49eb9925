"""Run history queries across all jobs and batches.

A run is ``new``, ``queued``, ``running``, ``success`` or ``error``. Its ``batch`` is key-sorted
JSON. Runs are partially aggregated before the shuffle, so a job with many runs does not cause skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchload.functions.periods import floor_time, moment, seconds_between
from batchload.operators.joins import lookup_table
from batchload.operators.merge import get_latest_per_key

QUEUED = "queued"
RUNNING = "running"
SUCCESS = "success"
ERROR = "error"
PENDING_STATUSES = (QUEUED, RUNNING)
TERMINAL_STATUSES = (SUCCESS, ERROR)


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def build_run_history(events: DataFrame) -> DataFrame:
    """Aggregate status events, ordered by ``event_at`` and ``event_id``, into one row per run.

    The outcome comes from the run's last terminal event, even if the run was restarted later.
    """
    sort_key = F.struct("event_at", "event_id")
    outcome = F.struct(
        F.col("event_at").alias("ended_at"), _rows_if_successful(), "message"
    )
    return (
        events.groupBy("run_id")
        .agg(
            F.max_by(F.struct("job_id", "batch", "status"), sort_key).alias("latest"),
            F.min("event_at").alias("created_at"),
            F.max("event_at").alias("updated_at"),
            F.max(F.when(has_status(QUEUED), F.col("event_at"))).alias("queued_at"),
            F.max(F.when(has_status(RUNNING), F.col("event_at"))).alias("started_at"),
            F.max_by(outcome, F.when(has_status(*TERMINAL_STATUSES), sort_key)).alias(
                "outcome"
            ),
        )
        .select(
            "run_id",
            "latest.*",
            "created_at",
            "updated_at",
            "queued_at",
            "started_at",
            "outcome.*",
        )
    )


def events_to_run_states(events: DataFrame) -> DataFrame:
    """Convert each status event to the resulting run state."""
    updated_at = F.col("event_at").alias("updated_at")
    return events.select(
        "run_id",
        "job_id",
        "batch",
        "status",
        updated_at,
        _rows_if_successful(),
        "message",
        "event_id",
    )


def summarise_batch_status(runs: DataFrame) -> DataFrame:
    """Count total, pending and failed runs per job and batch, and flag whether any succeeded."""
    pending_count = F.count_if(has_status(*PENDING_STATUSES))
    return runs.groupBy("job_id", "batch").agg(
        F.count("*").alias("runs"),
        pending_count.alias("pending_runs"),
        (pending_count > 0).alias("has_pending"),
        F.bool_or(has_status(SUCCESS)).alias("was_successful"),
        F.count_if(has_status(ERROR)).alias("failed_runs"),
    )


def pending_runs(runs: DataFrame, now: datetime) -> DataFrame:
    """Return queued and running runs with the seconds spent in their current status.

    A run is ``superseded`` if a later run of the same job and batch has already ended. Such a run
    is most likely stale and only blocks the batch from being scheduled.
    """
    last_ended_df = (
        runs.filter(has_status(*TERMINAL_STATUSES))
        .groupBy("job_id", "batch")
        .agg(F.max("created_at").alias("last_ended_run"))
    )
    pending_since = F.expr(
        f"coalesce(IF(status = '{RUNNING}', started_at, queued_at), updated_at)"
    )
    return (
        runs.filter(has_status(*PENDING_STATUSES))
        .join(lookup_table(last_ended_df), ["job_id", "batch"], "left")
        .select(
            "run_id",
            "job_id",
            "batch",
            "status",
            pending_since.alias("pending_since"),
            seconds_between(pending_since, moment(now))
            .cast("double")
            .alias("pending_secs"),
            F.expr("(last_ended_run > created_at) IS TRUE AS superseded"),
        )
    )


def get_last_ended_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently ended run per job and batch. A null end time sorts earliest."""
    return get_latest_per_key(
        runs.filter(has_status(*TERMINAL_STATUSES)),
        ["job_id", "batch"],
        ["ended_at", "run_id"],
    )


def compute_daily_metrics(runs: DataFrame) -> DataFrame:
    """Aggregate run counts, rows loaded, and wait and run times in seconds per job and day."""

    def mean(column_name: str) -> Column:
        return F.try_divide(F.sum(column_name).cast("double"), F.count(column_name))

    durations = {
        "wait": elapsed_secs("queued_at", "started_at"),
        "run": elapsed_secs("started_at", "ended_at"),
    }
    return (
        runs.withColumns(durations)
        .groupBy("job_id", floor_time("created_at", "day").alias("run_day"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(has_status(SUCCESS)).alias("successes"),
            F.count_if(has_status(ERROR)).alias("errors"),
            F.coalesce(F.sum(_rows_if_successful()), F.lit(0)).alias("rows_loaded"),
            mean("wait").alias("mean_wait_secs"),
            mean("run").alias("mean_run_secs"),
            F.max("run").cast("double").alias("max_run_secs"),
        )
    )


def elapsed_secs(start: str, end: str) -> Column:
    """Return the seconds between two timestamps, or null if either is null or ``end < start``."""
    return F.when(F.col(end) >= F.col(start), seconds_between(start, end))


def _rows_if_successful() -> Column:
    return F.when(has_status(SUCCESS), F.col("rows_processed")).alias("rows_processed")
