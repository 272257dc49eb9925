"""Read-only reports on the run history and the registered jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.functions.periods import moment
from batchload.jobs.output import LOAD_TIME
from batchload.jobs.tables import read_table
from batchload.operators import history
from batchload.operators.lineage import compute_reload_order
from batchload.operators.readiness import batches_so_far, ready
from batchload.operators.run_times import fit_run_times, get_run_durations

# The default time, in UTC, at which schedules are evaluated.
SCHEDULE_TIME = datetime(2024, 3, 15, 23, 30)


def history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the status events into one history row per run."""
    return history.build_run_history(read_table(spark, data_dir, "run_events"))


def history_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts per job and batch, and whether any run is pending or has succeeded."""
    return history.summarise_batch_status(read_table(spark, data_dir, "job_runs")).drop(
        "failed_runs"
    )


def history_pending_runs(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """List the pending runs, which block their batches, and flag those that appear stale."""
    return history.pending_runs(read_table(spark, data_dir, "job_runs"), now)


def history_last_ended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ended run for each job and batch."""
    runs = read_table(spark, data_dir, "job_runs").select(
        "job_id", "batch", "run_id", "status", "ended_at", "rows_processed", "message"
    )
    return history.get_last_ended_runs(runs)


def history_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's daily outcomes, rows loaded, queue wait times and run durations."""
    return history.compute_daily_metrics(read_table(spark, data_dir, "job_runs"))


def history_due_batches(
    spark: SparkSession, data_dir: str, now: datetime = SCHEDULE_TIME
) -> DataFrame:
    """List the batches still due for each time-based job under its schedule."""
    batches = batches_so_far(read_table(spark, data_dir, "job_defs"), now)
    due_batches = ready(batches, read_table(spark, data_dir, "job_runs"))
    return due_batches.select("job_id", "batch_time", "schedule", "failed_runs")


def job_reload_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's root upstream job and dependency depth; reload in ascending depth order."""
    return compute_reload_order(read_table(spark, data_dir, "job_defs"))


def run_time_model(
    spark: SparkSession, data_dir: str, train_until: datetime = datetime(2024, 3, 14)
) -> DataFrame:
    """Train a duration model on runs started before ``train_until``, and predict the later runs."""
    runs = get_run_durations(read_table(spark, data_dir, "job_runs"))
    is_training_run = F.col("started_at") < moment(train_until)
    model = fit_run_times(runs.filter(is_training_run))
    if model is None:
        predictions = runs.filter(F.lit(False)).withColumn("predicted_secs", F.lit(0.0))
    else:
        predictions = model.predict(runs.filter(~is_training_run))
    return predictions.select("run_id", "job_id", "actual_secs", "predicted_secs")
