"""Dispatch registered jobs on demand, from a queue, or on a schedule."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.errors import BatchError
from batchload.functions.batches import time_batch_json
from batchload.jobs.batches import read_distinct_requests
from batchload.jobs.history import SCHEDULE_TIME
from batchload.jobs.output import LOAD_TIME, JobOutput
from batchload.jobs.period_runs import PeriodRunner
from batchload.jobs.tables import SOURCE_TABLE_SCHEMAS, read_table, stream_table
from batchload.operators.history import TERMINAL_STATUSES, has_status
from batchload.operators.readiness import (
    batches_so_far,
    current_batches,
    faulty_jobs,
    ready,
)
from batchload.operators.requests import require_valid, validate_requests
from batchload.sinks.parquet_table import Increment
from batchload.storage import checkpoint
from batchload.streaming.increments import load_available_now
from batchload.streaming.queue import enqueue, payload, read_request_stream


def run_job(
    spark: SparkSession,
    data_dir: str,
    job_id: str,
    batch_text: str | None = None,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    queue: bool = False,
) -> DataFrame:
    """Run a registered job for one batch, or enqueue it for a worker if ``queue`` is set.

    Defaults to the job's current batch. An unknown job or an invalid batch raises ``BatchError``
    before anything is written.
    """
    jobs = read_table(spark, data_dir, "job_defs").filter(F.col("job_id") == job_id)
    if batch_text is None:
        current = current_batches(jobs, load_time).first()
        if current is None:
            raise BatchError(f"{job_id!r} is no job, or its time zone is unknown")
        batch_text = current.batch
    request = {"job_id": job_id, "batch_text": batch_text}
    validated = require_valid(
        spark.createDataFrame([request], SOURCE_TABLE_SCHEMAS["load_requests"]), jobs
    )
    if queue:
        batch = validated.select("job_id", time_batch_json("batch_time").alias("batch"))
        output = JobOutput(spark, out_dir)
        return enqueue(batch, output.queue, output.history(data_dir), load_time)
    return _run_requests(
        validated, _create_period_runner(spark, data_dir, out_dir, load_time)
    )


def job_run_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Run all load requests and return their results. Invalid requests do not block the others."""
    jobs = read_table(spark, data_dir, "job_defs")
    validated = checkpoint(
        validate_requests(read_distinct_requests(spark, data_dir), jobs)
    )
    return _run_requests(
        validated, _create_period_runner(spark, data_dir, out_dir, load_time)
    )


def schedule_enqueue_ready(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = SCHEDULE_TIME,
) -> DataFrame:
    """Run one scheduling pass, enqueuing the current batch of every job that is ready.

    The runs are recorded as queued, so a repeat pass enqueues only jobs scheduled as ``always``.
    """
    output = JobOutput(spark, out_dir)
    jobs = read_table(spark, data_dir, "job_defs")
    history = output.history(data_dir)
    output.report("faulty_jobs", faulty_jobs(jobs))
    due_batches = ready(current_batches(jobs, now), history.read())
    batches = enqueue(due_batches.select("job_id", "batch"), output.queue, history, now)
    return batches.withColumn("payload", payload())


def scheduled_catch_up(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = SCHEDULE_TIME,
) -> DataFrame:
    """Backfill the due batches of run-once jobs after downtime, and return the loaded rows.

    A killed process leaves its runs pending. After ``RunLog.abandon`` the same upsert is retried.
    """
    runner = _create_period_runner(spark, data_dir, out_dir, now)
    jobs = read_table(spark, data_dir, "job_defs").filter("schedule = 'once'")
    due_batches = ready(batches_so_far(jobs, now), runner.history.read())
    return runner.summarise(due_batches.select("job_id", "grain", "batch_time"))


def worker_queue_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Process each load request received since the worker last started, exactly once."""
    runner = _create_period_runner(spark, data_dir, out_dir, load_time)
    requests = stream_table(spark, data_dir, "load_requests")
    return _process_request_stream(
        requests, "load_requests", read_table(spark, data_dir, "job_defs"), runner
    )


def work_off_queue(
    spark: SparkSession, data_dir: str, out_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Process the requests queued in ``out_dir`` by ``run_job`` and ``schedule_enqueue_ready``."""
    runner = _create_period_runner(spark, data_dir, out_dir, load_time)
    requests = read_request_stream(spark, runner.output.queue)
    return _process_request_stream(
        requests, "queue", read_table(spark, data_dir, "job_defs"), runner
    )


def schedule_and_work(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = SCHEDULE_TIME,
) -> DataFrame:
    """Enqueue the jobs that are ready, then process the queue."""
    out_dir = JobOutput(spark, out_dir).root
    schedule_enqueue_ready(spark, data_dir, out_dir, now)
    return work_off_queue(spark, data_dir, out_dir, now)


def _create_period_runner(
    spark: SparkSession, data_dir: str, out_dir: str | None, load_time: datetime
) -> PeriodRunner:
    output = JobOutput(spark, out_dir)
    history = output.history(data_dir)
    return PeriodRunner(
        read_table(spark, data_dir, "readings"), output, history, load_time
    )


def _run_requests(validated: DataFrame, runner: PeriodRunner) -> DataFrame:
    results = runner.roll_up_by_weather(validated.filter("reason IS NULL")).select(
        "request_id", "job_id", "status", "batch_time", "rows_processed", "readings"
    )
    rejected = validated.filter("reason IS NOT NULL").selectExpr(
        "request_id",
        "job_id",
        "IF(reason = 'unknown_job', reason, 'invalid_batch') AS status",
    )
    return results.unionByName(rejected, allowMissingColumns=True)


def _process_request_stream(
    requests: DataFrame, stream_name: str, jobs: DataFrame, runner: PeriodRunner
) -> DataFrame:
    """Process a stream of requests, using the run history to skip those that already ended."""

    def process_micro_batch(micro_batch: DataFrame, increment: Increment) -> None:
        existing_runs = runner.history.of_requests(
            micro_batch.withColumnRenamed("requested_at", "queued_at")
        )
        existing_runs = existing_runs.select(
            "request_id",
            "run_id",
            "batch",
            has_status(*TERMINAL_STATUSES).alias("has_ended"),
        )
        unique_requests = micro_batch.dropDuplicates(["request_id"]).join(
            existing_runs, "request_id", "left"
        )
        validated = checkpoint(
            validate_requests(unique_requests.filter("has_ended IS NOT TRUE"), jobs)
        )
        # A job can be changed or removed while its run waits in the queue.
        invalid_runs = validated.filter("reason IS NOT NULL AND run_id IS NOT NULL")
        if not invalid_runs.isEmpty():
            timestamps = dict.fromkeys(
                ("created_at", "queued_at"), F.col("requested_at")
            )
            runner.history.fail(
                invalid_runs.withColumns(timestamps),
                "no longer valid",
                runner.load_time,
            )
        validation_results = validated.select(
            "request_id", "job_id", "batch_text", "reason"
        )
        runner.output.report(
            "skipped_requests",
            validation_results.filter("reason IS NOT NULL"),
            increment,
        )
        runner.summarise_and_count(validated.filter("reason IS NULL"), increment)

    load_available_now(
        requests, runner.output.progress_path(stream_name), process_micro_batch
    )
    summaries = runner.worker_summaries().read()
    return summaries.select("job_id", "batch_time", "runs", "readings", "total")
