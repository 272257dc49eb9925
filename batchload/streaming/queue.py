"""A queue of load requests: a folder of text files with one JSON payload per line."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.batch import to_naive_utc
from batchload.functions.columns import to_json_value
from batchload.sinks.folders import Publisher, write_text
from batchload.sinks.run_log import RunLog
from batchload.storage import FileSystem, generate_unique_name
from batchload.streaming.increments import create_file_stream_reader


def payload() -> Column:
    """Build ``{"batch":...,"job_id":...}`` from columns ``batch`` (already JSON) and ``job_id``."""
    return F.format_string('{"batch":%s,"job_id":%s}', "batch", to_json_value("job_id"))


def enqueue(
    batches: DataFrame, queue_dir: str, run_log: RunLog, now: datetime
) -> DataFrame:
    """Record a queued run and publish a payload for each ``(job_id, batch)``; return those columns.

    The payloads are published atomically in a subfolder. The worker derives the queue time and
    request ids from the subfolder's name and uses them to look up the queued runs.
    """
    subfolder = generate_unique_name(f"queued-{to_naive_utc(now):%Y%m%dT%H%M%S.%f}")
    runs = run_log.queue(
        batches.withColumn("request_id", F.xxhash64(F.lit(subfolder), payload())), now
    )
    publisher = Publisher(batches.sparkSession, queue_dir)
    try:
        with publisher.staging() as staging_dir:
            write_text(runs.select(payload()), staging_dir)
            publisher.add(staging_dir, queue_dir, subfolder)
    except Exception as exc:
        run_log.fail(runs, exc, now)
        raise
    return runs.select("job_id", "batch")


def read_request_stream(spark: SparkSession, queue_dir: str) -> DataFrame:
    """Stream requests from a queue. Malformed lines have no job and are rejected as unknown."""
    FileSystem(spark, queue_dir).make_folder(queue_dir)
    lines = create_file_stream_reader(spark).text(
        queue_dir, lineSep="\n", recursiveFileLookup=True
    )
    subfolder = F.regexp_substr(
        "_metadata.file_path", F.lit(r"queued-[\dT.]+_\w+(?=/[^/]*\z)")
    )
    queued_at = F.to_timestamp_ntz(
        F.substring(subfolder, 8, 22), F.lit("yyyyMMdd'T'HHmmss.SSSSSS")
    )
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return lines.select(
        F.xxhash64(F.coalesce(subfolder, "_metadata.file_name"), "value").alias(
            "request_id"
        ),
        F.coalesce(queued_at, modified_at).alias("requested_at"),
        F.json_tuple("value", "job_id", "batch").alias("job_id", "batch_text"),
    )
