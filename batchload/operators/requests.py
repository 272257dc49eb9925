"""Operators over a manifest of load requests: ``(request_id, job_id, batch_text)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.batch import Batch, parse_batch_identity
from batchload.errors import BatchError
from batchload.functions.batches import (
    TIME_KEY,
    batch_validation_error,
    batch_json,
    batch_label,
    batch_start,
    parse_batch,
)
from batchload.functions.dates import parse_instant
from batchload.functions.periods import GRAINS
from batchload.operators.joins import lookup_table
from batchload.sources.rows import create_single_row_df
from batchload.storage import checkpoint


def parse_batch_text(spark: SparkSession, text: str) -> Batch:
    """Parse one batch string using the manifest rules, converting ``time`` to a UTC timestamp."""
    parsed_df = create_single_row_df(spark).select(
        parse_batch(F.lit(text)).alias("batch")
    )
    identity, start_time = parsed_df.select(
        batch_json("batch"), batch_start("batch")
    ).first()
    if identity is None:
        raise BatchError(f"not a batch: {text!r}")
    return parse_batch_identity(identity) | (
        {TIME_KEY: start_time} if start_time else {}
    )


def explode_batch_entries(requests: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return one row per request and batch key, or a single row for an ``empty`` or ``bad`` batch.

    With ``strict``, malformed batch text fails the job instead.
    """
    outcome = "IF(batch IS NULL, 'bad', IF(size(batch) = 0, 'empty', 'parsed'))"
    text = F.col("value.text")
    start_time = F.when(F.col("key") == TIME_KEY, parse_instant(text))
    return (
        requests.withColumn("batch", parse_batch("batch_text", strict=strict))
        .withColumn("outcome", F.expr(outcome))
        .select("request_id", "outcome", F.explode_outer("batch"))
        .select(
            "request_id",
            F.col("key").alias("batch_key"),
            "outcome",
            text.alias("batch_value"),
            start_time.alias("start_time"),
        )
    )


def label_requests(requests: DataFrame) -> DataFrame:
    """Return ``batch_json``, ``batch_id`` and a ``collides`` flag for each parseable request.

    A label collides if different batches share it, so their files would overwrite each other.
    """
    parsed_df = requests.withColumn("batch", parse_batch("batch_text"))
    labels = (
        batch_json("batch").alias("batch_json"),
        batch_label("batch").alias("batch_id"),
    )
    labelled_df = checkpoint(parsed_df.select("request_id", *labels)).filter(
        "batch_json IS NOT NULL"
    )
    collisions_df = (
        labelled_df.groupBy("batch_id")
        .agg(F.expr("min(batch_json) <> max(batch_json) AS collides"))
        .filter("collides")
    )
    return labelled_df.join(lookup_table(collisions_df), "batch_id", "left").selectExpr(
        "request_id", "batch_json", "batch_id", "collides IS TRUE AS collides"
    )


def validate_requests(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add each request's rejection ``reason`` (null if valid), ``grain`` and ``batch_time``.

    The reason is ``unknown_job`` or comes from ``batch_validation_error``. Grain and time are null
    for a job without batching. Spark broadcasts ``jobs`` if it is within the broadcast threshold,
    and otherwise splits the skewed shuffle partitions of frequently requested jobs.
    """
    grain = F.col("grain")
    job_grains_df = jobs.select(
        "job_id", F.when(grain.isin(*GRAINS), grain).alias("grain")
    )
    reason = F.when(F.isnull("_known"), "unknown_job").otherwise(
        batch_validation_error("_batch", "grain")
    )
    return (
        requests.join(job_grains_df.withColumn("_known", F.lit(True)), "job_id", "left")
        .withColumn("_batch", parse_batch("batch_text"))
        .select(
            *requests.columns,
            reason.alias("reason"),
            "grain",
            batch_start("_batch").alias("batch_time"),
        )
    )


def require_valid(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Run ``validate_requests`` and raise ``BatchError`` if any request is invalid."""
    validated_df = checkpoint(validate_requests(requests, jobs))
    if rejected := validated_df.filter("reason IS NOT NULL").first():
        raise BatchError(
            f"cannot run {rejected.job_id!r} for {rejected.batch_text!r}: {rejected.reason}"
        )
    return validated_df
