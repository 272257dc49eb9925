"""Run batch loads on streaming micro-batches with exactly-once semantics.

Spark can replay a micro-batch after a restart. Each table therefore commits the stream's last
applied increment atomically with the data and skips replays. The tables are the only state, so no
watermark is needed and late data is never dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from batchload.sinks.parquet_table import Increment, Table
from batchload.storage import FileSystem

IncrementLoad = Callable[[DataFrame, Increment], object]


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age, overriding Spark's one-week default."""
    return spark.readStream.option("maxFileAge", "36500d")


def start_incremental_load(
    stream_df: DataFrame,
    checkpoint_dir: str,
    load_fn: IncrementLoad,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``load_fn`` on each micro-batch, resuming from ``checkpoint_dir``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``1 minute``.
    """
    fs = FileSystem(stream_df.sparkSession, checkpoint_dir)

    @cache
    def get_query_id() -> str:
        # A new checkpoint directory resets the batch ids and also gets a new query id.
        return json.loads(fs.read_text(f"{checkpoint_dir}/metadata"))["id"]

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_fn(batch_df, Increment(get_query_id(), batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_micro_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint_dir)


def load_available_now(
    stream_df: DataFrame, checkpoint_dir: str, load_fn: IncrementLoad
) -> None:
    """Load all data that has arrived since the last call, blocking until done."""
    start_incremental_load(stream_df, checkpoint_dir, load_fn).awaitTermination()


def deduplicate_deliveries(df: DataFrame, key: str, target: Table) -> DataFrame:
    """Deduplicate ``df`` on ``key`` and drop rows whose key already exists in ``target``.

    A redelivered row is identical to the original, so it falls in the same partition. Only keys in
    the partitions that ``df`` touches are read, however long the stream has been running.
    """
    # Semi-join first to avoid shuffling the stored keys when the increment is small.
    existing_keys = (
        target.read_near(df)
        .select(key)
        .join(df.select(key).distinct(), key, "left_semi")
    )
    return df.dropDuplicates([key]).join(existing_keys, key, "left_anti")
