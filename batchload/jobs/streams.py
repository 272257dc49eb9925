"""Streaming jobs that incrementally update tables from incoming files.

Each job loads the files added since its last run with the same output directory and returns its
table. The result is independent of file boundaries, arrival order, duplicate deliveries and
job restarts.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchload.functions.periods import floor_time
from batchload.jobs.output import LOAD_TIME, JobOutput
from batchload.jobs.reloads import READING_TO_WAREHOUSE
from batchload.jobs.series import WEATHER_POINT_SCHEMA
from batchload.jobs.tables import SOURCE_TABLE_SCHEMAS, stream_table, table_path
from batchload.jobs.warehouse import OBS_DAY_PARTITIONING, WAREHOUSE_SCHEMA
from batchload.operators.history import events_to_run_states
from batchload.operators.points import PointShape
from batchload.schema import INTEGER, TEXT, TIME, Schema, numeric
from batchload.sinks.base import Strategy
from batchload.sinks.parquet_table import Increment, Partitioning
from batchload.sinks.points import SeriesSink, open_series_table
from batchload.sinks.run_log import RUNS_SCHEMA
from batchload.sinks.table import TableSink
from batchload.storage import scratch_folder, write_and_reread
from batchload.streaming.increments import load_available_now, deduplicate_deliveries

CITY_HOURS_SCHEMA = Schema(
    {
        "hour_start": TIME,
        "city": TEXT,
        "readings": INTEGER,
        "total": numeric(20, 1),
        "highest": numeric(10, 1),
    },
    key=("hour_start", "city"),
)


def stream_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert incoming changes into the warehouse table.

    Each row stores its source ``change_id``. This prevents an older change from overwriting a
    newer one, and a redelivered change with a null key from being inserted twice.
    """
    output = JobOutput(spark, out_dir)
    table_schema = StructType.fromDDL(SOURCE_TABLE_SCHEMAS["dw_readings"]).add(
        "change_id", INTEGER
    )
    table = output.table(
        "current_readings",
        table_schema,
        OBS_DAY_PARTITIONING,
        table_path(data_dir, "dw_readings"),
    )
    sink = TableSink(
        table,
        strategy=Strategy.UPSERT,
        schema=WAREHOUSE_SCHEMA.with_columns(change_id=INTEGER),
        order_by="change_id",
        keep_newer=True,
    )

    def load_micro_batch(changes_df: DataFrame, increment: Increment) -> None:
        null_key_df = deduplicate_deliveries(
            changes_df.filter("reading_id IS NULL"), "change_id", table
        )
        upserts_df = changes_df.filter("reading_id IS NOT NULL").unionByName(
            null_key_df
        )
        sink.write(upserts_df, load_time=load_time, increment=increment)

    load_available_now(
        stream_table(spark, data_dir, "reading_changes"),
        output.progress_path(table.name),
        load_micro_batch,
    )
    return table.read().drop("change_id")


def stream_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Append each incoming reading exactly once to a day-partitioned table."""
    output = JobOutput(spark, out_dir)
    column_names = "reading_id station_id obs_day city_name weather observed_at value_num dw_created"
    table = output.table(
        "arrived_readings",
        WAREHOUSE_SCHEMA.select(*column_names.split()).struct,
        OBS_DAY_PARTITIONING,
    )
    sink = TableSink(table, strategy=Strategy.APPEND)

    def load_micro_batch(readings_df: DataFrame, increment: Increment) -> None:
        mapped_df = READING_TO_WAREHOUSE.apply(readings_df, sink.conform)
        new_readings_df = deduplicate_deliveries(mapped_df, "reading_id", table)
        sink.write(new_readings_df, load_time=load_time, increment=increment)

    source_columns = (
        "reading_id",
        "station_id",
        "city",
        "weather",
        "observed_at",
        "value_num",
    )
    stream_df = stream_table(spark, data_dir, "readings").select(*source_columns)
    load_available_now(stream_df, output.progress_path(table.name), load_micro_batch)
    return table.read()


def stream_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate readings by hour and city, with no cutoff for late data.

    A second table tracks the readings already processed, so redeliveries are not double-counted.
    """
    output = JobOutput(spark, out_dir)
    processed_schema = Schema({"reading_id": INTEGER, "hour_start": TIME}).struct
    processed_table = output.table(
        "counted_readings", processed_schema, Partitioning("hour_start", "day")
    )
    rollup_sink = TableSink(
        output.table(
            "city_hours", CITY_HOURS_SCHEMA.struct, Partitioning("hour_start", "month")
        ),
        strategy=Strategy.UPSERT,
        schema=CITY_HOURS_SCHEMA,
        null_keys_match=True,
        accumulate={"readings": "sum", "total": "sum", "highest": "max"},
    )

    def load_micro_batch(readings_df: DataFrame, increment: Increment) -> None:
        with scratch_folder(spark) as scratch_dir:
            new_readings_df, _ = write_and_reread(
                deduplicate_deliveries(readings_df, "reading_id", processed_table),
                scratch_dir,
            )
            aggregated_df = new_readings_df.groupBy("hour_start", "city").agg(
                F.count("*").alias("readings"),
                F.sum("value_num").alias("total"),
                F.max("value_num").alias("highest"),
            )
            # Write the rollup first, so a restart between the writes sees the same readings as new.
            rollup_sink.write(aggregated_df, increment=increment)
            TableSink(processed_table, strategy=Strategy.APPEND).write(
                new_readings_df, increment=increment
            )

    hour_start = floor_time("observed_at", "hour").alias("hour_start")
    stream_df = (
        stream_table(spark, data_dir, "readings")
        .filter("observed_at IS NOT NULL")
        .select("reading_id", hour_start, "city", "value_num")
    )
    load_available_now(
        stream_df, output.progress_path(rollup_sink.name), load_micro_batch
    )
    return rollup_sink.table.read()


def stream_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert changes into the ``corrections`` series, keeping the latest change for each point."""
    output = JobOutput(spark, out_dir)
    schema = WEATHER_POINT_SCHEMA.select("station", "city", "value_int", "value_num")
    table = open_series_table(spark, output.table_path("correction_points"))
    shape = PointShape("corrections", schema, time_column="observed_at")
    sink = SeriesSink(table, shape, sequence="change_id")

    def load_micro_batch(changes_df: DataFrame, increment: Increment) -> None:
        sink.write(changes_df, load_time=load_time, increment=increment)

    stream_df = (
        stream_table(spark, data_dir, "reading_changes")
        .withColumnsRenamed({"station_id": "station", "city_name": "city"})
        .select("change_id", "observed_at", *schema.columns)
    )
    load_available_now(stream_df, output.progress_path(table.name), load_micro_batch)
    value_columns = ("values.value_int", "values.value_num", "values.value")
    return sink.read().select("tags.station", "tags.city", "point_time", *value_columns)


def stream_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each run's status from its events, ignoring events older than the stored state."""
    output = JobOutput(spark, out_dir)
    column_names = (
        "run_id",
        "job_id",
        "batch",
        "status",
        "updated_at",
        "rows_processed",
        "message",
    )
    schema = replace(RUNS_SCHEMA.select(*column_names), key="run_id").with_columns(
        event_id=INTEGER
    )
    table = output.table(
        "run_states",
        schema.struct,
        Partitioning("updated_at", "day"),
        start_from=table_path(data_dir, "job_runs"),
    )
    sink = TableSink(
        table,
        strategy=Strategy.UPSERT,
        schema=schema,
        order_by=("updated_at", "event_id"),
        keep_newer=True,
    )

    def load_micro_batch(states_df: DataFrame, increment: Increment) -> None:
        sink.write(states_df, increment=increment)

    stream_df = events_to_run_states(stream_table(spark, data_dir, "run_events"))
    load_available_now(stream_df, output.progress_path(table.name), load_micro_batch)
    return table.read().drop("event_id")
