"""Build and refresh rollup tables from the readings."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.batch import Batches
from batchload.functions.dates import parse_form_timestamp
from batchload.functions.periods import floor_time, moment
from batchload.functions.text import zip5
from batchload.jobs.output import LOAD_TIME, JobOutput
from batchload.jobs.tables import read_table
from batchload.jobs.warehouse import OBS_DAY_PARTITIONING, DAY_BATCH
from batchload.operators import rollups
from batchload.operators.batching import filter_to_batches
from batchload.operators.joins import lookup_table
from batchload.operators.rollups import TimeRange
from batchload.schema import INTEGER, TEXT, TIME, Schema, numeric
from batchload.sinks.base import Strategy
from batchload.sinks.parquet_table import Partitioning
from batchload.sinks.table import TableSink

MONTH_START = datetime(2024, 3, 1)

_PARTITION_COLUMNS = {"day": "observed_at"}
_ROLLUP_COLUMNS = {
    "readings": INTEGER,
    "total": numeric(20, 1),
    "dw_created": TIME,
    "dw_updated": TIME,
}
WEATHER_DAYS_SCHEMA = Schema(
    {"obs_day": TIME, "weather": TEXT, **_ROLLUP_COLUMNS},
    partition_columns={"day": "obs_day"},
)
STATION_DAYS_SCHEMA = Schema(
    {"station_id": INTEGER, "obs_day": TIME, **_ROLLUP_COLUMNS},
    key=("station_id", "obs_day"),
)


def rollup_refresh_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    batch: Batches = DAY_BATCH,
    first_load: datetime = datetime(2024, 3, 10, 12),
) -> DataFrame:
    """Recompute one day of the daily weather rollup, leaving the other days unchanged.

    A missing rollup is first initialized from the readings received before ``first_load``.
    """
    readings = read_table(spark, data_dir, "readings").filter("observed_at IS NOT NULL")
    table = JobOutput(spark, out_dir).table(
        "weather_days", WEATHER_DAYS_SCHEMA.struct, OBS_DAY_PARTITIONING
    )
    sink = TableSink(
        table, strategy=Strategy.REPLACE_PARTITION, schema=WEATHER_DAYS_SCHEMA
    )
    _initialize_rollup_if_missing(sink, readings, "weather", first_load)
    batch_readings = filter_to_batches(readings, batch, _PARTITION_COLUMNS)
    sink.write(_aggregate_daily_totals(batch_readings, "weather"), batch, load_time)
    return table.read()


def rollup_late_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    since: datetime = datetime(2024, 3, 11),
) -> DataFrame:
    """Recompute only the (station, day) groups with a reading received at or after ``since``.

    A missing rollup is first initialized from the readings received before ``since``.
    """
    readings = read_table(spark, data_dir, "readings").filter(
        "station_id IS NOT NULL AND observed_at IS NOT NULL"
    )
    table = JobOutput(spark, out_dir).table(
        "station_days", STATION_DAYS_SCHEMA.struct, OBS_DAY_PARTITIONING
    )
    sink = TableSink(table, strategy=Strategy.UPSERT, schema=STATION_DAYS_SCHEMA)
    _initialize_rollup_if_missing(sink, readings, "station_id", since)

    # The affected groups grow with the data, and joining to them would shuffle raw readings. There
    # are few affected days, so filter by day first and select the groups after aggregating.
    is_new = F.col("received_at") >= moment(since)
    affected_days = (
        readings.filter(is_new).selectExpr("date(observed_at) AS day").distinct()
    )
    affected_day_readings = filter_to_batches(
        readings, lookup_table(affected_days), _PARTITION_COLUMNS
    )
    totals = _aggregate_daily_totals(
        affected_day_readings, "station_id", F.bool_or(is_new).alias("touched")
    )
    sink.write(totals.filter("touched"), load_time=load_time)
    return table.read()


def rollup_time_buckets(
    spark: SparkSession,
    data_dir: str,
    start: datetime = MONTH_START,
    end: datetime = LOAD_TIME,
    width: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Count and sum the readings per bucket of a time range, including empty buckets."""
    readings = read_table(spark, data_dir, "readings")
    time_range = TimeRange("observed_at", start, end)
    return rollups.aggregate_by_time_bucket(
        readings, time_range, width, n=F.count("value_int"), total=F.sum("value_num")
    )


def rollup_by_tag(
    spark: SparkSession,
    data_dir: str,
    start: datetime = MONTH_START,
    end: datetime = LOAD_TIME,
) -> DataFrame:
    """Sum each city's temperatures and counters over a time range."""
    return rollups.aggregate_by_tags(
        read_table(spark, data_dir, "readings"),
        TimeRange("observed_at", start, end),
        ["city"],
        total=F.sum("value_num"),
        counter_total=F.sum(F.col("value_int").cast(numeric(38))),
    )


def rollup_buckets_by_tag(
    spark: SparkSession,
    data_dir: str,
    start: datetime = MONTH_START,
    end: datetime = LOAD_TIME,
    width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Build a gap-filled temperature time series for each city with readings in a time range."""
    return rollups.aggregate_by_time_bucket(
        read_table(spark, data_dir, "readings"),
        TimeRange("observed_at", start, end),
        width,
        ["city"],
        n=F.count("value_num"),
        total=F.sum("value_num"),
        highest=F.max("value_num"),
    )


def rollup_calendar_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the per-city rollups at all five grains, in a single write for consistency."""
    readings = read_table(spark, data_dir, "readings")
    aggregates = rollups.aggregate_by_calendar_grain(
        readings, "observed_at", ["city"], "value_num", "station_id"
    )
    renamed = aggregates.withColumnsRenamed({"rows": "readings", "members": "stations"})
    return JobOutput(spark, out_dir).replace(
        "city_periods", renamed, Partitioning("grain", None)
    )


def rollup_weekly_by_zip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild field report and distinct station counts per week (starting Sunday) and ZIP code."""
    reports = read_table(spark, data_dir, "field_reports").select(
        "report_id", "station_id", "day_text", "zip_code"
    )
    cleaned = reports.distinct().select(
        "station_id",
        parse_form_timestamp("day_text").alias("time"),
        zip5("zip_code").alias("zip5"),
    )
    weekly_counts = cleaned.groupBy(
        floor_time("time", "week").alias("week_start"), "zip5"
    ).agg(
        F.count("*").alias("reports"), F.count_distinct("station_id").alias("stations")
    )
    return JobOutput(spark, out_dir).replace("zip_weeks", weekly_counts)


def rollup_local_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily rollup per station, using each station's local time zone."""
    readings = read_table(spark, data_dir, "readings").filter("observed_at IS NOT NULL")
    stations = read_table(spark, data_dir, "stations")
    daily_stats = (
        rollups.with_local_day(readings, "observed_at", stations, "station_id")
        .groupBy("station_id", "local_day")
        .agg(
            F.count("*").alias("readings"),
            F.sum("value_num").alias("total"),
            F.min("value_num").alias("lowest"),
            F.max("value_num").alias("highest"),
        )
    )
    return JobOutput(spark, out_dir).replace("station_local_days", daily_stats)


def rollup_distinct_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch: Batches | None = None,
) -> DataFrame:
    """Estimate distinct station counts per day, month and quarter from stored daily sketches.

    Only the days in ``batch`` are read and their sketches rebuilt; the default is all days.
    """
    readings = read_table(spark, data_dir, "readings")
    strategy = Strategy.REPLACE_TABLE
    if batch is not None:
        readings = filter_to_batches(readings, batch, _PARTITION_COLUMNS)
        strategy = Strategy.REPLACE_PARTITION
    daily_sketches = rollups.build_daily_sketches(
        readings, "observed_at", ["weather"], "station_id"
    )
    partitioning = Partitioning("day", "month")
    table = JobOutput(spark, out_dir).table(
        "station_sketches", daily_sketches.schema, partitioning
    )
    TableSink(table, strategy=strategy).write(daily_sketches, batch)
    estimates = rollups.combine_sketches(
        table.read(), ["day", "month", "quarter"], ["weather"]
    )
    return estimates.withColumnsRenamed({"rows": "readings", "members": "stations"})


def _aggregate_daily_totals(
    readings: DataFrame, group_column: str, *extra_aggs: Column
) -> DataFrame:
    return readings.groupBy(
        floor_time("observed_at", "day").alias("obs_day"), group_column
    ).agg(
        F.count("*").alias("readings"), F.sum("value_num").alias("total"), *extra_aggs
    )


def _initialize_rollup_if_missing(
    sink: TableSink, readings: DataFrame, group_column: str, cutoff: datetime
) -> None:
    if sink.table.version.number == 0:
        totals = _aggregate_daily_totals(
            readings.filter(F.col("received_at") < moment(cutoff)), group_column
        )
        replace(sink, strategy=Strategy.REPLACE_TABLE).write(totals, load_time=cutoff)
