"""Jobs that propagate one set of changes to multiple sinks."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.functions.periods import floor_time
from batchload.jobs.output import LOAD_TIME, JobOutput, control_total_columns
from batchload.jobs.tables import read_table
from batchload.jobs.warehouse import WAREHOUSE_SCHEMA, warehouse_table
from batchload.operators.batching import filter_to_batches
from batchload.operators.joins import lookup_table
from batchload.operators.merge import find_matched_rows, deduplicate_for_merge
from batchload.operators.points import PointShape
from batchload.plans.cadence import Cadence
from batchload.plans.job import Job
from batchload.plans.load import Load
from batchload.schema import INTEGER, TEXT, TIME, Schema, numeric
from batchload.sinks.base import Sink, Strategy
from batchload.sinks.feed import FeedSink
from batchload.sinks.parquet_table import Partitioning
from batchload.sinks.points import SeriesSink, open_series_table
from batchload.sinks.table import TableSink
from batchload.sources.rows import create_empty_df

_PARTITION_COLUMNS = {"time": "observed_at"}
_TEMPERATURE_COLUMNS = {"value_num": numeric(10, 1)}
DAILY_READINGS_SCHEMA = Schema(
    {
        "reading_id": INTEGER,
        "station_id": INTEGER,
        "observed_at": TIME,
        **_TEMPERATURE_COLUMNS,
    },
    partition_columns=_PARTITION_COLUMNS,
)
STATION_POINTS_SCHEMA = Schema(
    {"station": TEXT, **_TEMPERATURE_COLUMNS}, partition_columns=_PARTITION_COLUMNS
)
CITY_DAYS_SCHEMA = Schema(
    {
        "day": TIME,
        "city_name": TEXT,
        "readings": INTEGER,
        "total": numeric(20, 1),
        "refreshed_at": TIME,
    },
    updated_column="refreshed_at",
)


def catch_up_feed_and_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = LOAD_TIME,
    first_day: date = date(2023, 10, 1),
    job_id: str = "daily_rollup",
) -> DataFrame:
    """Backfill a job's pending full days before ``now`` into a CSV feed and a time series.

    Each sink has its own run history. Returns, per sink and day, the recorded input row count
    along with the row count and total read back after the load.
    """
    root = JobOutput(spark, out_dir).root
    readings = read_table(spark, data_dir, "readings").select(
        *DAILY_READINGS_SCHEMA.columns
    )
    cadence = Cadence("once", "day", lag_secs=86400, active_from=first_day)

    def backfill(df: DataFrame, sink: Sink, output: JobOutput) -> DataFrame:
        def extract(days: DataFrame) -> DataFrame:
            return filter_to_batches(df, days, _PARTITION_COLUMNS)

        runs = Job(job_id, extract, Load(sink), output.history(data_dir)).run_due(
            cadence, now
        )
        return runs.select(F.col("keys.time").alias("batch_time"), "rows_processed")

    def summarize_runs(
        destination: str,
        runs: DataFrame,
        stored: DataFrame,
        time_column: str,
        value: Column,
    ) -> DataFrame:
        by_day = stored.groupBy(floor_time(time_column, "day").alias("batch_time"))
        summary = runs.join(
            by_day.agg(*control_total_columns(value)), "batch_time", "left"
        )
        return summary.fillna(0, ["stored_rows"]).select(
            F.lit(destination).alias("destination"), "*"
        )

    output = JobOutput(spark, f"{root}/feed")
    feed = FeedSink(output.feeds, "daily_readings", DAILY_READINGS_SCHEMA)
    runs = backfill(readings, feed, output)
    feed_summary = summarize_runs(
        "feed", runs, feed.read_batches(spark), "observed_at", F.col("value_num")
    )

    output = JobOutput(spark, f"{root}/series")
    shape = PointShape("weather", STATION_POINTS_SCHEMA, time_column="observed_at")
    series = SeriesSink(
        open_series_table(spark, output.table_path("points")), shape, "reading_id"
    )
    runs = backfill(readings.withColumnRenamed("station_id", "station"), series, output)
    temperature = F.try_element_at("values", F.lit("value_num"))
    return feed_summary.union(
        summarize_runs("series", runs, series.read(), "point_time", temperature)
    )


def warehouse_rollup_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    first_load: datetime = datetime(2024, 3, 15),
) -> DataFrame:
    """Upsert the changes, then refresh ``city_days`` for the old and new days of changed rows.

    If the rollup does not exist, it is built first with ``first_load`` as its refresh time. The
    affected days are persisted before the upsert, which overwrites the old day of moved rows.
    """
    output = JobOutput(spark, out_dir)
    warehouse = warehouse_table(output, data_dir)
    rollup = output.table(
        "city_days", CITY_DAYS_SCHEMA.struct, Partitioning("day", "month")
    )
    if rollup.version.number == 0:
        initial_sink = TableSink(
            rollup, strategy=Strategy.REPLACE_TABLE, schema=CITY_DAYS_SCHEMA
        )
        initial_sink.write(
            _aggregate_by_city_day(warehouse.read()), load_time=first_load
        )

    changes = read_table(spark, data_dir, "reading_changes")
    upsert_sink = TableSink(
        warehouse,
        strategy=Strategy.UPSERT,
        schema=WAREHOUSE_SCHEMA,
        order_by="change_id",
    )
    latest_changes = deduplicate_for_merge(
        changes.select("reading_id", "change_id", "obs_day"), upsert_sink.merge_rule
    )
    matched_rows = find_matched_rows(
        warehouse.read(),
        changes.select("reading_id").distinct(),
        upsert_sink.merge_rule,
    )
    affected_days = (
        latest_changes.select(_day_column())
        .union(matched_rows.select(_day_column()))
        .dropna()
        .distinct()
    )
    stale_days_table = output.table("stale_days", affected_days.schema)
    TableSink(stale_days_table, strategy=Strategy.APPEND).write(affected_days)
    upsert_sink.write(changes, load_time=load_time)

    stale_days = lookup_table(stale_days_table.read().distinct())
    aggregates = filter_to_batches(
        _aggregate_by_city_day(warehouse.read_near(stale_days.toDF("obs_day"))),
        stale_days,
    )
    refresh_sink = TableSink(
        rollup, strategy=Strategy.REPLACE_PARTITION, schema=CITY_DAYS_SCHEMA
    )
    refresh_sink.write(aggregates, stale_days, load_time)
    TableSink(stale_days_table, strategy=Strategy.REPLACE_TABLE).write(
        create_empty_df(spark)
    )
    return rollup.read()


def _day_column() -> Column:
    return floor_time("obs_day", "day").alias("day")


def _aggregate_by_city_day(readings: DataFrame) -> DataFrame:
    grouped = readings.filter("obs_day IS NOT NULL").groupBy(_day_column(), "city_name")
    return grouped.agg(
        F.count("*").alias("readings"), F.sum("value_num").alias("total")
    )
