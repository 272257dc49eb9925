"""Jobs that read query results from a time-series database or write points for one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.functions.casts import try_cast_text
from batchload.functions.dates import parse_series_timestamp
from batchload.functions.periods import floor_time
from batchload.jobs.output import LOAD_TIME, JobOutput
from batchload.jobs.tables import read_table
from batchload.operators.points import (
    PointShape,
    cells_to_points,
    in_nanosecond_range,
    to_epoch_nanoseconds,
    explode_point_entries,
)
from batchload.schema import FLOAT, INTEGER, TEXT, TIME, Schema, numeric
from batchload.sinks.base import Strategy
from batchload.sinks.feed import FeedSink
from batchload.sinks.parquet_table import Partitioning
from batchload.sinks.points import LineProtocolSink, SeriesSink, open_series_table
from batchload.sinks.table import TableSink
from batchload.sources.series import flatten, flatten_entries, refused_results

SERIES_READINGS_SCHEMA = Schema(
    {
        "series_name": TEXT,
        "station": TEXT,
        "point_time": TIME,
        "city": TEXT,
        "n": INTEGER,
        "value": numeric(18, 2),
        "dw_updated": TIME,
    },
    key=("point_time", "station", "series_name"),
)
WEATHER_POINT_SCHEMA = Schema(
    {
        "station": TEXT,
        "city": TEXT,
        "weather": TEXT,
        "received": TIME,
        "value_int": INTEGER,
        "value_num": numeric(10, 1),
        "value_float": FLOAT,
    }
)
WEATHER_SERIES = PointShape("weather", WEATHER_POINT_SCHEMA, time_column="observed_at")


def series_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten results whose tags and columns are not known in advance into one row per entry."""
    results_df = read_table(spark, data_dir, "series_results")
    JobOutput(spark, out_dir).report("refused_results", refused_results(results_df))
    return flatten_entries(results_df)


def series_to_csv(results_df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Flatten result documents, e.g. from ``read_results``, and export them as ``series_feed``."""
    output = JobOutput(results_df.sparkSession, out_dir)
    column_names = ("time", "station", "city", "mast", "n", "value")
    sink = FeedSink(
        output.feeds, "series_feed", Schema.of_text("series_name", *column_names)
    )
    output.report("refused_results", refused_results(results_df))
    sink.write(flatten(results_df, column_names))
    return sink.read(output.spark)


def series_to_table_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert fetched points into a typed table, keeping the latest version of each point."""
    output = JobOutput(spark, out_dir)
    results_df = read_table(spark, data_dir, "series_results")
    points_df = flatten(
        results_df, ["time", "station", "city", "n", "value"]
    ).withColumns(
        {
            "point_time": parse_series_timestamp("time"),
            "n": try_cast_text("n", INTEGER),
            "value": try_cast_text("value", SERIES_READINGS_SCHEMA.columns["value"]),
        }
    )
    sink = TableSink(
        output.table(
            "series_readings",
            SERIES_READINGS_SCHEMA.struct,
            Partitioning("point_time", "day"),
        ),
        strategy=Strategy.UPSERT,
        schema=SERIES_READINGS_SCHEMA,
        order_by=("result_id", "tuple_no"),
        # Null keys are filtered out below, so the sink need not recompute the input to find them.
        null_keys_match=True,
    )
    has_key = F.expr(
        "series_name IS NOT NULL AND station IS NOT NULL AND point_time IS NOT NULL"
    )
    output.report("refused_results", refused_results(results_df))
    dropped_df = points_df.filter(~has_key).select(
        "result_id", "tuple_no", "series_name", "station", "time"
    )
    output.report("dropped_points", dropped_df)
    sink.write(points_df.filter(has_key), load_time=load_time)
    return sink.table.read()


def series_to_points_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downsample each fetched series to one point per city and hour, stored as ``<series>_1h``."""
    output = JobOutput(spark, out_dir)
    results_df = read_table(spark, data_dir, "series_results")
    output.report("refused_results", refused_results(results_df))

    schema = Schema(
        {"city": TEXT, "samples": INTEGER, "lowest": FLOAT, "highest": FLOAT}
    )
    shape = PointShape(schema=schema, series_column="series")
    samples_df = flatten(results_df, ["time", "city", "value"]).select(
        F.concat("series_name", F.lit("_1h")).alias("series"),
        "city",
        parse_series_timestamp("time").alias("time"),
        try_cast_text("value", FLOAT).alias("value"),
    )
    hour_start = floor_time("time", "hour").alias("time")
    hourly_df = samples_df.groupBy(
        "series", shape.tag(F.col("city")).alias("tag"), hour_start
    ).agg(
        # any_value is safe: the sink normalizes every city spelling in the group to the same tag.
        F.any_value("city").alias("city"),
        F.count("value").alias("samples"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    sink = SeriesSink(
        open_series_table(spark, output.table_path("hourly_points"), "month"), shape
    )
    sink.write(hourly_df.drop("tag").dropna(subset=["series", "time", "lowest"]))
    return sink.read().select(
        "series",
        "tags.city",
        "point_time",
        "values.samples",
        "values.lowest",
        "values.highest",
    )


def table_to_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    shape: PointShape = WEATHER_SERIES,
) -> DataFrame:
    """Upsert readings into the ``weather`` series, keeping the latest reading for each point."""
    observed_at = F.col("observed_at")
    readings_df = (
        read_table(spark, data_dir, "readings")
        .filter(observed_at.isNull() | in_nanosecond_range(observed_at))
        .withColumnsRenamed({"station_id": "station", "received_at": "received"})
        .select("reading_id", "observed_at", *WEATHER_POINT_SCHEMA.columns)
    )
    table = open_series_table(
        spark, JobOutput(spark, out_dir).table_path("weather_points")
    )
    sink = SeriesSink(table, shape, sequence="reading_id")
    sink.write(readings_df, load_time=load_time)
    return sink.read().select(
        "series",
        to_epoch_nanoseconds(F.col("point_time")).alias("time_ns"),
        *(f"tags.{name}" for name in ("station", "city", "weather", "received")),
        *(
            f"values.{name}"
            for name in ("value_int", "value_num", "value_float", "value")
        ),
    )


def points_line_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the readings as line-protocol files for bulk import into a time-series database."""
    schema = WEATHER_POINT_SCHEMA.select("city", "weather", "value_int", "value_num")
    shape = PointShape("weather", schema, time_column="observed_at")
    sink = LineProtocolSink(f"{JobOutput(spark, out_dir).feeds}/weather_lines", shape)
    sink.write(
        read_table(spark, data_dir, "readings").select("observed_at", *schema.columns)
    )
    return sink.read(spark)


def points_inferred(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Convert each field report's free-form cells to a point and explode its tags and values."""
    reports_df = (
        read_table(spark, data_dir, "field_reports")
        .select("report_id", "cells")
        .distinct()
    )
    points_df = cells_to_points(
        reports_df, "cells", PointShape("field_reports"), load_time
    )
    return explode_point_entries(
        points_df.select("report_id", "point_time", "tags", "values")
    )
