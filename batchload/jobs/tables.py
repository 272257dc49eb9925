"""Source tables of the weather-station network, stored as Parquet under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchload.session import configure
from batchload.sources.series import RESULT_COLUMNS
from batchload.streaming.increments import create_file_stream_reader

SOURCE_TABLE_SCHEMAS = {
    "readings": """
        reading_id bigint, station_id bigint, city string, weather string,
        observed_at timestamp_ntz, received_at timestamp_ntz,
        value_int bigint, value_num decimal(10, 1), value_float double, note string
    """,
    "dw_readings": """
        reading_id bigint, station_id bigint, obs_day timestamp_ntz, city_name string,
        weather string, observed_at timestamp_ntz, value_int bigint, value_num decimal(10, 1),
        review_note string, dw_created timestamp_ntz, dw_updated timestamp_ntz
    """,
    "reading_changes": """
        change_id bigint, reading_id bigint, station_id bigint, obs_day timestamp_ntz,
        city_name string, weather string, observed_at timestamp_ntz,
        value_int bigint, value_num decimal(10, 1), dw_created timestamp_ntz
    """,
    "csv_lines": "line_id bigint, file_id bigint, raw_line string",
    "psv_lines": "line_id bigint, file_id bigint, raw_line string",
    "field_reports": """
        report_id bigint, station_id bigint, day_text string, signed_text string, zip_code string,
        amount_text string, num_days int, caption string,
        cells array<struct<cell_name: string, cell_text: string>>
    """,
    "series_results": RESULT_COLUMNS,
    "stations": """
        station_id bigint, city string, time_zone string, driver_class string,
        uplink struct<
            host: string, password: string, proxy: struct<host: string, passwd: string>,
            spares: array<struct<host: string, password: string>>
        >
    """,
    "job_defs": """
        job_id string, grain string, time_zone string, lag_secs int, schedule string,
        active_from timestamp_ntz, upstream_job_id string, config_json string
    """,
    "job_runs": """
        run_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz,
        job_id string, batch string, status string,
        queued_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz,
        rows_processed bigint, message string
    """,
    "run_events": """
        event_id bigint, run_id bigint, job_id string, batch string, status string,
        event_at timestamp_ntz, rows_processed bigint, message string
    """,
    "load_requests": """
        request_id bigint, requested_at timestamp_ntz, job_id string, batch_text string
    """,
}

# Approximate input size per core for each micro-batch when processing a backlog.
_INCREMENT_BYTES_PER_CORE = 512 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a source table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return (
        configure(spark)
        .read.schema(SOURCE_TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a file stream."""
    max_bytes_per_trigger = (
        _INCREMENT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = create_file_stream_reader(configure(spark)).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # A literal path must be a directory; a glob pattern can also match a single file.
    return reader.schema(SOURCE_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, f"{{{name}}}")
    )
