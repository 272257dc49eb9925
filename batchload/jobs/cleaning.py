"""Table-level cleaning jobs for manually entered and machine-generated values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from batchload.functions import casts, text
from batchload.functions.columns import bind
from batchload.functions.dates import parse_form_timestamp, format_period_start
from batchload.functions.free_dates import parse_freeform_timestamp
from batchload.functions.json_documents import extract_json_strings, mask_json
from batchload.functions.periods import GRAINS, RESOLUTIONS, floor_time
from batchload.jobs.output import LOAD_TIME, JobOutput
from batchload.jobs.tables import read_table
from batchload.operators import cleaning
from batchload.operators.conform import conform
from batchload.plans.load import Load, Transforms
from batchload.schema import INTEGER, TEXT, TIME, Schema, numeric
from batchload.sinks.base import Strategy
from batchload.sinks.table import TableSink
from batchload.sources.rows import pivot_cells

CLEAN_REPORTS_SCHEMA = Schema(
    {
        "report_id": INTEGER,
        "day": TIME,
        "zip_code": TEXT,
        "caption": TEXT,
        "dw_created": TIME,
        "dw_updated": TIME,
    }
)
CONVERTED_READINGS_SCHEMA = Schema(
    {
        "reading_id": INTEGER,
        "city": TEXT,
        "value_int": INTEGER,
        "value_num": numeric(10, 1),
        "unmeasured": BooleanType(),
        "pressure": TEXT,
        "fahrenheit": numeric(13, 2),
        "complete": BooleanType(),
    }
)
READING_HOOKS = Transforms(
    row_hook=lambda df: {"unmeasured": df["value_int"].eqNullSafe(-1)},
    column_hooks={
        "value_int": lambda counter: F.nullif(counter, F.lit(-1)),
        "city": lambda city: F.when(city != "", city).otherwise("unknown"),
        "pressure": lambda pressure: F.lit("0"),
    },
    output_hook=lambda df: {
        "fahrenheit": F.expr("CAST(value_num * 1.8 + 32 AS decimal(13, 2))"),
        "complete": df["value_int"].isNotNull() & df["value_num"].isNotNull(),
    },
)


def rows_to_table_cleaned(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Overwrite ``clean_reports`` with the field reports, normalizing their day and ZIP code."""
    transforms = Transforms(
        renames={"day_text": "day"},
        row_hook=partial(cleaning.sentinels_to_null, sentinels=[""]),
        column_hooks={
            "day": lambda day: bind(
                parse_form_timestamp(day), lambda time: floor_time(time, "day")
            ),
            "zip_code": text.zip5,
        },
    )
    table = JobOutput(spark, out_dir).table(
        "clean_reports", CLEAN_REPORTS_SCHEMA.struct
    )
    sink = TableSink(
        table, strategy=Strategy.REPLACE_TABLE, schema=CLEAN_REPORTS_SCHEMA
    )
    Load(sink, transforms).run(
        read_table(spark, data_dir, "field_reports"), load_time=load_time
    )
    return table.read()


def rows_scan_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the field reports' cells, which vary by row, into a fixed set of columns."""
    reports = read_table(spark, data_dir, "field_reports").select("report_id", "cells")
    return pivot_cells(reports, "cells", ["city", "weather", "depth", "pressure"])


def date_trunc_text(
    spark: SparkSession, data_dir: str, resolutions: Sequence[str] = RESOLUTIONS
) -> DataFrame:
    """Parse each report's date and truncate it to each resolution (minute to year by default)."""
    reports = read_table(spark, data_dir, "field_reports")
    parsed = reports.select("report_id", parse_form_timestamp("day_text").alias("time"))
    return parsed.select("report_id", *_truncated_time_columns("time", resolutions))


def date_parse_free_form(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Parse each report's signing time from free-form text and truncate it to every resolution.

    A date without a year defaults to the year of ``load_time``.
    """
    signed_at = parse_freeform_timestamp("signed_text", load_time.year).alias(
        "signed_at"
    )
    reports = read_table(spark, data_dir, "field_reports")
    parsed = reports.select("report_id", "signed_text", signed_at)
    return parsed.select("*", *_truncated_time_columns("signed_at"))


def period_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each reading's timestamp to the start of its hour, day, month, quarter and year."""
    period_starts = [
        floor_time("observed_at", grain).alias(f"{grain}_start") for grain in GRAINS
    ]
    return read_table(spark, data_dir, "readings").select("reading_id", *period_starts)


def map_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the source system's missing-value sentinels with null."""
    columns = ["city", "weather", "note", "value_int", "value_num"]
    readings = read_table(spark, data_dir, "readings").select("reading_id", *columns)
    return cleaning.replace_sentinels_with_null(readings, ["", "[NULL]", -1], columns)


def zip5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw ZIP code alongside its normalized five-digit form."""
    reports = read_table(spark, data_dir, "field_reports")
    return reports.select("report_id", "zip_code", text.zip5("zip_code").alias("zip5"))


def tag_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each report's caption into a time-series tag key and tag value."""
    return read_table(spark, data_dir, "field_reports").select(
        "report_id",
        text.tag_key("caption").alias("tag_key"),
        text.tag_value("caption").alias("tag_value"),
    )


def is_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the manually entered amounts that are numeric and cast them to numbers."""
    return read_table(spark, data_dir, "field_reports").select(
        "report_id",
        casts.is_numeric("amount_text").alias("is_numeric"),
        casts.to_number("amount_text").alias("number"),
    )


def snake_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive job, table and feed names from each station's namespaced class name."""
    base_name = text.base_name("driver_class")
    return read_table(spark, data_dir, "stations").select(
        "station_id",
        base_name.alias("base_name"),
        text.snake_case(base_name).alias("snake_name"),
        text.feed_name("driver_class").alias("feed_name"),
    )


def redact_secrets(
    spark: SparkSession, data_dir: str, replacement: str = "X"
) -> DataFrame:
    """Mask passwords in each station's nested uplink settings and return the flattened result."""
    stations = read_table(spark, data_dir, "stations")
    return cleaning.redact_secrets(stations, replacement).selectExpr(
        "station_id",
        "uplink.host",
        "uplink.password",
        "uplink.proxy.host AS proxy_host",
        "uplink.proxy.passwd AS proxy_passwd",
        "array_join(uplink.spares.password, ',') AS spare_passwords",
    )


def redact_secrets_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replacement: str = "X",
) -> DataFrame:
    """Write each job's config with passwords masked and return all stored string values."""
    jobs = read_table(spark, data_dir, "job_defs")
    masked = jobs.select(
        "job_id", mask_json("config_json", replacement).alias("config_json")
    )
    stored = JobOutput(spark, out_dir).replace("masked_configs", masked)
    return stored.select("job_id", F.inline(extract_json_strings("config_json")))


def user_hooks(
    spark: SparkSession, data_dir: str, transforms: Transforms = READING_HOOKS
) -> DataFrame:
    """Apply custom row, column and output hooks. The defaults flag, clean and convert readings."""
    readings = read_table(spark, data_dir, "readings")
    return transforms.apply(
        readings, partial(conform, schema=CONVERTED_READINGS_SCHEMA)
    )


def _truncated_time_columns(
    time_column: str, resolutions: Sequence[str] = RESOLUTIONS
) -> list[Column]:
    return [
        format_period_start(time_column, unit).alias(f"to_{unit}")
        for unit in resolutions
    ]
