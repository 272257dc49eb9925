"""Jobs that ingest comma- and pipe-separated file deliveries.

The loads take ``records`` from ``read_inbox`` or from the landing tables ``csv_lines`` and
``psv_lines``. Rejected input is recorded, with the reason, in a table in the job's output folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.batch import EMPTY_BATCH, Batch
from batchload.functions.periods import floor_time
from batchload.jobs.output import LOAD_TIME, JobOutput, control_total_columns
from batchload.jobs.tables import read_table
from batchload.jobs.warehouse import DAY_BATCH, WAREHOUSE_SCHEMA, warehouse_table
from batchload.operators.batching import filter_to_batches
from batchload.operators.deliveries import (
    Layout,
    accept_files,
    accept_records,
    detect_header_drift,
    parse_positional_fields,
)
from batchload.operators.joins import lookup_table
from batchload.operators.points import PointShape
from batchload.plans.job import Extract, Job
from batchload.plans.load import Load, Transforms
from batchload.schema import FLOAT, INTEGER, TEXT, TIME, Schema, numeric
from batchload.sinks.base import Strategy
from batchload.sinks.feed import FeedSink, FileMode
from batchload.sinks.parquet_table import Increment
from batchload.sinks.points import SeriesSink, open_series_table
from batchload.sinks.run_log import RunLog
from batchload.sinks.table import TableSink
from batchload.sources.delimited import (
    PIPE_DIALECT,
    Dialect,
    assemble_records,
    read_lines,
    read_records,
)
from batchload.storage import scratch_folder
from batchload.streaming.increments import create_file_stream_reader, load_available_now

CSV_HEADER = (
    "id day city zip_code attribute value_int value_numeric value_float remark".split()
)
CSV_RENAMES = {"attribute": "condition", "value_numeric": "value_num"}
NULL_SENTINELS = ("", "[NULL]")

DELIVERED_READINGS_SCHEMA = Schema(
    {
        "id": INTEGER,
        "day": TIME,
        "city": TEXT,
        "condition": TEXT,
        "value_int": INTEGER,
        "value_num": numeric(10, 1),
        "value_float": FLOAT,
    }
)
PSV_FIELDS = ("id", "day", "condition", "value_int", "value_num", "value_float")
WEATHER_FEED_SCHEMA = Schema.of_text(*PSV_FIELDS[1:])
AT_SIGN_DIALECT = Dialect(separator="@")

_DELIVERY_ORDER = ("file_id", "line_id")
_MIN_DELIVERY_NUMBER = -(2**62)


def read_inbox(spark: SparkSession, inbox: str, dialect: Dialect) -> DataFrame:
    """Read the records delivered to ``inbox``, using ``delivery_number`` as the file ID."""
    return read_records(spark, inbox, dialect, delivery_number)


def delivery_number(path: Column) -> Column:
    """Extract the delivery number from a file name (``17.csv``) or its folder (``delivery=17``).

    Any other file is a separate delivery whose ID is a path hash below ``_MIN_DELIVERY_NUMBER``.
    """
    number = F.regexp_substr(
        path, F.lit(r"(?<=/delivery=)-?\d+(?=/)|(?<=/)\d+(?=\.[^/]*\z)")
    )
    fallback_id = _MIN_DELIVERY_NUMBER - 1 - F.shiftrightunsigned(F.xxhash64(path), 2)
    return F.coalesce(number.try_cast("bigint"), fallback_id)


def csv_to_table_append(
    records: DataFrame, out_dir: str | None = None, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Append CSV files to the typed table ``delivered_readings``, each whole or not at all."""
    output = JobOutput(records.sparkSession, out_dir)
    valid_rows = _filter_valid_files(
        records, Layout(DELIVERED_READINGS_SCHEMA, renames=CSV_RENAMES), output
    )
    schema = Schema(
        {
            "file_id": INTEGER,
            **DELIVERED_READINGS_SCHEMA.columns,
            "dw_created": TIME,
            "dw_updated": TIME,
        }
    )
    table = output.table("delivered_readings", schema.struct)
    TableSink(table, strategy=Strategy.APPEND, schema=schema).write(
        valid_rows, load_time=load_time
    )
    return table.read()


def csv_to_table_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid CSV records, quarantine invalid ones, and return the outcome of each record."""
    output = JobOutput(spark, out_dir)
    schema = DELIVERED_READINGS_SCHEMA.select("id", "day", "value_int").with_columns(
        value_numeric=numeric(10, 1), value_float=FLOAT
    )
    layout = Layout(schema, null_texts=NULL_SENTINELS, exact_width=True)
    valid_rows, rejected = accept_records(
        read_table(spark, data_dir, "csv_lines"), layout
    )
    quarantined = output.replace("quarantine", rejected).selectExpr(
        "line_id", "file_id", "reason AS outcome", "bad_column"
    )
    loaded = output.replace("checked_readings", valid_rows).withColumn(
        "outcome", F.lit("loaded")
    )
    return quarantined.unionByName(loaded, allowMissingColumns=True)


def csv_to_csv_overwrite(
    records: DataFrame, out_dir: str | None = None, batch: Batch = DAY_BATCH
) -> DataFrame:
    """Overwrite one batch of ``weather_feed`` with CSV records, conformed but not cast."""
    output = JobOutput(records.sparkSession, out_dir)
    feed = FeedSink(output.feeds, "weather_feed", WEATHER_FEED_SCHEMA)
    feed.write(
        _filter_valid_files(records, Layout(feed.schema, renames=CSV_RENAMES), output),
        batch,
    )
    return feed.read(output.spark, batch)


def csv_to_csv_append(records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Append the remarks from CSV files to ``remarks_feed``."""
    output = JobOutput(records.sparkSession, out_dir)
    schema = Schema.of_text("id", "day", "city", "zip_code", "remark")
    feed = FeedSink(output.feeds, "remarks_feed", schema, FileMode.APPEND)
    feed.write(_filter_valid_files(records, Layout(schema), output))
    return feed.read(output.spark)


def psv_to_delimited_feed(
    records: DataFrame,
    out_dir: str | None = None,
    batch: Batch = EMPTY_BATCH,
    dialect: Dialect = AT_SIGN_DIALECT,
) -> DataFrame:
    """Convert pipe-separated files to a feed in another dialect and return its raw records."""
    output = JobOutput(records.sparkSession, out_dir)
    feed = FeedSink(
        output.feeds, "delimited_feed", WEATHER_FEED_SCHEMA, dialect=dialect
    )
    feed.write(
        _filter_valid_files(
            records, Layout(feed.schema, PIPE_DIALECT, PSV_FIELDS), output
        ),
        batch,
    )
    written = read_records(output.spark, feed.folder(batch), dialect)
    return written.filter(F.col("line_id") > int(dialect.header)).selectExpr(
        "raw_line AS record"
    )


def psv_to_table_upsert(
    records: DataFrame,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert pipe-separated files into the warehouse, updating only the data columns they supply.

    If a reading has multiple records, the last one in the highest-numbered delivery is kept.
    """
    output = JobOutput(records.sparkSession, out_dir)
    source_columns = ("reading_id", "obs_day", "weather", "value_int", "value_num")
    layout = Layout(
        WAREHOUSE_SCHEMA.select(*source_columns),
        PIPE_DIALECT,
        [*source_columns, "unused"],
        null_texts=NULL_SENTINELS,
    )
    sink = TableSink(
        warehouse_table(output, data_dir),
        strategy=Strategy.UPSERT,
        schema=WAREHOUSE_SCHEMA.select(*source_columns, *WAREHOUSE_SCHEMA.stamps),
        order_by=_DELIVERY_ORDER,
    )
    truncate_to_day = Transforms(
        column_hooks={"obs_day": lambda day: floor_time(day, "day")}
    )
    valid_rows = _require_delivery_number(_filter_valid_files(records, layout, output))
    Load(sink, truncate_to_day).run(valid_rows, load_time=load_time)
    return sink.table.read()


def psv_to_points(records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write pipe-separated records to the time series ``feed``.

    Numeric fields become values and the rest become tags. If a point has multiple records, the last
    one in the highest-numbered delivery is kept. Returns one row per stored point and value.
    """
    output = JobOutput(records.sparkSession, out_dir)
    data_columns = ("attribute", "value_int", "value_numeric", "value_float")
    schema = Schema({"day": TIME, **Schema.of_text(*data_columns).columns})
    layout = Layout(
        schema, PIPE_DIALECT, ["id", "day", *data_columns], required=["day"]
    )
    valid_rows, rejected = accept_records(records, layout)
    output.report("refused_records", rejected)

    table = open_series_table(output.spark, output.table_path("feed_points"))
    sink = SeriesSink(
        table, PointShape("feed", time_column="day"), sequence=_DELIVERY_ORDER
    )
    sink.write(_require_delivery_number(valid_rows))
    tags = "array_join(transform(map_entries(tags), tag -> concat(tag.key, '=', tag.value)), ',')"
    return sink.read().selectExpr(
        "point_time", f"{tags} AS tags", "explode(values) AS (field, number)"
    )


def csv_scan_named(records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Read CSV fields by position using explicit column names, ignoring the file headers."""
    layout = Layout(
        Schema.of_text("ref", "day", "place", "condition", "a", "b", "c", "remark"),
        names=["ref", "day", "place", "zip", "kind", "a", "b", "c", "remark"],
        renames=[("kind", "label"), ("label", "condition"), ("zip", "place")],
    )
    return _filter_valid_files(
        records, layout, JobOutput(records.sparkSession, out_dir)
    ).drop("line_id")


def csv_scan_positional(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read pipe-separated files with an unknown layout, returning one row per field."""
    fields, rejected = parse_positional_fields(
        read_table(spark, data_dir, "psv_lines"), PIPE_DIALECT
    )
    JobOutput(spark, out_dir).report("refused_files", rejected)
    return fields.drop("file_id")


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift from the expected CSV header, which conforming to a schema would hide."""
    return detect_header_drift(read_table(spark, data_dir, "csv_lines"), CSV_HEADER)


def stream_feed_files(
    spark: SparkSession, inbox: str, out_dir: str | None = None
) -> DataFrame:
    """Append each new pipe-separated file in ``inbox`` exactly once.

    Deliveries must be moved into the folder atomically. A rejected one does not block the others.
    """
    output = JobOutput(spark, out_dir)
    layout = Layout(
        DELIVERED_READINGS_SCHEMA.select(*PSV_FIELDS),
        PIPE_DIALECT,
        PSV_FIELDS,
        null_texts=NULL_SENTINELS,
    )
    schema = Schema({"file_id": INTEGER, **layout.schema.columns})
    sink = TableSink(
        output.table("feed_readings", schema.struct), strategy=Strategy.APPEND
    )

    def load_micro_batch(lines: DataFrame, increment: Increment) -> None:
        with scratch_folder(spark) as scratch_dir:
            records = assemble_records(
                lines, scratch_dir, PIPE_DIALECT, delivery_number
            )
            sink.write(
                _filter_valid_files(records, layout, output, increment),
                increment=increment,
            )

    stream = read_lines(create_file_stream_reader(spark), inbox, PIPE_DIALECT)
    load_available_now(stream, output.progress_path(sink.name), load_micro_batch)
    return sink.table.read()


def job_rerun_failed(
    records: DataFrame, out_dir: str | None = None, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Run one batch per pipe-separated file, then retry failures with ``[NULL]`` treated as null.

    The run history determines which batches run. Returns each run with its ``attempt``, its status
    transitions (``statuses``), and its file's control totals in ``file_readings`` after that attempt.
    """
    output = JobOutput(records.sparkSession, out_dir)
    schema = DELIVERED_READINGS_SCHEMA.select(*PSV_FIELDS)
    table = output.table("file_readings", schema.with_columns(file_id=INTEGER).struct)
    history = RunLog.ensure(output.spark, output.table_path("file_runs"))
    load = Load(TableSink(table, strategy=Strategy.APPEND))
    file_ids = lookup_table(records.select("file_id").distinct())

    def run_attempt(attempt: int, null_sentinels: Sequence[str]) -> DataFrame:
        def extract(batches: DataFrame) -> Extract:
            layout = Layout(schema, PIPE_DIALECT, PSV_FIELDS, null_texts=null_sentinels)
            valid_rows, rejected = accept_files(
                filter_to_batches(records, batches), layout
            )
            message = (
                "concat_ws(' ', reason, bad_column, 'on line', line_id) AS message"
            )
            return Extract(valid_rows, rejected.selectExpr("file_id", message))

        job = Job("file_readings", extract, load, history)
        runs = job.run_queued(
            job.queue(job.owed(file_ids, "once"), load_time), load_time
        )
        file_totals = (
            table.read()
            .groupBy("file_id")
            .agg(*control_total_columns(F.col("value_num")))
        )
        runs = runs.select("keys.file_id", "run_id", "rows_processed")
        return runs.join(file_totals, "file_id", "left").withColumn(
            "attempt", F.lit(attempt)
        )

    runs = (
        run_attempt(1, [""])
        .union(run_attempt(2, NULL_SENTINELS))
        .fillna(0, ["stored_rows"])
    )
    return runs.join(history.statuses(), "run_id").select(
        "file_id", "attempt", "statuses", "rows_processed", "stored_rows", "total"
    )


def _require_delivery_number(df: DataFrame) -> DataFrame:
    """Add a check that fails the load if a file lacks the delivery number needed for ordering."""
    error = F.raise_error(
        "name deliveries that correct each other by number, such as 17.psv"
    )
    validated_id = F.when(
        F.col("file_id") >= _MIN_DELIVERY_NUMBER, F.col("file_id")
    ).otherwise(error)
    return (
        df.withColumn("file_id", validated_id)
        if ("file_id", "bigint") in df.dtypes
        else df
    )


def _filter_valid_files(
    records: DataFrame,
    layout: Layout,
    output: JobOutput,
    increment: Increment | None = None,
) -> DataFrame:
    valid_rows, rejected = accept_files(records, layout)
    output.report("refused_files", rejected, increment)
    return valid_rows
