"""Jobs that load pending changes into the warehouse table ``dw_readings`` with each strategy.

The jobs modify and return a day-partitioned copy of the table in their output directory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from batchload.batch import EMPTY_BATCH, Batch
from batchload.functions.periods import moment
from batchload.jobs.output import LOAD_TIME, JobOutput
from batchload.jobs.tables import SOURCE_TABLE_SCHEMAS, read_table, table_path
from batchload.operators.batching import filter_to_batches
from batchload.plans.job import Job
from batchload.plans.load import Load
from batchload.schema import INTEGER, TEXT, TIME, Schema, numeric
from batchload.sinks.base import Strategy
from batchload.sinks.parquet_table import Partitioning, Table
from batchload.sinks.run_log import RunLog
from batchload.sinks.table import TableSink
from batchload.sources.rows import create_empty_df

# Warehouse columns managed by the load jobs. Excludes review_note, which analysts maintain.
WAREHOUSE_SCHEMA = Schema(
    {
        "reading_id": INTEGER,
        "station_id": INTEGER,
        "obs_day": TIME,
        "city_name": TEXT,
        "weather": TEXT,
        "observed_at": TIME,
        "value_int": INTEGER,
        "value_num": numeric(10, 1),
        "dw_created": TIME,
        "dw_updated": TIME,
    },
    key="reading_id",
    partition_columns={"day": "obs_day", "time": "obs_day", "city": "city_name"},
)
OBS_DAY_PARTITIONING = Partitioning("obs_day", "day")

DAY_BATCH: Batch = MappingProxyType({"day": "2024-03-10"})
CITY_DAY_BATCH: Batch = MappingProxyType({"city": "Velmora", **DAY_BATCH})


def warehouse_table(output: JobOutput, data_dir: str) -> Table:
    """Return the job's copy of the warehouse table.

    The table is copy-on-write. The first load that modifies existing rows repartitions the whole
    table by day; later loads rewrite only the affected partitions.
    """
    table_schema = StructType.fromDDL(SOURCE_TABLE_SCHEMAS["dw_readings"])
    return output.table(
        "dw_readings",
        table_schema,
        OBS_DAY_PARTITIONING,
        table_path(data_dir, "dw_readings"),
    )


def load_warehouse(
    rows: DataFrame,
    data_dir: str,
    out_dir: str | None,
    load_time: datetime,
    batch: Batch = EMPTY_BATCH,
    schema: Schema = WAREHOUSE_SCHEMA,
    **sink_options: Any,
) -> DataFrame:
    """Load ``rows`` with the given ``TableSink`` options and return the updated table."""
    table = warehouse_table(JobOutput(rows.sparkSession, out_dir), data_dir)
    TableSink(table, schema=schema, **sink_options).write(rows, batch, load_time)
    return table.read()


def load_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Append every change as a new row, including those with duplicate or existing keys."""
    changes_df = read_table(spark, data_dir, "reading_changes")
    return load_warehouse(
        changes_df, data_dir, out_dir, load_time, strategy=Strategy.APPEND
    )


def load_replace_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Overwrite the table with the changes, preserving its schema."""
    changes_df = read_table(spark, data_dir, "reading_changes")
    return load_warehouse(
        changes_df, data_dir, out_dir, load_time, strategy=Strategy.REPLACE_TABLE
    )


def load_replace_partition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    batch: Batch = DAY_BATCH,
) -> DataFrame:
    """Delete the rows of one batch, then insert all changes, including those for other batches."""
    changes_df = read_table(spark, data_dir, "reading_changes")
    return load_warehouse(
        changes_df,
        data_dir,
        out_dir,
        load_time,
        batch,
        strategy=Strategy.REPLACE_PARTITION,
    )


def load_replace_partition_multi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    batch: Batch = CITY_DAY_BATCH,
) -> DataFrame:
    """Replace the rows for one city and day, preserving that day's rows for other cities."""
    return load_replace_partition(spark, data_dir, out_dir, load_time, batch)


def load_replace_partition_by_instant(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    batch: Batch = DAY_BATCH,
) -> DataFrame:
    """Replace the rows whose ``observed_at`` falls on one calendar day with that day's changes."""
    schema = replace(WAREHOUSE_SCHEMA, partition_columns={"day": "observed_at"})
    changes_df = read_table(spark, data_dir, "reading_changes")
    batch_df = filter_to_batches(changes_df, batch, schema.partition_columns)
    return load_warehouse(
        batch_df,
        data_dir,
        out_dir,
        load_time,
        batch,
        schema,
        strategy=Strategy.REPLACE_PARTITION,
    )


def load_clear_partition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch: Batch = DAY_BATCH,
) -> DataFrame:
    """Delete the rows of one batch by overwriting them with an empty DataFrame."""
    return load_warehouse(
        create_empty_df(spark),
        data_dir,
        out_dir,
        LOAD_TIME,
        batch,
        strategy=Strategy.REPLACE_PARTITION,
    )


def load_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Update each existing reading with its latest change and drop unmatched changes."""
    changes_df = read_table(spark, data_dir, "reading_changes")
    return load_warehouse(
        changes_df,
        data_dir,
        out_dir,
        load_time,
        strategy=Strategy.UPDATE,
        order_by="change_id",
    )


def load_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    schema: Schema = WAREHOUSE_SCHEMA,
) -> DataFrame:
    """Update each existing reading with its latest change and insert new readings."""
    changes_df = read_table(spark, data_dir, "reading_changes")
    sink_options = {
        "schema": schema,
        "strategy": Strategy.UPSERT,
        "order_by": "change_id",
    }
    return load_warehouse(changes_df, data_dir, out_dir, load_time, **sink_options)


def load_upsert_composite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert on the key ``(obs_day, reading_id)``, so a reading sent for another day adds a row."""
    schema = replace(WAREHOUSE_SCHEMA, key=("obs_day", "reading_id"))
    return load_upsert(spark, data_dir, out_dir, load_time, schema)


def load_reflected_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    type_overrides: Mapping[str, DataType | str] | None = None,
) -> DataFrame:
    """Upsert all columns of the target table, setting those missing from the changes to null.

    A type in ``type_overrides`` replaces the table's type for that column's incoming values.
    """
    changes_df = read_table(spark, data_dir, "reading_changes")
    schema = Schema(type_overrides or {}, key="reading_id")
    sink_options = {
        "strategy": Strategy.UPSERT,
        "order_by": "change_id",
        "reflect": True,
    }
    return load_warehouse(
        changes_df, data_dir, out_dir, load_time, schema=schema, **sink_options
    )


def load_table_hook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    hook: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add audit timestamps to the changes, apply ``hook`` to the whole DataFrame, then append it.

    The default hook keeps only changes from registered stations and fills in missing cities.
    """
    stations_df = read_table(spark, data_dir, "stations").select("station_id", "city")

    def look_up_station(staged_df: DataFrame) -> DataFrame:
        city = F.coalesce(F.nullif("city_name", F.lit("")), "city")
        return staged_df.join(stations_df, "station_id").withColumn("city_name", city)

    changes_df = read_table(spark, data_dir, "reading_changes")
    sink_options = {"strategy": Strategy.APPEND, "table_hook": hook or look_up_station}
    return load_warehouse(changes_df, data_dir, out_dir, load_time, **sink_options)


def load_upsert_successive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    earlier_load_times: tuple[datetime, ...] = (
        datetime(2024, 3, 1),
        datetime(2024, 3, 11),
    ),
) -> DataFrame:
    """Build a new table of the latest reading per station and weather through successive upserts.

    Each earlier load processes the pending readings received before its load time, and the final
    load processes the rest. The audit timestamps record the first and last load containing a key.
    """
    column_names = "station_id weather reading_id observed_at value_num dw_created dw_updated".split()
    schema = replace(
        WAREHOUSE_SCHEMA.select(*column_names), key=("station_id", "weather")
    )
    table = JobOutput(spark, out_dir).table("latest_readings", schema.struct)
    sink = TableSink(
        table, strategy=Strategy.UPSERT, schema=schema, order_by="reading_id"
    )

    pending_df = read_table(spark, data_dir, "readings")
    for cutoff in sorted(earlier_load_times):
        is_before_cutoff = F.col("received_at") < moment(cutoff)
        sink.write(pending_df.filter(is_before_cutoff), load_time=cutoff)
        pending_df = pending_df.filter(~is_before_cutoff)
    sink.write(pending_df, load_time=load_time)
    return table.read()


def append_and_record_run(
    changes_df: DataFrame,
    table: Table,
    run_log: RunLog,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Append ``changes_df`` and record the run. Safe to retry after a failure."""
    sink = TableSink(table, strategy=Strategy.APPEND, schema=WAREHOUSE_SCHEMA)
    job = Job("append_changes", lambda batch: changes_df, Load(sink), run_log)
    return job.run(load_time=load_time)


def summarize_load(table_df: DataFrame, load_time: datetime = LOAD_TIME) -> DataFrame:
    """Return a warehouse table's control totals and one load's created and updated row counts."""
    return table_df.agg(
        F.count("*").alias("table_rows"),
        F.sum("value_num").alias("total"),
        F.count_if(F.col("dw_created") == moment(load_time)).alias("created_rows"),
        F.count_if(F.col("dw_updated") == moment(load_time)).alias("updated_rows"),
    )
