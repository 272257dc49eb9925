"""Operators for filtering rows by batch and generating calendar batches.

A single batch is a mapping and becomes a predicate that is pushed down to the scan. Multiple batches
are a DataFrame with one column per key and are applied in a single join, regardless of their number.

A batch key is compared with the column of the same name, or the one mapped in ``partition_columns``.
The comparison is exact, except that a column whose name ends in ``_at`` is treated as a timestamp
and compared by calendar day. Nulls never match.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType

from batchload.batch import Batch, Batches
from batchload.errors import BatchError
from batchload.functions.batches import TIME_KEY
from batchload.functions.columns import ColumnOrName, column
from batchload.functions.periods import (
    GRAINS,
    lagged_local_time,
    floor_time,
    floor_to_grain,
    moment,
    period_length,
)
from batchload.operators.joins import lookup_table
from batchload.schema import column_types
from batchload.sources.rows import create_single_row_df

PartitionColumns = Mapping[str, str] | None


def is_instant(name: str) -> bool:
    """Return whether the column is treated as a timestamp and matched by calendar day."""
    return name.endswith("_at")


def resolve_batch_columns(
    batches: Batches, schema: StructType, partition_columns: PartitionColumns = None
) -> dict[str, str]:
    """Map each batch key to its column. Raise if the batch has no keys or a column is missing."""
    keys = batches.columns if isinstance(batches, DataFrame) else list(batches)
    if not keys:
        raise BatchError("a batch without keys names no partition")
    key_cols = {key: (partition_columns or {}).get(key, key) for key in keys}
    if missing := [name for name in key_cols.values() if name not in schema.names]:
        raise BatchError(f"the schema has no partition column {', '.join(missing)}")
    return key_cols


def build_batch_table(
    spark: SparkSession,
    batches: Batches,
    schema: StructType,
    partition_columns: PartitionColumns = None,
) -> DataFrame:
    """Return batches as rows with the schema's column names and types; timestamps become dates."""
    is_dataframe = isinstance(batches, DataFrame)
    return (batches if is_dataframe else create_single_row_df(spark)).select(
        *(
            (column(key) if is_dataframe else _literal(batches[key]))
            .cast(_comparison_type(name, schema))
            .alias(name)
            for key, name in resolve_batch_columns(
                batches, schema, partition_columns
            ).items()
        )
    )


def batch_predicate(
    batch: Batch, schema: StructType, partition_columns: PartitionColumns = None
) -> Column:
    """Build a predicate for ``batch`` that can be pushed down to Parquet and JDBC scans."""
    predicates = []
    for key, name in resolve_batch_columns(batch, schema, partition_columns).items():
        value = _literal(batch[key]).cast(_comparison_type(name, schema))
        if is_instant(name):
            predicates.append(_within_days(name, schema, value, value))
        else:
            predicates.append(column(name) == value)
    return reduce(operator.and_, predicates)


def filter_to_batches(
    df: DataFrame, batches: Batches, partition_columns: PartitionColumns = None
) -> DataFrame:
    """Return the rows that belong to the given batch or batches."""
    if not isinstance(batches, DataFrame):
        return df.filter(batch_predicate(batches, df.schema, partition_columns))
    batches_df = build_batch_table(
        df.sparkSession, batches, df.schema, partition_columns
    )
    for name in filter(is_instant, batches_df.columns):
        # The join cannot prune files, so also filter on the min/max date range.
        bounds_df = batches_df.agg(
            *(agg_func(column(name)).cast("string") for agg_func in (F.min, F.max))
        )
        first_day, last_day = (F.lit(day).cast("date") for day in bounds_df.first())
        df = df.filter(_within_days(name, df.schema, first_day, last_day))
    return _join_batches(df, batches_df, "left_semi")


def exclude_batches(
    df: DataFrame, batches: Batches, partition_columns: PartitionColumns = None
) -> DataFrame:
    """Return the rows that ``filter_to_batches`` drops, including those with a null batch column."""
    if not isinstance(batches, DataFrame):
        is_in_batch = batch_predicate(batches, df.schema, partition_columns)
        return df.filter(~F.coalesce(is_in_batch, F.lit(False)))
    batches_df = build_batch_table(
        df.sparkSession, batches, df.schema, partition_columns
    )
    return _join_batches(df, batches_df, "left_anti")


def with_batch_value(
    df: DataFrame,
    batches: DataFrame,
    partition_columns: PartitionColumns,
    **values: Column,
) -> DataFrame:
    """Inner-join to ``batches``, which must be distinct, adding ``values`` derived from its keys."""
    key_cols = resolve_batch_columns(batches, df.schema, partition_columns)
    lookup_df = batches.select(
        F.struct(*map(column, key_cols)).alias("_batch"),
        *(value.alias(name) for name, value in values.items()),
    )
    join_conditions = [
        _comparison_column(name)
        == F.col("_batch")[key].cast(_comparison_type(name, df.schema))
        for key, name in key_cols.items()
    ]
    return df.join(lookup_table(lookup_df), join_conditions).drop("_batch")


def count_rows_per_batch(
    df: DataFrame, batches: DataFrame, partition_columns: PartitionColumns = None
) -> DataFrame:
    """Return ``batches`` with each batch's row count as ``rows_processed``, or 0 if it is empty."""
    key_cols = resolve_batch_columns(batches, df.schema, partition_columns)
    group_cols = [f"_of_{key}" for key in key_cols]
    batch_keys_df = batches.select(
        *(
            column(key).cast(_comparison_type(name, df.schema))
            for key, name in key_cols.items()
        ),
        F.struct(*map(column, key_cols)),
    )
    row_keys_df = df.select(*map(_comparison_column, key_cols.values()), F.lit(None))
    return (
        batch_keys_df.union(row_keys_df)
        .toDF(*group_cols, "_batch")
        .groupBy(*map(column, group_cols))
        .agg(
            F.collect_list("_batch").alias("_spellings"),
            F.count_if(F.isnull("_batch")).alias("rows_processed"),
        )
        .select(F.inline("_spellings"), "rows_processed")
    )


def explode_periods(
    df: DataFrame,
    grain: ColumnOrName,
    start_col: ColumnOrName,
    end_col: ColumnOrName,
    name: str,
) -> DataFrame:
    """Explode each row into one row per period overlapping ``[start_col, end_col]``.

    The period start is added as column ``name``. Rows with an empty range or an unsupported grain
    are dropped. Ranges are exploded one year at a time to avoid building one large array, even for
    hourly periods over centuries.
    """
    start = F.col("_first")
    end = F.col("_last")
    year = F.col("_year")
    ranges_df = df.withColumns(
        {"_first": floor_to_grain(start_col, grain), "_last": column(end_col)}
    )
    years = F.sequence(floor_time(start, "year"), end, F.expr("INTERVAL 1 YEAR"))
    year_end = F.expr("_year + INTERVAL 1 YEAR - INTERVAL 1 SECOND")
    periods = F.sequence(
        F.greatest(start, year), F.least(end, year_end), period_length(grain)
    )
    return (
        ranges_df.withColumn("_year", F.explode(F.when(start <= end, years)))
        .withColumn(name, F.explode(periods))
        .drop("_first", "_last", "_year")
    )


def generate_time_batches(
    spark: SparkSession,
    grain: str,
    start: date | datetime,
    end: date | datetime,
    key: str,
) -> DataFrame:
    """Generate batches of ``grain`` from ``start`` through ``end``, in a column named ``key``."""
    if grain not in GRAINS:
        raise BatchError(f"unknown grain {grain!r}; use one of {', '.join(GRAINS)}")
    seed_df = create_single_row_df(spark)
    return explode_periods(
        seed_df, F.lit(grain), moment(start), moment(end), key
    ).select(column(key))


def current_batch(
    spark: SparkSession,
    now: datetime,
    grain: str,
    time_zone: str = "UTC",
    lag_secs: int = 0,
) -> Batch:
    """Return the time batch to load at UTC time ``now`` for the given grain, time zone and lag."""
    start = floor_time(lagged_local_time(moment(now), time_zone, lag_secs), grain)
    return {TIME_KEY: create_single_row_df(spark).select(start).first()[0]}


def _literal(value: Any) -> Column:
    return moment(value) if isinstance(value, datetime) else F.lit(value)


def _comparison_column(name: str) -> Column:
    return F.to_date(column(name)) if is_instant(name) else column(name)


def _comparison_type(name: str, schema: StructType) -> DataType:
    return DateType() if is_instant(name) else column_types(schema)[name]


def _within_days(
    name: str, schema: StructType, first_day: Column, last_day: Column
) -> Column:
    timestamp = column(name)
    dtype = schema[name].dataType
    return (timestamp >= first_day.cast(dtype)) & (
        timestamp < F.date_add(last_day, 1).cast(dtype)
    )


def _join_batches(df: DataFrame, batches_df: DataFrame, how: str) -> DataFrame:
    join_conditions = [
        _comparison_column(name) == column(f"_wanted_{name}")
        for name in batches_df.columns
    ]
    batch_keys_df = batches_df.toDF(*(f"_wanted_{name}" for name in batches_df.columns))
    return df.join(batch_keys_df, join_conditions, how)
