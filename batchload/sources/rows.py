"""Sources for key-value rows, plus empty and single-row DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import NullType, StructType

from batchload.functions.columns import column
from batchload.schema import TEXT, Schema, column_types


def create_empty_df(spark: SparkSession, schema: StructType | None = None) -> DataFrame:
    """Create an empty DataFrame. With a replace strategy, it clears the table or partition."""
    return spark.createDataFrame([], schema or StructType()).where(F.lit(False))


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def from_dicts(spark: SparkSession, rows: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Create a DataFrame from in-memory dicts, with one column per distinct key."""
    names = dict.fromkeys(name for row in rows for name in row)
    table = pa.table({name: [row.get(name) for row in rows] for name in names})
    inferred_types = column_types(
        from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    schema = Schema(
        {
            name: TEXT if dtype == NullType() else dtype
            for name, dtype in inferred_types.items()
        }
    )
    return (
        spark.createDataFrame(table, schema.struct)
        if names
        else spark.range(len(rows)).select()
    )


def pivot_cells(df: DataFrame, pairs_col: str, names: Iterable[str]) -> DataFrame:
    """Pivot an array column of ``(name, value)`` pairs into one column for each of ``names``.

    Duplicate names resolve to the last value, even if it is null. Names must match exactly.
    """
    name_field, value_field = df.schema[pairs_col].dataType.elementType.names
    pairs = column(pairs_col)
    reversed_names = F.reverse(pairs[name_field])

    def get_last_value(name: str) -> Column:
        position_from_end = F.nullif(
            F.array_position(reversed_names, name), F.lit(0)
        ).cast("int")
        return F.try_element_at(pairs[value_field], -position_from_end).alias(name)

    passthrough_cols = [column(name) for name in df.columns if name != pairs_col]
    return df.select(*passthrough_cols, *map(get_last_value, names))
