"""Assign global row indices to a large table without moving it to a single partition."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchload.operators.joins import lookup_table
from batchload.storage import checkpoint

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_ROW_INDEX_BITS = 33


def with_row_index(df: DataFrame, index_col: str, *order_by: Column | str) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, which must have no ties.

    Only the row count of each range partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = checkpoint(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_INDEX_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return sorted_df.withColumn(
        index_col, offset + F.col(index_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    )


def apply_with_stored_position(
    df: DataFrame, operator: Callable[[dict[str, Column]], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and add each row's ``position`` in the Parquet files behind ``df``.

    Spark does not guarantee row order, so this preserves a sorted table's order through the next
    step. ``operator`` must pass through the columns it is given. Positions are zero-based across
    the files in name order, and are null if the rows are not read directly from files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        passthrough_columns = {
            "file": F.xxhash64(metadata["file_path"]),
            "place": metadata["row_index"],
        }
        row_locations = df.select(
            metadata["file_path"].alias("path"), passthrough_columns["place"]
        )
    except AnalysisException:
        return operator({}).withColumn("position", F.lit(None).cast("bigint"))
    offset = F.sum("count").over(Window.orderBy("path")) - F.col("count")
    row_counts = row_locations.groupBy("path").count()
    file_offsets = lookup_table(
        row_counts.select(F.xxhash64("path").alias("file"), offset.alias("before"))
    )
    joined = operator(passthrough_columns).join(file_offsets, "file")
    return joined.withColumn("position", F.expr("before + place")).drop(
        "before", *passthrough_columns
    )
