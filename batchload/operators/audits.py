"""Data quality checks to run before and after a load.

Tables are compared with a union and an aggregation rather than a join. Each task can then partially
aggregate hot or null keys before the shuffle, and duplicates on both sides never cause fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchload.functions.columns import column
from batchload.functions.periods import floor_time, seconds_between

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000


def find_ambiguous_keys(
    stored_df: DataFrame, incoming_df: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return the keys that are duplicated on either side, plus the null key if present."""
    combined_df = _union_with_origin_flags(
        stored_df.select(key), incoming_df.select(key, version_col)
    )
    version_counts_df = combined_df.groupBy(key, version_col).agg(
        *_sum_columns("incoming_rows", "stored_rows")
    )
    has_key = column(key).isNotNull()
    return (
        version_counts_df.groupBy(key)
        .agg(
            *_sum_columns("incoming_rows"),
            F.count(version_col).alias("versions"),
            *_sum_columns("stored_rows"),
            F.max(F.when(has_key, column(version_col))).alias(f"winning_{version_col}"),
        )
        .filter(~has_key | F.expr("incoming_rows > 1 OR stored_rows > 1"))
    )


def compute_upsert_impact(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    version_col: str,
    partition: Column,
) -> DataFrame:
    """Count the rows an upsert would update, move and insert in each affected ``partition``."""
    stored_df = stored_df.select(column(key).alias("key"), partition.alias("source"))
    incoming_df = incoming_df.select(
        column(key).alias("key"), partition.alias("target"), version_col
    )
    # Avoid join skew: aggregate the left side by key and partition, and the right side by key.
    stored_counts_df = stored_df.groupBy("key", "source").agg(
        F.count("*").alias("copies")
    )
    latest_df = (
        incoming_df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.max_by("target", version_col).alias("target"), F.lit(True).alias("sent"))
    )
    null_key_df = incoming_df.filter("key IS NULL").selectExpr("target", "true AS sent")
    joined_df = stored_counts_df.join(latest_df, "key", "full").unionByName(
        null_key_df, allowMissingColumns=True
    )
    impact_df = joined_df.selectExpr(
        "*", "IF(sent AND NOT source <=> target, coalesce(copies, 0), 0) AS moved"
    ).selectExpr(
        """stack(
            2,
            source, coalesce(copies, 0), IF(sent, coalesce(copies, 0) - moved, 0), moved, 0L, 0,
            target, 0L, 0L, 0L, moved, IF(copies IS NULL, 1, 0)
        ) AS (partition, rows_before, updated, moved_out, moved_in, inserted)"""
    )
    return (
        impact_df.groupBy("partition")
        .agg(
            *_sum_columns("rows_before", "updated", "moved_out", "moved_in", "inserted")
        )
        .filter("updated + moved_out + moved_in + inserted > 0")
        .withColumn(
            "rows_after", F.expr("rows_before - moved_out + moved_in + inserted")
        )
    )


def reconcile(
    source_df: DataFrame,
    stored_df: DataFrame,
    key: str,
    partition: Column,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Count the discrepancies between a stored table and its source in each ``partition``.

    Source keys must be non-null, and duplicate source rows count once. Source rows may be reported
    as ``missing`` or ``doubled`` in the table, and stored rows as ``orphaned`` or ``differing``.
    """

    def select_columns(df: DataFrame) -> DataFrame:
        return df.select(partition.alias("partition"), key, *compare_cols)

    row_counts_df = (
        _union_with_origin_flags(select_columns(stored_df), select_columns(source_df))
        .groupBy("partition", key, *compare_cols)
        .agg(
            F.expr("max(incoming_rows) = 1 AS in_source"), *_sum_columns("stored_rows")
        )
    )
    key_counts_df = row_counts_df.groupBy("partition", key).agg(
        F.bool_or("in_source").alias("in_source"),
        F.sum("stored_rows").alias("copies"),
        F.expr("sum(IF(in_source, 0, stored_rows)) AS unlike_source"),
    )
    return (
        key_counts_df.groupBy("partition")
        .agg(
            F.expr("count_if(in_source) AS source_rows"),
            F.expr("sum(copies) AS stored_rows"),
            F.expr("count_if(in_source AND copies = 0) AS missing"),
            F.expr("count_if(in_source AND copies > 1) AS doubled"),
            F.expr("sum(IF(in_source, 0, copies)) AS orphaned"),
            F.expr("sum(IF(in_source, unlike_source, 0)) AS differing"),
        )
        .withColumn("in_sync", F.expr("missing + doubled + orphaned + differing = 0"))
    )


def count_late_arrivals(
    df: DataFrame, time_col: str, arrival_col: str, lags_secs: Sequence[int]
) -> DataFrame:
    """Count total ``rows`` per ``batch_day``, and the late rows ``missed`` by a load at each lag."""
    day = floor_time(time_col, "day")
    lateness = column(arrival_col) - F.timestamp_add("DAY", F.lit(1), day)
    late_counts = [
        F.struct(
            F.lit(lag).alias("lag_secs"),
            F.count_if(lateness >= F.make_dt_interval(secs=F.lit(lag))).alias("missed"),
        )
        for lag in lags_secs
    ]
    return (
        df.filter(column(time_col).isNotNull())
        .groupBy(day.alias("batch_day"))
        .agg(F.count("*").alias("rows"), F.array(*late_counts).alias("misses"))
        .select("batch_day", "rows", F.inline("misses"))
    )


def estimate_delay_percentiles(
    df: DataFrame,
    time_col: str,
    arrival_col: str,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return each group's ``rows`` and approximate arrival delay percentiles, e.g. ``p95_secs``.

    The estimates use mergeable sketches, so no group is ever sorted or held in memory in full.
    """
    delay = seconds_between(time_col, arrival_col).cast("double")
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = [
        F.get("delays", i).alias(f"p{percentile}_secs")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        df.filter(column(time_col).isNotNull() & column(arrival_col).isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx(delay, quantiles, _PERCENTILE_ACCURACY).alias("delays"),
        )
        .select(*group_cols, "rows", *estimates)
    )


def _union_with_origin_flags(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return stored_df.selectExpr(
        "*", "0 AS incoming_rows", "1 AS stored_rows"
    ).unionByName(
        incoming_df.selectExpr("*", "1 AS incoming_rows", "0 AS stored_rows"),
        allowMissingColumns=True,
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
