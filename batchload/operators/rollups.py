"""Time-based rollups.

Each rollup partially aggregates before shuffling, so a skewed tag or period shuffles only one row
per task. Gaps are filled afterwards, using only the aggregated data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchload.functions.columns import column
from batchload.functions.periods import (
    EPOCH,
    GRAINS,
    floor_time,
    valid_zone_or_null,
    moment,
)

_BUCKETS_PER_ARRAY = 4096
# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KiB.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class TimeRange:
    """A half-open interval ``[start, end)`` on the time column ``column``."""

    column: str
    start: datetime | str
    end: datetime | str

    def select(self, df: DataFrame) -> DataFrame:
        timestamp = column(self.column)
        return df.filter(
            (timestamp >= moment(self.start)) & (timestamp < moment(self.end))
        )


def aggregate_by_tags(
    df: DataFrame, time_range: TimeRange, tags: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate a time range by tag combination and add a ``range_start`` column."""
    agg_df = time_range.select(df).groupBy(*tags).agg(*_alias_measures(measures))
    return agg_df.select(
        *tags, moment(time_range.start).alias("range_start"), *measures
    )


def aggregate_by_time_bucket(
    df: DataFrame,
    time_range: TimeRange,
    width: timedelta,
    tags: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Aggregate a time range into buckets of ``width``, including empty buckets.

    Buckets are aligned to the Unix epoch, so boundaries are consistent across ranges. With
    ``tags``, every bucket is returned for each tag combination in the range. In an empty bucket,
    counts are 0 and all other measures are null.
    """
    if width <= timedelta(0):
        raise ValueError("the bucket width must be positive")
    origin = time_range.start - (time_range.start - EPOCH) % width
    interval = F.lit(width)
    bucket_index = F.call_function(
        "div", column(time_range.column) - moment(origin), interval
    )
    agg_df = (
        time_range.select(df)
        .groupBy(*tags, bucket_index.alias("_bucket"))
        .agg(*_alias_measures(measures))
    )

    num_buckets = (
        -((origin - time_range.end) // width)
        if time_range.start < time_range.end
        else 0
    )
    if tags:
        dense_df = _with_empty_buckets(agg_df, tags, list(measures), num_buckets)
    else:
        dense_df = (
            df.sparkSession.range(num_buckets)
            .toDF("_bucket")
            .join(agg_df, "_bucket", "left")
        )

    bucket_start = moment(origin) + interval * F.col("_bucket")
    # Identify counts by nullability: they are the Spark aggregates that are never null.
    count_cols = [name for name in measures if not agg_df.schema[name].nullable]
    return dense_df.select(*tags, bucket_start.alias("bucket_start"), *measures).fillna(
        0, count_cols
    )


def aggregate_by_calendar_grain(
    df: DataFrame, time_col: str, tags: Sequence[str], value_col: str, member_col: str
) -> DataFrame:
    """Compute ``rows``, ``total``, ``mean`` and ``members`` by grain, period and tags.

    ``total`` and ``mean`` aggregate ``value_col``; ``members`` is the exact distinct count of
    ``member_col``. The input is pre-aggregated once, to one row per member and hour. Each member is
    counted only in its first hour of a period, which makes distinct counts additive across hours
    and avoids holding a set of members for each grain in any task.
    """
    base_df = df.filter(column(time_col).isNotNull()).select(
        floor_time(column(time_col), "hour").alias("_hour"),
        *tags,
        member_col,
        F.lit(1).alias("rows"),
        column(value_col).isNotNull().cast("int").alias("measured"),
        column(value_col).alias("total"),
    )
    sums = [F.sum(name).alias(name) for name in ("rows", "measured", "total")]
    total_type = base_df.agg(*sums).schema["total"].dataType
    # No period crosses a year boundary, so each window partition holds at most a year of hours.
    window = Window.partitionBy(member_col, *tags, F.year("_hour")).orderBy("_hour")
    new_member_counts = {
        f"_new_in_{grain}": _count_new_members(member_col, grain) for grain in GRAINS
    }
    hourly_df = (
        base_df.groupBy("_hour", *tags, member_col)
        .agg(*sums)
        .withColumn("_last_seen", F.lag("_hour").over(window))
        .groupBy("_hour", *tags)
        .agg(*sums, *_alias_measures(new_member_counts))
    )
    periods = [
        period.withField("_new", F.col(name))
        for period, name in zip(_period_structs("_hour", GRAINS), new_member_counts)
    ]
    return (
        hourly_df.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", *tags)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("total").cast(total_type).alias("total"),
            F.expr("try_divide(double(sum(total)), sum(measured)) AS mean"),
            F.coalesce(F.sum("_new"), F.lit(0)).alias("members"),
        )
    )


def compute_period_totals(
    df: DataFrame, time_col: str, value_col: str, tags: Sequence[str] = ()
) -> DataFrame:
    """Count rows and sum ``value_col`` for each ``grain`` and ``period_start`` that has data.

    The row with a null grain and period is the grand total, which includes rows with a null time.
    Any number of batches can look up their totals in the result after a single scan of the input.
    """
    hourly_df = df.groupBy(floor_time(time_col, "hour").alias("_hour"), *tags).agg(
        F.count("*").alias("rows"), F.sum(value_col).alias("total")
    )
    total = F.sum("total").cast(hourly_df.schema["total"].dataType)
    return (
        hourly_df.select(
            "*", F.inline(F.array(*_period_structs("_hour", GRAINS), F.lit(None)))
        )
        .filter("period_start IS NOT NULL OR grain IS NULL")
        .groupBy("grain", "period_start", *tags)
        .agg(F.sum("rows").alias("rows"), total.alias("total"))
    )


def with_local_day(
    df: DataFrame, time_col: str, zones_df: DataFrame, join_key: str
) -> DataFrame:
    """Add ``local_day``: the UTC time converted to the row's time zone and truncated to the day.

    ``time_zone`` is looked up in ``zones_df`` by ``join_key`` and defaults to UTC if missing or
    invalid. Spark broadcasts ``zones_df`` if it is within the broadcast threshold, and otherwise
    splits skewed shuffle partitions.
    """
    lookup_df = zones_df.select(
        join_key, valid_zone_or_null("time_zone").alias("_zone")
    )
    local_time = F.convert_timezone(
        F.lit("UTC"), F.coalesce("_zone", F.lit("UTC")), time_col
    )
    joined_df = df.join(lookup_df, join_key, "left")
    return joined_df.withColumn("local_day", floor_time(local_time, "day")).drop(
        "_zone"
    )


def build_daily_sketches(
    df: DataFrame, time_col: str, tags: Sequence[str], member_col: str
) -> DataFrame:
    """Count rows and build a bounded-size HLL ``sketch`` of ``member_col`` by ``day`` and tags."""
    return (
        df.filter(column(time_col).isNotNull())
        .groupBy(floor_time(time_col, "day").alias("day"), *tags)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(member_col, _SKETCH_BITS).alias("sketch"),
        )
    )


def combine_sketches(
    sketches_df: DataFrame, grains: Sequence[str], tags: Sequence[str]
) -> DataFrame:
    """Merge ``build_daily_sketches`` output into row and approximate distinct counts per period."""
    approx_members = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches_df.select("*", F.inline(F.array(*_period_structs("day", grains))))
        .groupBy("grain", "period_start", *tags)
        .agg(F.sum("rows").alias("rows"), approx_members.alias("members"))
    )


def _alias_measures(measures: Mapping[str, Column]) -> list[Column]:
    return [measure.alias(name) for name, measure in measures.items()]


def _period_structs(time_col: str, grains: Sequence[str]) -> list[Column]:
    return [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time(time_col, grain).alias("period_start"),
        )
        for grain in grains
    ]


def _count_new_members(member_col: str, grain: str) -> Column:
    """Count members whose ``_last_seen`` is null or before the period containing ``_hour``."""
    last_seen = F.col("_last_seen")
    is_new = last_seen.isNull() | (last_seen < floor_time("_hour", grain))
    return F.count(F.when(is_new, F.col(member_col)))


def _with_empty_buckets(
    agg_df: DataFrame, tags: Sequence[str], measures: Sequence[str], num_buckets: int
) -> DataFrame:
    """Fill gaps with null measures so that each tag combination has ``num_buckets`` buckets.

    Each populated bucket generates the empty buckets after it, and the first also generates those
    before it. Long gaps are split into chunks and distributed across tasks.
    """
    window = Window.partitionBy(*tags).orderBy("_bucket")
    first_index = F.when(F.lag("_bucket").over(window).isNull(), 0).otherwise(
        F.col("_bucket")
    )
    last_index = F.coalesce(F.lead("_bucket").over(window), F.lit(num_buckets)) - 1
    ranges_df = agg_df.withColumns({"_first": first_index, "_last": last_index})
    chunk_starts = F.sequence("_first", "_last", F.lit(_BUCKETS_PER_ARRAY))
    chunks_df = ranges_df.withColumn("_first", F.explode(chunk_starts))
    if num_buckets > _BUCKETS_PER_ARRAY:
        chunks_df = chunks_df.repartition(
            agg_df.sparkSession.sparkContext.defaultParallelism
        )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + _BUCKETS_PER_ARRAY - 1, "_last")
    )
    is_populated = F.col("_number") == F.col("_bucket")
    return chunks_df.withColumn("_number", F.explode(indices)).select(
        *tags,
        F.col("_number").alias("_bucket"),
        *(F.when(is_populated, column(name)).alias(name) for name in measures),
    )
