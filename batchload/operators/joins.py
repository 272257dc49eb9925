"""Joins against large, possibly skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchload.functions.columns import quoted
from batchload.storage import checkpoint, attach_observation

_ROW_OVERHEAD_BYTES = 32


def lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a join hint based on its measured size.

    Up to ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast, so the other side is never
    shuffled. Above that it is sort-merge joined, and adaptive query execution splits the other
    side's skewed partitions. Without this, Spark does neither for a freshly aggregated table: it
    has to estimate the size, and handles skew only when both sides come directly from a shuffle.
    """
    row_bytes = F.expr(
        f"octet_length(CAST(struct(*) AS string)) + {_ROW_OVERHEAD_BYTES}"
    )
    observed_df, observation = attach_observation(
        df.withColumn("_bytes", row_bytes), size=F.sum("_bytes")
    )
    lookup_df = checkpoint(observed_df.drop("_bytes"))
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        F.broadcast(lookup_df)
        if (observation.get["size"] or 0) <= threshold
        else lookup_df.hint("merge")
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, aliasing the left side as ``l`` and the right side as ``r``."""
    operator = "<=>" if nulls_match else "="
    join_condition = " AND ".join(
        f"l.{name} {operator} r.{name}" for name in map(quoted, join_keys)
    )
    return left.alias("l").join(right.alias("r"), F.expr(join_condition), how)
