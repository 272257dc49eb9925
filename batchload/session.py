"""Spark session setup and the default configuration that loads expect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small load can still write hundreds of daily partitions, so preserve its parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults without overriding values already set on the session."""
    defaults = SQL_DEFAULTS | {
        # Spark would otherwise start one task for each partition folder it has to list.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(spark.sparkContext.defaultParallelism, 8)
        )
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_session(
    app_name: str = "batchload", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # A load runs many small query plans, and streaming reruns them for every micro-batch.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return configure(builder.getOrCreate())
