"""The output directory of a job, and the default load time for all jobs."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchload.functions.periods import moment
from batchload.jobs.tables import table_path
from batchload.session import configure
from batchload.sinks.base import Strategy
from batchload.sinks.parquet_table import Increment, Partitioning, Table
from batchload.sinks.run_log import RunLog
from batchload.sinks.table import TableSink
from batchload.storage import FileSystem, new_scratch_path

log = logging.getLogger(__name__)

# The end of the period covered by the source tables. Jobs take the current time as a parameter.
LOAD_TIME = datetime(2024, 3, 16)


def control_total_columns(value: Column) -> list[Column]:
    """Return control total aggregates: row count (``stored_rows``) and value sum (``total``)."""
    total = F.sum(value.cast("decimal(10, 1)")).alias("total")
    return [F.count("*").alias("stored_rows"), total]


class JobOutput:
    """A job's tables, feeds, reports and streaming checkpoints.

    Rerunning a job with the same ``out_dir`` resumes from the state stored there. Without an
    ``out_dir``, the job starts from scratch in a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = configure(spark)
        self.root = (out_dir or new_scratch_path(spark, "output")).rstrip("/")
        self.feeds = f"{self.root}/feeds"
        self.queue = f"{self.root}/queue"

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def progress_path(self, stream_name: str) -> str:
        return f"{self.root}/progress/{stream_name}"

    def table(
        self,
        name: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        start_from: str | None = None,
    ) -> Table:
        """Return the named table, creating it if it does not exist."""
        return Table.ensure(
            self.spark, self.table_path(name), schema, partitioning, start_from
        )

    def history(self, data_dir: str) -> RunLog:
        """Return the shared run history, seeded from the ``job_runs`` source table if it exists."""
        source_path = table_path(data_dir, "job_runs")
        start_from = (
            source_path
            if FileSystem(self.spark, source_path).exists(source_path)
            else None
        )
        return RunLog.ensure(self.spark, self.table_path("job_runs"), start_from)

    def replace(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Overwrite the named table with ``df`` and return the stored rows."""
        table = self.table(name, df.schema, partitioning)
        TableSink(table, strategy=Strategy.REPLACE_TABLE).write(df)
        return table.read()

    def report(
        self, name: str, rejected: DataFrame, increment: Increment | None = None
    ) -> None:
        """Append rejected rows, with reasons and a timestamp, to a table and log a warning."""
        rejected = rejected.withColumn("reported_at", moment(None))
        sink = TableSink(self.table(name, rejected.schema), strategy=Strategy.APPEND)
        if count := sink.write(
            rejected.hint("rebalance"), increment=increment
        ).rows_processed:
            log.warning("%d %s; see %s", count, name.replace("_", " "), sink.table.path)
