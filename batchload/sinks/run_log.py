"""Run history, stored as an append-only table with one row per run state transition."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.functions.periods import moment
from batchload.operators.conform import conform
from batchload.operators.history import (
    TERMINAL_STATUSES,
    ERROR,
    PENDING_STATUSES,
    QUEUED,
    RUNNING,
    has_status,
)
from batchload.schema import INTEGER, TEXT, TIME, Schema
from batchload.sinks.base import Strategy
from batchload.sinks.parquet_table import Partitioning, Table
from batchload.sinks.table import TableSink
from batchload.storage import checkpoint

RUNS_SCHEMA = Schema(
    {
        "run_id": INTEGER,
        "created_at": TIME,
        "updated_at": TIME,
        "job_id": TEXT,
        "batch": TEXT,
        "status": TEXT,
        "queued_at": TIME,
        "started_at": TIME,
        "ended_at": TIME,
        "rows_processed": INTEGER,
        "message": TEXT,
        "request_id": INTEGER,
    }
)

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_IDS_PER_TASK = 2**33


@dataclass(frozen=True)
class RunLog:
    """A run history table. See ``batchload.operators.history`` for queries over it.

    Runs are rows with ``job_id`` and ``batch``; runs created from a request also have
    ``request_id`` and ``queued_at``. Each state transition appends the new state and returns the
    updated runs, preserving any extra columns.
    """

    table: Table

    @classmethod
    def ensure(
        cls, spark: SparkSession, path: str, start_from: str | None = None
    ) -> RunLog:
        """Open the history at ``path``, or create it, optionally seeded from ``start_from``.

        Raises ``ValueError`` if an existing history was not seeded from ``start_from``, since those
        runs would be ignored.
        """
        partitioning = Partitioning("created_at", "month")
        table = Table.ensure(spark, path, RUNS_SCHEMA.struct, partitioning, start_from)
        if start_from and not table.started_from(start_from):
            raise ValueError(f"the history at {path} did not start from {start_from}")
        return cls(table)

    def read(self) -> DataFrame:
        """Return the latest state of each run."""
        return _get_latest_states(self.table.read())

    def of_requests(self, requests: DataFrame) -> DataFrame:
        """Look up runs by ``request_id``, pruning to the monthly partitions of ``queued_at``."""
        pruned_df = self.table.read_near(
            requests.select(F.col("queued_at").alias("created_at"))
        )
        request_ids = requests.select("request_id").distinct()
        return _get_latest_states(
            pruned_df.join(request_ids, "request_id", "left_semi")
        )

    def statuses(self) -> DataFrame:
        """Per ``run_id``, its stored ``statuses`` in order, such as ``queued,running,error``."""
        sorted_statuses = F.sort_array(
            F.collect_list(F.struct(_state_precedence(), "status"))
        )["status"]
        statuses_col = F.array_join(sorted_statuses, ",").alias("statuses")
        return self.table.read().groupBy("run_id").agg(statuses_col)

    def queue(self, runs: DataFrame, now: datetime) -> DataFrame:
        """Record new runs as queued so that their batches are not scheduled again."""
        return self._open(runs, QUEUED, "queued_at", now)

    def start(self, runs: DataFrame, now: datetime) -> DataFrame:
        """Mark new or queued runs as running. Call this before their load begins."""
        return self._open(runs, RUNNING, "started_at", now)

    def end(self, outcomes: DataFrame, now: datetime) -> DataFrame:
        """Record the ``status``, ``rows_processed`` and ``message`` of finished runs."""
        return self._append(outcomes.withColumn("ended_at", moment(now)), now)

    def fail(self, runs: DataFrame, reason: object, now: datetime) -> DataFrame:
        """End runs with an error."""
        outcome = {
            "status": F.lit(ERROR),
            "message": F.lit(str(reason) or repr(reason)),
        }
        return self.end(runs.withColumns(outcome), now)

    def abandon(self, pending_before: datetime, now: datetime) -> DataFrame:
        """Fail runs left pending by a killed process so that their batches can be rescheduled."""
        is_stale = has_status(*PENDING_STATUSES) & (
            F.col("updated_at") < moment(pending_before)
        )
        return self.fail(self.read().filter(is_stale), "abandoned while pending", now)

    def _open(
        self, runs: DataFrame, status: str, timestamp_col: str, now: datetime
    ) -> DataFrame:
        has_run_ids = (
            "run_id" in runs.columns and runs.filter("run_id IS NULL").isEmpty()
        )
        runs = conform(runs, RUNS_SCHEMA, carry=runs.columns)
        runs = runs.withColumns({"status": F.lit(status), timestamp_col: moment(now)})
        runs = runs.withColumn(
            "created_at", F.coalesce("created_at", "queued_at", "started_at")
        )
        return self._append(
            runs if has_run_ids else checkpoint(self._with_new_ids(runs)), now
        )

    def _append(self, runs: DataFrame, now: datetime) -> DataFrame:
        runs = runs.withColumn("updated_at", moment(now))
        TableSink(self.table, strategy=Strategy.APPEND).write(runs)
        return runs

    def _with_new_ids(self, runs: DataFrame) -> DataFrame:
        """Assign missing run ids above the stored maximum, interleaved across partitions.

        Hash partitioning and sorting first keeps the ids deterministic across task retries.
        """
        states = self.table.read()
        max_run_id = (
            states.agg(F.max("run_id")).first()[0] if self.table.version.folders else 0
        )
        num_partitions = runs.sparkSession.sparkContext.defaultParallelism
        key_cols = ("job_id", "batch", "request_id")
        row_index = F.monotonically_increasing_id() % _IDS_PER_TASK
        run_id = (
            (max_run_id or 0) + 1 + row_index * num_partitions + F.spark_partition_id()
        )
        sorted_df = runs.repartition(num_partitions, *key_cols).sortWithinPartitions(
            *key_cols
        )
        return sorted_df.withColumn("run_id", F.coalesce("run_id", run_id))


def _state_precedence() -> Column:
    """Rank states in lifecycle order, regardless of clock skew between scheduler and worker."""
    return (
        F.when(has_status(*TERMINAL_STATUSES), 2)
        .when(has_status(RUNNING), 1)
        .otherwise(0)
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each run.

    Including job and batch in the grouping key allows predicate pushdown on either column.
    """
    key_cols = ("job_id", "batch", "run_id")
    ordering = F.struct(_state_precedence(), "updated_at")
    latest_cols = [
        F.max_by(name, ordering).alias(name)
        for name in RUNS_SCHEMA.columns
        if name not in key_cols
    ]
    return states.groupBy(*key_cols).agg(*latest_cols).select(*RUNS_SCHEMA.columns)
