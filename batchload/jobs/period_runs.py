"""Execute runs of registered jobs by rolling up the readings in each batch's period.

Instead of launching a Spark job per run, the readings are aggregated once and joined to all runs by
period. Each run is recorded as running before its load, and as successful only after its data is
written. If a load fails, all runs in that load fail.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchload.functions.batches import time_batch_json
from batchload.functions.periods import period_length
from batchload.jobs.output import JobOutput
from batchload.operators.history import SUCCESS
from batchload.operators.joins import lookup_table
from batchload.operators.rollups import TimeRange, compute_period_totals
from batchload.plans.job import RunClock
from batchload.schema import INTEGER, TEXT, TIME, Schema, numeric
from batchload.sinks.base import INPUT_MESSAGE, Strategy
from batchload.sinks.parquet_table import Increment, Partitioning, Table
from batchload.sinks.run_log import RunLog
from batchload.sinks.table import TableSink

log = logging.getLogger(__name__)

_BATCH_COLUMNS = {"job_id": TEXT, "batch": TEXT, "batch_time": TIME}
_METRIC_COLUMNS = {"readings": INTEGER, "total": numeric(20, 1)}
WEATHER_ROLLUPS_SCHEMA = Schema({**_BATCH_COLUMNS, "weather": TEXT, **_METRIC_COLUMNS})
SUMMARIES_SCHEMA = Schema(
    {**_BATCH_COLUMNS, **_METRIC_COLUMNS}, key=("job_id", "batch_time")
)
SUMMARIES_WITH_RUN_COUNT_SCHEMA = SUMMARIES_SCHEMA.with_columns(runs=INTEGER)


@dataclass(frozen=True)
class PeriodRunner:
    """Executes runs, given as rows of ``job_id``, ``grain`` and ``batch_time``.

    ``grain`` and ``batch_time`` are null for an unbatched job, which covers all of ``readings``.
    """

    readings: DataFrame
    output: JobOutput
    history: RunLog
    load_time: datetime

    def roll_up_by_weather(self, runs: DataFrame) -> DataFrame:
        """Replace each batch's rows in ``weather_rollups``; return the runs with their results."""
        clock = RunClock(self.load_time)
        table = self._table("weather_rollups", WEATHER_ROLLUPS_SCHEMA)
        with self._running(runs, clock) as runs:
            totals = self._totals(runs, "weather")
            batches = runs.select(*_BATCH_COLUMNS, "period").distinct()
            sink = TableSink(table, strategy=Strategy.REPLACE_PARTITION)
            batch_totals = batches.join(totals, "period")
            sink.write(batch_totals, batches.select("job_id", "batch"), within=runs)

        period_counts = totals.groupBy("period").agg(
            F.count("*").alias("rows_processed"), F.sum("readings").alias("readings")
        )
        runs_with_counts = runs.drop("rows_processed").join(
            lookup_table(period_counts), "period", "left"
        )
        return self._succeed(
            runs_with_counts.fillna(0, ["rows_processed", "readings"]), table, clock
        )

    def summarise(self, runs: DataFrame) -> DataFrame:
        """Upsert one row per run into ``batch_summaries``, and return those rows."""
        clock = RunClock(self.load_time)
        table = self._table("batch_summaries", SUMMARIES_SCHEMA)
        with self._running(runs, clock) as runs:
            summaries = self._with_totals(runs)
            TableSink(table, strategy=Strategy.UPSERT, schema=SUMMARIES_SCHEMA).write(
                summaries
            )
        self._succeed(runs.withColumn("rows_processed", F.lit(1)), table, clock)
        return summaries.select("job_id", "batch_time", *_METRIC_COLUMNS)

    def summarise_and_count(self, runs: DataFrame, increment: Increment) -> None:
        """Upsert one row per batch into ``worker_summaries``, incrementing its run count.

        A failed load is recorded but not raised, so the stream continues with later requests.
        """
        clock = RunClock(self.load_time)
        table = self.worker_summaries()
        sink = TableSink(
            table,
            strategy=Strategy.UPSERT,
            schema=SUMMARIES_WITH_RUN_COUNT_SCHEMA,
            null_keys_match=True,
            accumulate={"runs": "sum"},
        )
        runs = self.history.start(_add_run_keys(runs), clock.start)
        batches = runs.groupBy(*_BATCH_COLUMNS, "grain", "period").agg(
            F.count("*").alias("runs")
        )
        try:
            sink.write(self._with_totals(batches), increment=increment)
        except Exception as error:
            # If the increment was committed, the runs have not failed; a restart completes them.
            if table.version.has_taken(increment):
                raise
            self.history.fail(runs, error, clock.now())
            log.error("the runs of increment %d failed: %s", increment.number, error)
        else:
            self._succeed(runs.withColumn("rows_processed", F.lit(1)), table, clock)

    def worker_summaries(self) -> Table:
        return self._table("worker_summaries", SUMMARIES_WITH_RUN_COUNT_SCHEMA)

    def _table(self, name: str, schema: Schema) -> Table:
        return self.output.table(
            name, schema.struct, Partitioning("batch_time", "month")
        )

    def _totals(self, runs: DataFrame, *tags: str) -> DataFrame:
        """Count and sum readings by period and tags, scanning only the time range of ``runs``."""
        all_time_based, start, end = runs.agg(
            F.bool_and(F.isnotnull("grain")),
            F.min("batch_time").cast("string"),
            F.max(F.col("batch_time") + period_length("grain")).cast("string"),
        ).first()
        readings = self.readings
        if all_time_based:
            readings = TimeRange("observed_at", start, end).select(readings)
        totals = compute_period_totals(readings, "observed_at", "value_num", tags)
        period = _period_join_key("period_start").alias("period")
        return lookup_table(
            totals.select(period, *tags, F.col("rows").alias("readings"), "total")
        )

    def _with_totals(self, runs: DataFrame) -> DataFrame:
        return runs.join(self._totals(runs), "period", "left").fillna(0, ["readings"])

    @contextmanager
    def _running(self, runs: DataFrame, clock: RunClock) -> Iterator[DataFrame]:
        """Mark ``runs`` as running and yield them; mark them as failed if the block raises."""
        runs = self.history.start(_add_run_keys(runs), clock.start)
        try:
            yield runs
        except BaseException as error:
            self.history.fail(runs, error, clock.now())
            raise

    def _succeed(self, runs: DataFrame, table: Table, clock: RunClock) -> DataFrame:
        message = F.format_string(INPUT_MESSAGE, "rows_processed", F.lit(table.name))
        outcomes = runs.withColumns({"status": F.lit(SUCCESS), "message": message})
        return self.history.end(outcomes, clock.now())


def _add_run_keys(runs: DataFrame) -> DataFrame:
    keys = {
        "batch": time_batch_json("batch_time"),
        "period": _period_join_key("batch_time"),
    }
    return runs.withColumns(keys).withColumnRenamed("requested_at", "queued_at")


def _period_join_key(start_column: str) -> Column:
    """Build a join key from the grain and period start that is non-null even for unbatched jobs."""
    return F.concat_ws(" ", "grain", F.col(start_column).cast("string"))
