"""Check that run history tracks each run from queued through running to its final status."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from batchload import (
    INTEGER,
    PointShape,
    RunLog,
    Schema,
    Table,
    TableSink,
)
from batchload.jobs import cycles, dispatch
from batchload.jobs.period_runs import PeriodRunner
from batchload.sinks.parquet_table import Snapshot
from tests.support import assert_rows, at, get_sample_data_dir, read_sample_rows

SEEN_AT_PARTITIONED_SCHEMA = Schema(
    {"n": INTEGER}, partition_columns={"time": "seen_at"}
)


@pytest.fixture
def sample():
    return get_sample_data_dir("sf0.001")


def read_new_runs(spark, out_dir):
    run_log = RunLog(Table(spark, f"{out_dir}/tables/job_runs"))
    runs_df = run_log.read().join(run_log.statuses(), "run_id")
    return runs_df.filter(
        runs_df.run_id > max(run["run_id"] for run in read_sample_rows("job_runs"))
    )


def inject_load_failure(patch):
    def fail(*args):
        raise OSError("source offline")

    patch.setattr(PeriodRunner, "_totals", fail)


def test_run_log_rejects_mismatched_seed(spark, sample, tmp_path):
    RunLog.ensure(spark, str(tmp_path))
    with pytest.raises(ValueError, match="did not start from"):
        RunLog.ensure(spark, str(tmp_path), f"{sample}/job_runs.parquet")


def test_failed_runs_are_recorded_and_worker_continues(
    spark, sample, tmp_path, monkeypatch
):
    out_dir = str(tmp_path)

    def run_daily_rollup(day, **options):
        dispatch.run_job(
            spark, sample, "daily_rollup", f"time=2024-03-{day}", out_dir, **options
        )

    with monkeypatch.context() as patch:
        inject_load_failure(patch)
        with pytest.raises(OSError, match="offline"):
            run_daily_rollup(10)
        run_daily_rollup(11, queue=True)
        assert dispatch.work_off_queue(spark, sample, out_dir).isEmpty()
    run_daily_rollup(12, queue=True)
    assert dispatch.work_off_queue(spark, sample, out_dir).count() == 1
    assert_rows(
        read_new_runs(spark, out_dir).select("statuses", "rows_processed", "message"),
        [
            ("running,error", None, "source offline"),
            ("queued,running,error", None, "source offline"),
            (
                "queued,running,success",
                1,
                "Processed 1 input rows for worker_summaries",
            ),
        ],
    )


def test_run_job_reads_only_requested_month_partition(
    spark, sample, tmp_path, monkeypatch
):
    dispatch.run_job(spark, sample, "daily_rollup", "time=2024-03-10", str(tmp_path))
    original_read = Snapshot.read
    requested_partitions = []

    def spy_read(snapshot, partitions=None):
        if "weather" in snapshot.version.columns.names:
            requested_partitions.append(partitions)
        return original_read(snapshot, partitions)

    monkeypatch.setattr(Snapshot, "read", spy_read)
    dispatch.run_job(spark, sample, "daily_rollup", "time=2024-02-10", str(tmp_path))
    assert requested_partitions == [{"2024-02-01"}]


def test_second_catch_up_finds_no_pending_batches(spark, sample, tmp_path):
    options = {"out_dir": str(tmp_path), "first_day": date(2024, 3, 1)}
    assert not cycles.catch_up_feed_and_series(spark, sample, **options).isEmpty()
    assert cycles.catch_up_feed_and_series(spark, sample, **options).isEmpty()


def test_rollup_cycle_recovers_from_failure_after_upsert(
    spark, sample, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(cycles, "lookup_table", None)
        cycles.warehouse_rollup_cycle(spark, sample, str(tmp_path))
    rollup_df = cycles.warehouse_rollup_cycle(spark, sample, str(tmp_path))
    warehouse_df = (
        Table(spark, f"{tmp_path}/tables/dw_readings").read().dropna(subset="obs_day")
    )
    grouped = warehouse_df.groupBy(F.to_date("obs_day"), "city_name")
    assert_rows(
        rollup_df.select(F.to_date("day"), "city_name", "readings", "total"),
        grouped.agg(F.count("*"), F.sum("value_num")),
    )
