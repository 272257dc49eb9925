"""Check that jobs record their runs and that reruns are idempotent."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from batchload import INTEGER, RunLog, Schema, Table, TableSink
from batchload.__main__ import main
from batchload.errors import BatchError
from batchload.jobs import dispatch, series
from tests.support import assert_rows, at, get_sample_data_dir, read_sample_rows


@pytest.fixture
def sample():
    return get_sample_data_dir("sf0.001")


def read_table(spark, out_dir, name):
    table = Table(spark, f"{out_dir}/tables/{name}")
    return (RunLog(table) if name == "job_runs" else table).read()


def test_scheduled_catch_up_leaves_no_pending_batches(spark, sample, tmp_path):
    pending_count = dispatch.scheduled_catch_up(spark, sample, str(tmp_path)).count()
    assert dispatch.scheduled_catch_up(spark, sample, str(tmp_path)).isEmpty()
    assert read_table(spark, tmp_path, "batch_summaries").count() == pending_count > 0
    run_ids = [run.run_id for run in read_table(spark, tmp_path, "job_runs").collect()]
    assert (
        len(run_ids)
        == len(set(run_ids))
        == len(read_sample_rows("job_runs")) + pending_count
    )


def test_rerun_overwrites_its_batch(spark, sample, tmp_path):
    for batch_spec in ("time=2024-03-10", '{"time": "2024-03-09T16:00:00-08:00"}'):
        (result,) = dispatch.run_job(
            spark, sample, "daily_rollup", batch_spec, str(tmp_path)
        ).collect()
    rollup_df = read_table(spark, tmp_path, "weather_rollups")
    assert rollup_df.agg(F.count("*"), F.sum("readings")).first() == result[-2:]
    new_runs_df = read_table(spark, tmp_path, "job_runs").filter(
        "message LIKE '%weather_rollups'"
    )
    expected = (
        "daily_rollup",
        '{"time":"2024-03-10 00:00:00 UTC"}',
        "success",
        result.rows_processed,
    )
    assert_rows(
        new_runs_df.select("job_id", "batch", "status", "rows_processed"),
        [expected, expected],
    )


@pytest.mark.parametrize(
    ("job_id", "text"),
    [("no_such_job", None), ("daily_rollup", "time=2024-03-10T01:00:00")],
)
def test_rejected_run_writes_nothing(spark, sample, tmp_path, job_id, text):
    with pytest.raises(BatchError):
        dispatch.run_job(spark, sample, job_id, text, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_cli_enqueues_and_processes_requests(spark, sample, tmp_path):
    common_args = ["--data", sample, "--out", str(tmp_path), "--at", "2024-03-12T20:00"]
    main(["work", *common_args])
    main(["run", "daily_rollup", "--queue", *common_args])
    main(["run", "daily_rollup", "--queue", "--batch", "time=2024-03-12", *common_args])
    (tmp_path / "queue" / "by-hand.txt").write_text(
        "a malformed line, made up for the test\n"
    )
    main(["work", *common_args])
    summaries_df = read_table(spark, tmp_path, "worker_summaries")
    assert_rows(
        summaries_df.select("batch", "runs"),
        [('{"time":"2024-03-12 00:00:00 UTC"}', 2)],
    )
    assert read_table(spark, tmp_path, "skipped_requests").count() == 1


def test_cli_calls_job_by_name(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "7.csv").write_text("attribute,value_numeric\nfog,1.5\n")
    path_args = [f"--{name}={tmp_path / name}" for name in ("inbox", "out", "save")]
    main(
        [
            "call",
            "deliveries.csv_to_csv_overwrite",
            "--batch",
            "day=2024-01-02",
            *path_args,
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "save")), [(None, "fog", None, "1.5", None)]
    )
    assert (tmp_path / "out/feeds/weather_feed/20240102").is_dir()


@pytest.mark.parametrize(
    "arguments",
    ["cleaning.no_such_job", "cleaning.zip5", "cleaning.zip5 --data . --batch a=1"],
)
def test_cli_call_rejects_unknown_job_or_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit):
        main(["call", *arguments.split()])
