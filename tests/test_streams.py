"""Check that streaming results match batch results across micro-batch splits and restarts."""

import os
import random
import time

import pytest

from batchload import RunLog, Table, TableSink
from batchload.jobs import (
    deliveries,
    dispatch,
    dispatch_sql,
    streams,
    streams_sql,
    tables,
)
from batchload.streaming.increments import (
    create_file_stream_reader,
    start_incremental_load,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_sample_rows,
    write_source,
)

# Maps each streaming job to its source table, target table and expected-result SQL.
STREAMS = {
    streams.stream_upsert: (
        "reading_changes",
        "current_readings",
        streams_sql.CURRENT_READINGS_SQL,
    ),
    streams.stream_append: (
        "readings",
        "arrived_readings",
        streams_sql.INGESTED_READINGS_SQL,
    ),
    streams.stream_rollup: ("readings", "city_hours", streams_sql.CITY_HOURS_SQL),
    streams.stream_points: (
        "reading_changes",
        "correction_points",
        streams_sql.CORRECTION_POINTS_SQL,
    ),
    streams.stream_history: ("run_events", "run_states", streams_sql.RUN_STATES_SQL),
    dispatch.worker_queue_stream: (
        "load_requests",
        "worker_summaries",
        dispatch_sql.WORKER_SUMMARIES_SQL,
    ),
}


def run_and_crash_after_publish(monkeypatch, table_name, run_job):
    """Crash ``run_job`` after it commits to the table but before Spark commits the checkpoint."""
    original_publish = Table._publish

    def publish_and_crash(table, version):
        original_publish(table, version)
        if table.name == table_name and version.number > 0:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Table, "_publish", publish_and_crash)
        run_job()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_recovers_from_crash_with_out_of_order_and_duplicate_input(
    spark, tmp_path, monkeypatch, job
):
    source_table, target_table, expected_sql = STREAMS[job]
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    for name in {"readings", "dw_readings", "job_runs", "job_defs"} - {source_table}:
        write_source(data_dir, name, read_sample_rows(name))
    rows = read_sample_rows(source_table)[-600:]
    random.Random(1).shuffle(rows)
    third = len(rows) // 3

    write_source(data_dir, source_table, rows[: 2 * third])
    job(spark, str(data_dir), out_dir)
    write_source(data_dir, source_table, rows[third:])
    run_and_crash_after_publish(
        monkeypatch, target_table, lambda: job(spark, str(data_dir), out_dir)
    )
    result_df = job(spark, str(data_dir), out_dir)

    assert_matches_sql(result_df, expected_sql, str(data_dir))
    if job is dispatch.worker_queue_stream:
        runs_df = (
            RunLog(Table(spark, f"{out_dir}/tables/job_runs"))
            .read()
            .dropna(subset="request_id")
        )
        assert_rows(runs_df.select("status").distinct(), [("success",)])
        assert_rows(
            runs_df.groupBy("job_id").count(), result_df.groupBy("job_id").sum("runs")
        )


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_INCREMENT_BYTES_PER_CORE", 1)
    result_df = streams.stream_upsert(spark, data_dir, str(tmp_path))
    assert_matches_sql(result_df, streams_sql.CURRENT_READINGS_SQL, data_dir)
    assert Table(spark, f"{tmp_path}/tables/current_readings").version.number == 2


def test_running_stream_ingests_files_with_old_modification_times(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    lines_df = create_file_stream_reader(spark).text(str(inbox))
    sink = TableSink(
        Table.ensure(spark, str(tmp_path / "t"), lines_df.schema),
        strategy="insert_append",
    )

    def write_micro_batch(batch_df, increment):
        # Splitting skewed keys and partitions requires AQE inside micro-batches too.
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        sink.write(batch_df, increment=increment)

    query = start_incremental_load(
        lines_df,
        str(tmp_path / "progress"),
        write_micro_batch,
        every="100 milliseconds",
    )
    try:
        for name, mtime in (("new", time.time()), ("old", time.time() - 30 * 86400)):
            (tmp_path / name).write_text(name)
            os.utime(tmp_path / name, (mtime, mtime))
            (tmp_path / name).rename(inbox / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(sink.table.read(), [("new",), ("old",)])


def test_files_load_exactly_once_and_rejected_files_do_not_block_stream(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    inbox.mkdir()

    def run_job():
        return deliveries.stream_feed_files(spark, str(inbox), out_dir)

    # The invalid record is synthetic test data.
    (inbox / "1.psv").write_text("1|2024-03-10|fog|1|1|1\n2|2024-02-30|fog|1|1|1\n")
    assert run_job().isEmpty()
    (inbox / "2.psv").write_text('3|2024-03-10|"rain\nthen fog"|[NULL]|""|1\n')
    (inbox / "3.psv").write_text("too|short\n")
    run_and_crash_after_publish(monkeypatch, "feed_readings", run_job)

    assert_rows(
        run_job().select("file_id", "id", "condition"), [(2, 3, "rain\nthen fog")]
    )
    assert_rows(
        Table(spark, f"{out_dir}/tables/refused_files").read().drop("reported_at"),
        [(1, 2, "bad_value", "day", 1), (3, 1, "field_count", None, 1)],
    )
