"""Tests for the file ingestion jobs, using files on disk. The invalid records are synthetic."""

import json
import logging
from decimal import Decimal

import pytest

from batchload import RunLog, Table
from batchload.jobs import deliveries, series, warehouse
from batchload.jobs.output import LOAD_TIME, JobOutput
from batchload.sources.delimited import CSV_DIALECT, PIPE_DIALECT
from batchload.sources.series import read_store_series
from tests.support import assert_rows, at, make_df, write_source

DAY = at("2024-03-10")
HEADER = "id,day,city,zip_code,attribute,value_int,value_numeric,value_float,remark\n"
CSV_FILES = {
    "1.csv": HEADER + '1,2024-03-10,"A, B",007,fog,3,1.25,0.5,"two\nlines"\n',
    "2.csv": "value_numeric,attribute,id\n-1.25,rain,2\n",
    "3.csv": HEADER + '3,2024-02-30,C,,"",,,,\n',
    "4.csv": HEADER + '4,,,,,,,,say "hi"\n',
}
ORIGINAL = (
    "1|2024-03-10|a|1|1|1\n2|2024-03-10|b|2|2|2\n7|2024-03-10 08:00:00|fog|3|3|3\n"
)
CORRECTION = "7|2024-03-10 08:00:00|fog|9|9.95|9\n"


@pytest.fixture
def deliver(spark, tmp_path_factory):
    def write_and_read_inbox(files, dialect=CSV_DIALECT):
        inbox = tmp_path_factory.mktemp("inbox")
        for name, content in files.items():
            (inbox / name).write_text(content)
        return deliveries.read_inbox(spark, str(inbox), dialect)

    return write_and_read_inbox


def read_rejected_rows(spark, out_dir, table_name="refused_files"):
    return (
        Table(spark, f"{out_dir}/tables/{table_name}")
        .read()
        .select("file_id", "line_id", "reason")
    )


def test_appends_valid_files_and_reports_rejected_files(
    spark, deliver, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "batchload"):
        table = deliveries.csv_to_table_append(deliver(CSV_FILES), str(tmp_path))
    assert_rows(
        table,
        [
            (1, 1, DAY, "A, B", "fog", 3, Decimal("1.3"), 0.5, LOAD_TIME, LOAD_TIME),
            (
                2,
                2,
                None,
                None,
                "rain",
                None,
                Decimal("-1.3"),
                None,
                LOAD_TIME,
                LOAD_TIME,
            ),
        ],
    )
    assert_rows(
        read_rejected_rows(spark, tmp_path),
        [(3, 2, "bad_value"), (4, 2, "broken_quoting")],
    )
    assert "Processed 2 input rows for delivered_readings" in caplog.messages


def test_feed_append_preserves_existing_rows(deliver, tmp_path):
    deliveries.csv_to_csv_append(
        deliver({"5.csv": "remark,id\nearlier,5\n"}), str(tmp_path)
    )
    assert_rows(
        deliveries.csv_to_csv_append(deliver(CSV_FILES), str(tmp_path)),
        [
            ("5", None, None, None, "earlier"),
            ("1", "2024-03-10", "A, B", "007", "two\nlines"),
            ("2", None, None, None, None),
            ("3", "2024-02-30", "C", None, None),
        ],
    )


def test_explicit_column_names_override_header(spark, deliver, tmp_path):
    assert_rows(
        deliveries.csv_scan_named(deliver(CSV_FILES), str(tmp_path)),
        [
            (1, "1", "2024-03-10", "007", "fog", "3", "1.25", "0.5", "two\nlines"),
            (3, "3", "2024-02-30", None, "", None, None, None, None),
        ],
    )
    assert_rows(
        read_rejected_rows(spark, tmp_path),
        [(2, 1, "field_count"), (4, 2, "broken_quoting")],
    )


def test_converts_psv_to_feed_with_different_separator(spark, deliver, tmp_path):
    files = {"1.psv": '1|2024-03-10|a@b|""||"x|y"\n', "2.psv": "too|short\n"}
    feed = deliveries.psv_to_delimited_feed(deliver(files, PIPE_DIALECT), str(tmp_path))
    assert_rows(feed, [('2024-03-10@"a@b"@""@@x|y',)])
    assert_rows(read_rejected_rows(spark, tmp_path), [(2, 1, "field_count")])


LOAD_SCENARIOS = {
    "one load": [{"9.psv": ORIGINAL, "10.psv": CORRECTION}],
    "two loads": [{"9.psv": ORIGINAL}, {"10.psv": CORRECTION}],
}


@pytest.mark.parametrize("loads", LOAD_SCENARIOS.values(), ids=LOAD_SCENARIOS)
def test_upsert_prefers_latest_file_regardless_of_line_number(deliver, tmp_path, loads):
    write_source(tmp_path, "dw_readings", [{"reading_id": 7, "city_name": "kept"}])
    for files in loads:
        records = deliver(files, PIPE_DIALECT)
        table = deliveries.psv_to_table_upsert(
            records, str(tmp_path), str(tmp_path / "out")
        )
        points = deliveries.psv_to_points(records, str(tmp_path / "out"))
    assert_rows(
        table.select("reading_id", "obs_day", "city_name", "value_num"),
        [(1, DAY, None, 1), (2, DAY, None, 2), (7, DAY, "kept", 10)],
    )
    assert_rows(
        points.filter("tags = 'attribute=fog'").select("field", "number"),
        [("value_int", 9.0), ("value_numeric", 9.95), ("value_float", 9.0)],
    )


def test_corrections_require_numeric_file_names(deliver, tmp_path):
    records = deliver({"a.psv": ORIGINAL, "b.psv": CORRECTION}, PIPE_DIALECT)
    with pytest.raises(Exception, match="by number"):
        deliveries.psv_to_points(records, str(tmp_path))


def test_retries_only_failed_files(deliver, tmp_path):
    files = {
        "1.psv": ORIGINAL,
        "2.psv": "1|[NULL]|fog|1|2.5|1\n",
        "3.psv": "too|short\n",
    }
    success = "queued,running,success"
    error = "queued,running,error"
    assert_rows(
        deliveries.job_rerun_failed(deliver(files, PIPE_DIALECT), str(tmp_path)),
        [
            (1, 1, success, 3, 3, 6),
            (2, 1, error, None, 0, None),
            (2, 2, success, 1, 1, Decimal("2.5")),
            (3, 1, error, None, 0, None),
            (3, 2, error, None, 0, None),
        ],
    )


def test_flattens_series_results_to_csv_feed(spark, tmp_path):
    valid_result = {
        "name": "s",
        "tags": {"city": "A"},
        "columns": ["n", "value"],
        "values": [["1", ""]],
    }
    documents = map(
        json.dumps, [valid_result, valid_result | {"values": [["too short"]]}]
    )
    (tmp_path / "results.json").write_text("\n".join(documents))
    results = read_store_series(spark, str(tmp_path / "results.json"))
    feed = series.series_to_csv(results, str(tmp_path))
    assert_rows(feed, [("s", None, None, "A", None, "1", "")])
    assert Table(spark, f"{tmp_path}/tables/refused_results").read().count() == 1


def test_retrying_failed_append_does_not_duplicate_rows(spark, tmp_path):
    write_source(tmp_path, "dw_readings", [{"reading_id": 1}])
    table = warehouse.warehouse_table(
        JobOutput(spark, str(tmp_path / "out")), str(tmp_path)
    )
    run_log = RunLog.ensure(spark, str(tmp_path / "runs"))
    invalid_df = make_df(spark, "reading_id string", ["2"], ["three"])
    with pytest.raises(Exception, match="three"):
        warehouse.append_and_record_run(invalid_df, table, run_log)
    warehouse.append_and_record_run(
        make_df(spark, "reading_id string", ["2"], ["3"]), table, run_log
    )
    assert_rows(table.read().select("reading_id"), zip([1, 2, 3]))
    outcomes = run_log.read().select("status", "rows_processed")
    assert_rows(outcomes, [("error", None), ("success", 2)])
