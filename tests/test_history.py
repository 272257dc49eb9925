import random
from datetime import timedelta

import numpy as np
import pytest

from batchload.jobs.history import run_time_model
from batchload.jobs.tables import SOURCE_TABLE_SCHEMAS
from batchload.operators.history import build_run_history, get_last_ended_runs
from batchload.operators.lineage import compute_reload_order
from tests.support import (
    assert_rows,
    at,
    connect_duckdb,
    make_df,
    get_sample_data_dir,
    write_source,
)


def timestamp_at_second(seconds):
    return at("2024-03-10") + timedelta(seconds=seconds)


def test_build_run_history_aggregates_events_per_run(spark):
    events = [
        (1, 1, "job", "{}", "queued", timestamp_at_second(1), None, None),
        (3, 1, "job", "{}", "error", timestamp_at_second(2), 7, "boom"),
        (3, 1, "job", "{}", "error", timestamp_at_second(2), 7, "boom"),
        (
            2,
            1,
            "job",
            "{}",
            "success",
            timestamp_at_second(2),
            5,
            "tied, but sent earlier",
        ),
        (0, 1, "job", "{}", "running", timestamp_at_second(3), None, None),
        (4, 2, "job", "{}", "Success", timestamp_at_second(4), 9, "not a status"),
    ]
    runs_df = build_run_history(
        make_df(spark, SOURCE_TABLE_SCHEMAS["run_events"], *events)
    ).drop("job_id", "batch")
    assert_rows(
        runs_df,
        [
            (
                1,
                "running",
                timestamp_at_second(1),
                timestamp_at_second(3),
                timestamp_at_second(1),
                timestamp_at_second(3),
                timestamp_at_second(2),
                None,
                "boom",
            ),
            (
                2,
                "Success",
                timestamp_at_second(4),
                timestamp_at_second(4),
                None,
                None,
                None,
                None,
                None,
            ),
        ],
    )


def test_get_last_ended_runs_handles_ties_and_null_end_times(spark):
    runs_df = make_df(
        spark,
        "job_id string, batch string, run_id int, status string, ended_at timestamp_ntz",
        ("tied", "{}", 1, "success", timestamp_at_second(1)),
        ("tied", "{}", 2, "error", timestamp_at_second(1)),
        ("tied", "{}", 3, "success", None),
        ("tied", "{}", 4, "running", timestamp_at_second(9)),
        ("untimed", "{}", 5, "error", None),
        ("open", "{}", 6, "queued", None),
    )
    assert_rows(
        get_last_ended_runs(runs_df).select("job_id", "run_id"),
        [("tied", 2), ("untimed", 5)],
    )


def test_reload_order_matches_naive_upstream_traversal(spark):
    rng = random.Random(5)
    upstream = {f"chain{n}": f"chain{n - 1}" for n in range(300)}
    upstream |= {f"loop{n}": f"loop{(n + 1) % 5}" for n in range(5)}
    upstream |= {"self": "self", "lone": None}
    for i in range(300):
        upstream[f"leaf{i}"] = rng.choice(list(upstream))

    def traverse_upstream(job_id):
        current = job_id
        for depth in range(len(upstream)):
            if upstream[current] not in upstream:
                return job_id, current, depth, False
            current = upstream[current]
        return job_id, None, None, True

    jobs_df = make_df(spark, "job_id string, upstream_job_id string", *upstream.items())
    assert_rows(compute_reload_order(jobs_df), map(traverse_upstream, upstream))


def compute_model_and_baseline_errors(spark, data_dir):
    """Return the holdout log-scale MAE of the model and of a log-log least-squares baseline."""
    with connect_duckdb(data_dir) as connection:
        runs_pdf = connection.sql(
            """
            SELECT run_id, started_at < '2024-03-14' AS trains, ln(1 + rows_processed) AS size,
                ln(1 + epoch(ended_at - started_at)) AS time
            FROM job_runs
            WHERE status = 'success' AND rows_processed >= 0 AND ended_at >= started_at"""
        ).df()
    train_pdf = runs_pdf[runs_pdf["trains"]]
    holdout_pdf = runs_pdf[~runs_pdf["trains"]]
    coefficients = np.polyfit(train_pdf["size"], train_pdf["time"], 1)
    baseline_error = np.abs(
        np.polyval(coefficients, holdout_pdf["size"]) - holdout_pdf["time"]
    ).mean()

    predictions_pdf = run_time_model(spark, data_dir).toPandas()
    assert sorted(predictions_pdf["run_id"]) == sorted(holdout_pdf["run_id"])
    errors = np.abs(
        np.log1p(predictions_pdf["predicted_secs"])
        - np.log1p(predictions_pdf["actual_secs"])
    )
    return errors.mean(), baseline_error


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_run_time_model_outperforms_linear_baseline(spark, scale):
    model_error, baseline_error = compute_model_and_baseline_errors(
        spark, get_sample_data_dir(scale)
    )
    assert model_error < baseline_error


def make_successful_run(day, job_id, row_count, duration_secs):
    started_at = at(f"2024-03-{day}")
    timestamps = {
        "started_at": started_at,
        "ended_at": started_at + timedelta(seconds=duration_secs),
    }
    return {
        "job_id": job_id,
        "status": "success",
        "rows_processed": row_count,
        **timestamps,
    }


def test_run_time_model_does_not_overfit_identical_jobs(spark, tmp_path):
    rng, runs = random.Random(2), []
    for run_id in range(4000):
        row_count = rng.randrange(100, 100_000)
        duration_secs = row_count**0.5 * rng.lognormvariate(0, 1)
        run = make_successful_run(
            rng.choice([10, 15]), f"job{run_id % 1000}", row_count, duration_secs
        )
        runs.append(run | {"run_id": run_id})
    write_source(tmp_path, "job_runs", runs)
    model_error, baseline_error = compute_model_and_baseline_errors(
        spark, str(tmp_path)
    )
    assert model_error < baseline_error + 0.005


@pytest.mark.parametrize(
    ("training", "predicted"),
    [
        ([], []),
        ([(5, 9)], [9, 9]),
        ([(5, 3), (5, 15)], [7, 7]),
        ([(5, 9), (-1, 1), (5, -1)], [9, 9]),
    ],
    ids=["no runs", "one run", "one size", "unusable runs"],
)
def test_run_time_model_handles_minimal_training_data(
    spark, tmp_path, training, predicted
):
    holdout_runs = [
        make_successful_run(15, "job", 0, 1),
        make_successful_run(15, "unseen", 2**63 - 1, 1),
    ]
    write_source(
        tmp_path,
        "job_runs",
        [make_successful_run(10, "job", *run) for run in training] + holdout_runs,
    )
    actual = [
        row.predicted_secs for row in run_time_model(spark, str(tmp_path)).collect()
    ]
    assert actual == pytest.approx(predicted)
