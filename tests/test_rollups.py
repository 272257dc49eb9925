import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from batchload.jobs.audits import arrival_delay_percentiles
from batchload.jobs.rollups import rollup_distinct_approx
from batchload.operators.rollups import (
    TimeRange,
    aggregate_by_tags,
    aggregate_by_calendar_grain,
    aggregate_by_time_bucket,
)
from tests.support import (
    assert_rows,
    at,
    connect_duckdb,
    make_df,
    get_sample_data_dir,
    write_source,
)

START = at("2024-03-10 01:59")
TIME_RANGE = TimeRange("time", START, at("2024-03-10 02:01:30"))
MINUTE = timedelta(minutes=1)
VISITS_SCHEMA = "time timestamp_ntz, tag string, value int, member string"


@pytest.fixture
def points(spark):
    offsets = [
        (-1, "red", 100),
        (0, "red", 1),
        (60, "red", 2),
        (119, None, 3),
        (150, "late", 100),
    ]
    rows = [
        (START + timedelta(seconds=secs), tag, value) for secs, tag, value in offsets
    ]
    return make_df(
        spark, "time timestamp_ntz, tag string, value int", *rows, (None, "red", 100)
    )


def test_empty_buckets_have_zero_count_and_null_sum(points):
    buckets_df = aggregate_by_time_bucket(
        points, TIME_RANGE, MINUTE, n=F.count("value"), total=F.sum("value")
    )
    assert_rows(
        buckets_df,
        [(START, 1, 1), (START + MINUTE, 2, 5), (START + 2 * MINUTE, 0, None)],
    )


def test_bucket_alignment_is_independent_of_range_start(points):
    buckets_df = aggregate_by_time_bucket(
        points, TIME_RANGE, timedelta(hours=1), total=F.sum("value")
    )
    assert_rows(buckets_df, [(at("2024-03-10 01:00"), 1), (at("2024-03-10 02:00"), 5)])


def test_buckets_are_gap_filled_for_every_tag_in_range(points):
    buckets_df = aggregate_by_time_bucket(
        points, TIME_RANGE, timedelta(milliseconds=10), ["tag"], n=F.count("*")
    )
    per_tag_df = buckets_df.groupBy("tag").agg(
        F.count_distinct("bucket_start"), F.count("*"), F.sum("n")
    )
    assert_rows(per_tag_df, [("red", 15_000, 15_000, 2), (None, 15_000, 15_000, 1)])


def test_aggregate_by_tags_uses_range_start_as_timestamp(points):
    assert_rows(
        aggregate_by_tags(points, TIME_RANGE, ["tag"], total=F.sum("value")),
        [("red", START, 3), (None, START, 3)],
    )


def get_operator_row_counts(plan):
    """Yield the output row count of each operator that reports one in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from get_operator_row_counts(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from get_operator_row_counts(plan.plan())
    elif plan.metrics().contains("numOutputRows"):
        yield plan.metrics().apply("numOutputRows").value()
    for i in range(plan.children().size()):
        yield from get_operator_row_counts(plan.children().apply(i))


def test_calendar_rollup_does_not_explode_members_per_grain(spark):
    visits = [(START, "red", 1, str(i)) for i in range(1_000)]
    rollup_df = aggregate_by_calendar_grain(
        make_df(spark, VISITS_SCHEMA, *visits), "time", ["tag"], "value", "member"
    )
    assert [row.members for row in rollup_df.collect()] == [1_000] * 5
    assert max(
        get_operator_row_counts(rollup_df._jdf.queryExecution().executedPlan())
    ) == len(visits)


def test_calendar_rollup_counts_distinct_members_per_period_and_tag(spark):
    visits = [
        ("2023-12-31 23:59", "red", 1, "a"),
        ("2024-01-01 00:00", "red", 2, "a"),
        ("2024-01-01 00:00", "red", 2, "a"),
        ("2024-01-01 00:30", "red", None, "b"),
        ("2024-01-01 05:00", "red", 5, "a"),
        ("2024-03-10 02:30", "red", 7, "a"),
        ("2024-04-01 00:00", "red", 9, None),
        ("2024-03-10 02:30", None, None, "a"),
    ]
    expected = [
        ("hour", "2023-12-31 23:00", "red", 1, 1, 1.0, 1),
        ("hour", "2024-01-01 00:00", "red", 3, 4, 2.0, 2),
        ("hour", "2024-01-01 05:00", "red", 1, 5, 5.0, 1),
        ("hour", "2024-03-10 02:00", "red", 1, 7, 7.0, 1),
        ("hour", "2024-04-01 00:00", "red", 1, 9, 9.0, 0),
        ("day", "2023-12-31", "red", 1, 1, 1.0, 1),
        ("day", "2024-01-01", "red", 4, 9, 3.0, 2),
        ("day", "2024-03-10", "red", 1, 7, 7.0, 1),
        ("day", "2024-04-01", "red", 1, 9, 9.0, 0),
        ("month", "2023-12-01", "red", 1, 1, 1.0, 1),
        ("month", "2024-01-01", "red", 4, 9, 3.0, 2),
        ("month", "2024-03-01", "red", 1, 7, 7.0, 1),
        ("month", "2024-04-01", "red", 1, 9, 9.0, 0),
        ("quarter", "2023-10-01", "red", 1, 1, 1.0, 1),
        ("quarter", "2024-01-01", "red", 5, 16, 4.0, 2),
        ("quarter", "2024-04-01", "red", 1, 9, 9.0, 0),
        ("year", "2023-01-01", "red", 1, 1, 1.0, 1),
        ("year", "2024-01-01", "red", 6, 25, 5.0, 2),
        ("hour", "2024-03-10 02:00", None, 1, None, None, 1),
        ("day", "2024-03-10", None, 1, None, None, 1),
        ("month", "2024-03-01", None, 1, None, None, 1),
        ("quarter", "2024-01-01", None, 1, None, None, 1),
        ("year", "2024-01-01", None, 1, None, None, 1),
    ]
    visits_df = make_df(
        spark, VISITS_SCHEMA, *((at(time), *rest) for time, *rest in visits)
    )
    assert_rows(
        aggregate_by_calendar_grain(visits_df, "time", ["tag"], "value", "member"),
        [(grain, at(start), *rest) for grain, start, *rest in expected],
    )


@pytest.fixture(scope="module", params=["sample", "crowded"])
def readings_dir(request, spark, tmp_path_factory):
    """Return the path to the sample data, or to data with groups too large for exact estimates."""
    if request.param == "sample":
        return get_sample_data_dir("sf0.01")
    rng = random.Random(3)
    data_dir = tmp_path_factory.mktemp("crowded")
    rows = []
    for i in range(90_000):
        observed_at = at("2024-03-30") + timedelta(days=i % 4)
        rows.append(
            {
                "station_id": rng.randrange(40_000),
                "city": "Velmora" if i % 7 else None,
                "observed_at": observed_at,
                "received_at": observed_at
                + timedelta(seconds=rng.lognormvariate(4, 2) - 9),
            }
        )
    singleton_row = {
        "city": "lone",
        "weather": "fog",
        "observed_at": START,
        "received_at": START,
    }
    write_source(
        data_dir,
        "readings",
        [*rows, singleton_row, {"city": "untimed", "received_at": START}],
    )
    return str(data_dir)


def test_approx_distinct_station_count_is_within_tolerance(spark, readings_dir):
    with connect_duckdb(readings_dir) as connection:
        exact_counts = connection.sql("""
            SELECT grain, CAST(date_trunc(grain, observed_at) AS TIMESTAMP), weather, count(*),
                count(DISTINCT station_id)
            FROM (SELECT *, unnest(['day', 'month', 'quarter']) AS grain FROM readings)
            WHERE observed_at IS NOT NULL GROUP BY ALL""").fetchall()
    estimates = {
        row[:4]: row.stations
        for row in rollup_distinct_approx(spark, readings_dir).collect()
    }
    assert estimates.keys() == {row[:4] for row in exact_counts}
    for *group_key, station_count in exact_counts:
        assert estimates[tuple(group_key)] == pytest.approx(station_count, rel=0.03)


def test_sketches_are_merged_across_loads(spark, tmp_path):
    for day, station_ids in (
        ("2024-03-01", [1, 2]),
        ("2024-03-02", [9]),
        ("2024-03-02", [2, 3]),
    ):
        data_dir = tmp_path / f"{day}-{len(station_ids)}"
        write_source(
            data_dir,
            "readings",
            [{"station_id": n, "observed_at": at(day)} for n in station_ids],
        )
        rollup_df = rollup_distinct_approx(
            spark, str(data_dir), str(tmp_path / "out"), {"day": day}
        )
    assert_rows(
        rollup_df.filter("grain = 'month'").select("readings", "stations"), [(4, 3)]
    )


def test_delay_percentiles_are_within_rank_error(spark, readings_dir):
    with connect_duckdb(readings_dir) as connection:
        query = """
            SELECT city, list_sort(list((epoch_us(received_at) - epoch_us(observed_at)) / 1e6))
            FROM readings WHERE observed_at IS NOT NULL GROUP BY city"""
        delays_by_city = dict(connection.sql(query).fetchall())
    for city, count, *estimates in arrival_delay_percentiles(
        spark, readings_dir
    ).collect():
        delays = delays_by_city.pop(city)
        assert count == len(delays)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * count), count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]
    assert not delays_by_city
