"""Check that physical plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from batchload import Partitioning, Table, storage
from batchload.jobs import audits, batches, cleaning, extracts, history, rollups, series
from batchload.jobs.tables import read_table
from batchload.operators.batching import filter_to_batches, generate_time_batches
from batchload.operators.joins import lookup_table
from batchload.operators.merge import MergeRule, get_latest_per_key, upsert
from batchload.operators.rollups import with_local_day
from tests.support import at, get_physical_plan, settings

# Thresholds scaled down so that a few hundred thousand rows count as large and skewed.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(0, 150_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key",
        "xxhash64(id) AS value",
        "localtimestamp() AS time",
    )


def uses_skew_join(df):
    df.collect()
    return "skew=true" in get_physical_plan(df)


def test_batch_filters_are_pushed_down(spark, data_dir):
    readings_df = read_table(spark, data_dir, "readings")
    days_df = generate_time_batches(
        spark, "day", at("2024-03-10"), at("2024-03-12"), "day"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        for batch, end in (
            ({"day": "2024-03-10"}, "2024-03-11"),
            (days_df, "2024-03-13"),
        ):
            plan = get_physical_plan(
                filter_to_batches(readings_df, batch, {"day": "observed_at"}).select(
                    "city"
                )
            )
            assert "GreaterThanOrEqual(observed_at,2024-03-10T00:00)" in plan
            assert f"LessThan(observed_at,{end}T00:00)" in plan
            assert "ReadSchema: struct<city:string,observed_at:timestamp_ntz>" in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (cleaning.date_parse_free_form, 0),
        (cleaning.redact_secrets, 0),
        (cleaning.user_hooks, 0),
        (batches.batch_assign_time, 0),
        (extracts.sql_scan_params, 0),
        (series.series_scan, 0),
        (series.points_inferred, 1),
        (batches.batch_validate, 1),
        (history.history_runs, 1),
        (history.history_last_ended, 1),
        (rollups.rollup_by_tag, 1),
        (rollups.rollup_buckets_by_tag, 2),
        (audits.arrival_delay_percentiles, 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(spark, data_dir, job, shuffles):
    plan = get_physical_plan(job(spark, data_dir))
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles


def test_gap_filling_scans_source_once(spark, data_dir):
    assert (
        get_physical_plan(rollups.rollup_buckets_by_tag(spark, data_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_get_latest_per_key_partially_aggregates_before_shuffle(skewed):
    map_side_plan = get_physical_plan(
        get_latest_per_key(skewed, "key", "value")
    ).partition("Exchange")[2]
    assert "partial_max_by" in map_side_plan


def test_lookup_table_is_broadcast_only_below_threshold(spark, skewed):
    def build_join():
        counts_df = lookup_table(skewed.groupBy("key").count())
        return skewed.join(counts_df, "key").agg(F.max("value"), F.max("count"))

    assert "BroadcastHashJoin" in get_physical_plan(build_join())
    with settings(spark, SKEW_JOIN_CONF):
        assert uses_skew_join(build_join())


def test_upsert_uses_skew_join_for_hot_target_key(spark, skewed):
    source_df = spark.range(6000).selectExpr("id AS key", "id AS value")
    with settings(spark, SKEW_JOIN_CONF):
        assert uses_skew_join(
            upsert(skewed, source_df, MergeRule("key")).agg(F.max("value"))
        )


def test_with_local_day_uses_skew_join_even_when_grouped_by_join_key(spark, skewed):
    time_zones_df = spark.range(5000).selectExpr(
        "id AS key", "'Europe/Berlin' AS time_zone"
    )
    with settings(spark, SKEW_JOIN_CONF):
        local_day_df = with_local_day(skewed, "time", time_zones_df, "key")
        assert uses_skew_join(local_day_df.groupBy("key", "local_day").max("value"))


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    table = Table.ensure(spark, str(tmp_path), skewed.schema, Partitioning("time"))
    with settings(spark, SKEW_JOIN_CONF), table.change() as transaction:
        transaction.insert(skewed)
    assert len(table.version.folders) == 1 < len(table.read().inputFiles())


def test_scratch_folder_is_created_in_shared_folder_and_cleaned_up(spark, tmp_path):
    (tmp_path / "not-ours").touch()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "CHECKPOINT_SETTING", "tests.checkpoint.dir")
        with settings(spark, {"tests.checkpoint.dir": str(tmp_path)}):
            with storage.scratch_folder(spark) as scratch_dir:
                storage.write_and_reread(spark.range(3), scratch_dir)
                assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["not-ours"]
