from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from batchload import INTEGER, TIME, Partitioning, Schema, Table, TableSink
from batchload.errors import ConcurrentLoadError, SchemaError
from batchload.operators.merge import MergeRule, find_matched_rows
from batchload.sinks import parquet_table
from batchload.sinks.parquet_table import Increment
from tests.support import assert_rows, make_df, get_physical_plan

SCHEMA = Schema({"day": TIME, "id": INTEGER, "version": INTEGER}, key="id")
DAYS = [datetime(2024, 3, day) for day in (1, 2, 3)]


def create_populated_table(spark, table_dir):
    table = Table.ensure(spark, str(table_dir), SCHEMA.struct, Partitioning("day"))
    load(table, "insert_append", [(day, i, 0) for i, day in enumerate(DAYS)])
    return table


def load(table, strategy, rows, batch=None, increment=None, **options):
    sink = TableSink(table, strategy=strategy, schema=SCHEMA, **options)
    return sink.write(
        make_df(table.spark, SCHEMA.struct, *rows), batch or {}, increment=increment
    )


@pytest.mark.parametrize(
    ("strategy", "untouched"),
    [("insert_append", "123"), ("insert_partition", "13"), ("upsert", "23")],
)
def test_rewrites_only_changed_partitions(spark, tmp_path, strategy, untouched):
    table = create_populated_table(spark, tmp_path)
    before = table.version.folders
    load(table, strategy, [(DAYS[2], 0, 1)], {"day": DAYS[1]})
    unchanged_partitions = sorted(
        before[folder] for folder in before.keys() & table.version.folders.keys()
    )
    assert unchanged_partitions == [f"2024-03-0{day}" for day in untouched]


@pytest.mark.parametrize("names", [["the.key"], ["the.key", "a `b`", "l", "r"]])
def test_load_supports_arbitrary_column_names(spark, tmp_path, names):
    def make_keyed_df(*keys):
        return (
            make_df(spark, "n int", *zip(keys)).select(*["n"] * len(names)).toDF(*names)
        )

    table = Table.ensure(
        spark, f"{tmp_path}/a b", make_keyed_df().schema, Partitioning(names[0], None)
    )
    for strategy, keys in [
        ("upsert", (1, 2)),
        ("upsert", (2, 3)),
        ("insert_partition", ()),
    ]:
        sink = TableSink(table, strategy=strategy, schema=Schema(key=names[0]))
        sink.write(make_keyed_df(*keys), make_keyed_df(1).select(f"`{names[0]}`"))
    assert_rows(table.read(), make_keyed_df(2, 3))


@pytest.mark.parametrize(
    "batch", [{"day": DAYS[1]}, {"id": 1}], ids=["by partition", "by other"]
)
def test_read_batch_reads_only_matching_partition(spark, tmp_path, batch):
    df = create_populated_table(spark, tmp_path).read_batch(batch)
    assert_rows(df, [(DAYS[1], 1, 0)])
    assert len(df.inputFiles()) == 1


@pytest.mark.parametrize("name", ["zoned", "absent"])
def test_daily_partitioning_requires_timestamp_ntz_column(spark, tmp_path, name):
    with pytest.raises(SchemaError):
        Table.ensure(
            spark,
            str(tmp_path),
            Schema({"zoned": "timestamp"}).struct,
            Partitioning(name),
        )


def test_readers_have_snapshot_isolation(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    snapshot_df = table.read()
    load(Table(spark, str(tmp_path)), "insert_table", [(None, 9, 9)])
    assert snapshot_df.count() == 3
    assert_rows(table.read(), [(None, 9, 9)])
    assert len(table.unused_folders()) == 1


def test_loads_do_not_modify_seed_data(spark, tmp_path):
    seed_path = str(tmp_path / "source")
    make_df(spark, SCHEMA.struct, (DAYS[0], 1, 0), (DAYS[1], 2, 0)).write.parquet(
        seed_path
    )
    table = Table.ensure(
        spark, str(tmp_path / "t"), SCHEMA.struct, Partitioning("day"), seed_path
    )
    load(table, "insert_append", [(DAYS[2], 3, 0)])
    load(table, "insert_partition", [], {"day": DAYS[0]})
    assert_rows(table.read(), [(DAYS[1], 2, 0), (DAYS[2], 3, 0)])
    assert spark.read.parquet(seed_path).count() == 2


def test_interrupted_transaction_leaves_no_orphan_files(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    files_before = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(KeyboardInterrupt), table.change() as transaction:
        transaction.drop()
        transaction.insert(transaction.read())
        raise KeyboardInterrupt
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert table.read().count() == 3


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    df = spark.range(0, 60_000, 1, 2).mapInArrow(fail_on_first_attempt, "id bigint")
    table = Table.ensure(spark, str(tmp_path), df.schema)
    assert TableSink(table, strategy="insert_append").write(df).rows_processed == 60_000
    assert table.read().selectExpr("count(*)", "count(DISTINCT id)").first() == (
        60_000,
        60_000,
    )


def test_conflicting_commit_raises_concurrent_load_error(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    with pytest.raises(ConcurrentLoadError), table.change() as transaction:
        transaction.drop()
        load(Table(spark, str(tmp_path)), "insert_append", [(None, 9, 9)])
    assert table.read().count() == 4


def test_increment_is_applied_exactly_once(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    for stream_id, batch_id in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        load(
            table,
            "insert_append",
            [(None, 9, 9)],
            increment=Increment(stream_id, batch_id),
        )
    assert table.read().filter("id = 9").count() == 3


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    load(table, "insert_append", [(DAYS[0], 9, 9)])
    before = table.version.folders
    expected_df = table.read()
    table.compact()
    assert (
        len(table.version.folders),
        len(before.keys() & table.version.folders.keys()),
    ) == (3, 2)
    assert_rows(table.read(), expected_df)


@pytest.mark.parametrize(
    "partitioning", [Partitioning("day"), None], ids=["by day", "whole"]
)
def test_small_appends_are_auto_compacted(spark, tmp_path, partitioning):
    table = Table.ensure(spark, str(tmp_path), SCHEMA.struct, partitioning)
    rows = [(DAYS[0], i, 0) for i in range(5)]
    for batch_id, row in [*enumerate(rows), (4, rows[4])]:
        load(
            table,
            "insert_append",
            [row],
            increment=Increment("s", batch_id),
            max_small_folders=2,
        )
        assert len(table.version.folders) <= 2
    assert table.version.number == len(rows)
    assert_rows(table.read(), rows)


def test_compaction_skips_large_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet_table, "SMALL_FOLDER_BYTES", 10_000)
    table = Table.ensure(spark, str(tmp_path), SCHEMA.struct)
    load(table, "insert_append", [(DAYS[0], i, i) for i in range(5_000)])
    large_folders = set(table.version.folders)
    for key in (-1, -2):
        load(table, "insert_append", [(DAYS[0], key, 0)], max_small_folders=1)
    assert (
        large_folders < set(table.version.folders) and len(table.version.folders) == 2
    )
    assert table.read().count() == 5_002


def test_partitions_of_returns_only_existing_partitions(spark, tmp_path):
    table = Table.ensure(spark, str(tmp_path), SCHEMA.struct, Partitioning("id", None))
    load(table, "insert_append", [(DAYS[0], i, 0) for i in range(3)])
    assert parquet_table.Snapshot(table).partitions_of(spark.range(1, 5_000)) == {
        "1",
        "2",
    }


_CHANGE_STRATEGY = st.tuples(st.sampled_from([*DAYS, None]), st.integers(0, 4))


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(_CHANGE_STRATEGY, min_size=9, max_size=9), st.permutations(range(9)))
def test_versioned_upserts_are_order_independent(
    spark, tmp_path_factory, changes, versions
):
    rows = [(day, key, version) for (day, key), version in zip(changes, versions)]
    table = Table.ensure(
        spark, str(tmp_path_factory.mktemp("t")), SCHEMA.struct, Partitioning("day")
    )
    for batch_rows in (rows[:4], rows[3:], rows[:2]):
        load(table, "upsert", batch_rows, order_by="version", keep_newer=True)
    latest_by_key = {row[1]: row for row in sorted(rows, key=lambda row: row[2])}
    assert_rows(table.read(), latest_by_key.values())


def test_partition_filter_prunes_partitions(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    load(table, "insert_append", [(DAYS[1], 7, 0), (None, 8, 0)])
    df = table.read_partitioned("on").filter("`on` = '2024-03-02'").select("id")
    assert_rows(df, [(1,), (7,)])
    assert "= 2024-03-02" in get_physical_plan(df).partition("PartitionFilters")[2]
    assert table.read_partitioned().count() == 5


def test_find_matched_rows_pushes_down_key_range(spark, tmp_path):
    source_df = make_df(spark, "id bigint", (1,), (5,), (None,))
    matched_df = find_matched_rows(
        create_populated_table(spark, tmp_path).read(), source_df, MergeRule("id")
    )
    assert "GreaterThanOrEqual(id,1), LessThanOrEqual(id,5)" in get_physical_plan(
        matched_df
    )
    assert_rows(matched_df, [(DAYS[1], 1, 0)])


def test_declared_columns_override_reflected_schema(spark, tmp_path):
    df = make_df(spark, "id bigint, amount double", (1, 2.5))
    table = Table.ensure(spark, str(tmp_path), df.schema)
    integer_schema = Schema({"amount": INTEGER})
    TableSink(
        table, strategy="insert_append", schema=integer_schema, reflect=True
    ).write(df)
    assert_rows(table.read(), [(1, 3.0)])
