import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from batchload import (
    FLOAT,
    INTEGER,
    TEXT,
    TIME,
    LineProtocolSink,
    PointShape,
    Schema,
    SeriesSink,
    numeric,
)
from batchload.errors import DuplicateKeyError
from batchload.operators.points import cells_to_points, to_epoch_nanoseconds, to_points
from batchload.sinks.points import open_series_table
from batchload.sources.series import (
    RESULT_COLUMNS,
    flatten,
    flatten_entries,
    read_results,
    read_store_series,
    refused_results,
)
from tests.support import assert_evaluates_to, assert_rows, at, make_df

NOON = at("2024-03-10 12:00")
LOAD_TIME = at("2024-03-16")


def collect_points(points_df):
    return [(row.point_time, row.tags, row["values"]) for row in points_df.collect()]


def test_flattens_valid_results_and_rejects_malformed_ones(spark, tmp_path):
    tags = [("city", "a"), ("n", "tag"), None, (None, "x"), ("city", "b")]
    documents_df = make_df(
        spark,
        RESULT_COLUMNS,
        (1, "s", tags, ["n", None, "n"], [["1", "2", "3"], ["4", "5", None]]),
        (2, "tags only", tags, ["n", "value"], None),
        (3, "no tuples", tags, ["n"], []),
        (4, "short tuple", tags, ["n", "value"], [["1", "2"], ["3"]]),
        (5, "null tuple", None, None, [[], None]),
    )
    documents_df.write.json(str(tmp_path / "results"))
    results_df = read_results(spark, str(tmp_path / "results"))
    assert_rows(
        flatten_entries(results_df),
        [
            (1, 1, "city", "b"),
            (1, 1, "n", "3"),
            (1, 2, "city", "b"),
            (1, 2, "n", None),
            (2, 0, "city", "b"),
            (2, 0, "n", "tag"),
        ],
    )
    assert_rows(
        refused_results(results_df),
        [(4, "short tuple", 2, 1, 2), (5, "null tuple", 2, None, 0)],
    )


def test_read_store_series_parses_native_json_format(spark, tmp_path):
    document = {
        "name": "wind",
        "tags": {"mast": "m1"},
        "columns": ["sum"],
        "values": [[2.5], [None]],
    }
    (tmp_path / "wind.json").write_text(json.dumps(document))
    df = flatten(read_store_series(spark, str(tmp_path)), ["mast", "sum", "absent"])
    assert_rows(
        df.drop("result_id"),
        [("wind", 1, "m1", "2.5", None), ("wind", 2, "m1", None, None)],
    )


def test_infers_tag_or_value_per_cell_for_undeclared_columns(spark):
    df = make_df(
        spark,
        "time string, `Sky colour` string, `air.temp!` string",
        ("2024-03-10T12:00:00Z", "Light  Grey", "6.5"),
        ("2024-03-10T13:00:00+01:00", "7", "1e1"),
        (None, " ", None),
    )
    assert collect_points(to_points(df, PointShape("s"), LOAD_TIME)) == [
        (NOON, {"sky_colour": "light grey"}, {"air_temp": 6.5}),
        (NOON, {}, {"air_temp": 10.0, "sky_colour": 7.0}),
        (LOAD_TIME, {"air_temp": "[empty]", "sky_colour": ""}, {"value": 1.0}),
    ]


def test_declared_types_determine_tag_or_value(spark):
    schema = Schema({"built": TIME, "n": TEXT, "depth": FLOAT})
    shape = PointShape(
        "s", schema, time_column="seen", empty_tag="null", date_format="MM/dd/yy"
    )
    df = make_df(
        spark,
        "seen timestamp_ntz, built string, n int, depth string, `N!` int",
        (NOON, "2024-01-11T23:00:50-08:00", 2, "3", 5),
        (NOON, None, None, "NaN", None),
    )
    assert collect_points(to_points(df, shape)) == [
        (NOON, {"built": "01/12/24", "n": "2"}, {"depth": 3.0, "n": 5.0}),
        (NOON, {"built": "null", "n": "null"}, {"value": 1.0}),
    ]


def test_converts_cells_to_points(spark):
    cells = [
        ("Wind speed", "1"),
        ("a", "1"),
        ("wind-speed", "2"),
        (None, "3"),
        None,
        ("a", "X"),
    ]
    df = make_df(
        spark,
        "cells array<struct<name: string, text: string>>",
        ([*cells, ("time", "2024-03-10T12:00:00Z"), ("Time", None)],),
        (None,),
        ([("time", None)],),
        ([("time", "2024-03-10")],),
    )
    assert collect_points(cells_to_points(df, "cells", PointShape("s"), LOAD_TIME)) == [
        (NOON, {"a": "x", "time": "[empty]"}, {"wind_speed": 2.0}),
        (LOAD_TIME, {}, {"value": 1.0}),
    ]


def test_series_name_is_required():
    with pytest.raises(ValueError, match="series name"):
        PointShape("")


def test_to_epoch_nanoseconds_handles_int64_bounds(spark):
    cases = {
        at("2024-03-10 02:30:00.000123"): 1710037800000123000,
        at("2262-04-11 23:47:16.854775"): 9223372036854775000,
        at("2262-04-11 23:47:16.854776"): None,
        at("1677-09-21 00:12:43.145225"): -9223372036854775000,
        at("1677-09-21 00:12:43.145224"): None,
    }
    assert_evaluates_to(spark, to_epoch_nanoseconds(F.col("x")), cases, "timestamp_ntz")


def test_series_upsert_replaces_entire_point(spark, tmp_path):
    sink = SeriesSink(open_series_table(spark, str(tmp_path)), PointShape("s"))
    sink.write(
        make_df(
            spark,
            "time timestamp_ntz, city string, a int",
            (NOON, "X", 1),
            (NOON, "y", 2),
        )
    )
    updates_df = make_df(
        spark, "time timestamp_ntz, city string, b int", (NOON, " x ", 3)
    )
    sink.write(updates_df)
    assert_rows(
        sink.read(),
        [
            ("s", NOON, {"city": "x"}, {"b": 3.0}),
            ("s", NOON, {"city": "y"}, {"a": 2.0}),
        ],
    )
    with pytest.raises(DuplicateKeyError):
        sink.write(updates_df.union(updates_df))


def test_series_sink_preserves_edge_case_tags(spark, tmp_path):
    sink = SeriesSink(open_series_table(spark, str(tmp_path)), PointShape("s"))
    cells = [("1", "2"), (" ", "2"), ("x\nb\ty", "2"), ("x", "y")]
    schema = "time timestamp_ntz, `?` string, b string"
    sink.write(make_df(spark, schema, *((NOON, *pair) for pair in cells)))
    expected_tags = [{}, {"": ""}, {"": "x b y"}, {"": "x", "b": "y"}]
    assert_rows(sink.read().select("tags"), zip(expected_tags))


def test_line_protocol_escapes_tags_and_preserves_precision(spark, tmp_path):
    schema = Schema({"city": TEXT, "count": INTEGER, "depth": numeric(10, 1)})
    sink = LineProtocolSink(str(tmp_path), PointShape("wind speed", schema))
    df = make_df(
        spark,
        "time timestamp_ntz, city string, count bigint, depth decimal(10, 1)",
        (at("1970-01-01 00:00:01"), "A, b=c", 2**62 + 1, Decimal("-0.5")),
        (at("1970-01-01"), " ", None, None),
        (None, "skipped", 1, None),
        (at("9999-01-01"), "skipped", 1, None),
    )
    assert sink.write(df).message == f"Wrote 2 lines to {tmp_path} and skipped 2 rows"
    assert_rows(
        sink.read(spark),
        [
            (
                r"wind\ speed,city=a\,\ b\=c count=4611686018427387905.0,depth=-0.5 1000000000",
            ),
            (r"wind\ speed value=1.0 0",),
        ],
    )
