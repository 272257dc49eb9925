from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from batchload import INTEGER, TEXT, TIME, Schema, numeric
from batchload.errors import SchemaError
from batchload.functions.text import zip5
from batchload.operators.cleaning import sentinels_to_null
from batchload.operators.conform import (
    cast_columns,
    conform,
    rename_columns,
    with_audit_columns,
)
from batchload.sources.query import run_query
from batchload.sources.rows import from_dicts, pivot_cells
from tests.support import assert_rows, at, make_df, settings


def collect_single_row(df):
    (row,) = df.collect()
    return row.asDict()


def test_renames_apply_sequentially(spark):
    df = make_df(spark, "a int, b int, c int", (1, 2, 3))
    assert collect_single_row(rename_columns(df, [("a", "x"), ("x", "c")])) == {
        "c": 1,
        "b": 2,
    }
    assert collect_single_row(rename_columns(df, {"a": "a"})) == {
        "a": 1,
        "b": 2,
        "c": 3,
    }
    for renames in ({"A": "x"}, [("a", "x"), ("a", "y")]):
        with pytest.raises(SchemaError):
            rename_columns(df, renames)


def test_conform_matches_column_names_exactly(spark):
    df = make_df(
        spark,
        "a string, b string, c string, d string",
        ("upper", "lower", "dotted", "x"),
    )
    renamed_df = df.toDF("City", "city", "a.b", "Depth")
    conformed_df = conform(
        renamed_df, Schema({"a.b": INTEGER, "depth": INTEGER, "city": TEXT})
    )
    assert conformed_df.dtypes == [
        ("a.b", "string"),
        ("depth", "bigint"),
        ("city", "string"),
    ]
    assert_rows(conformed_df, [("dotted", None, "lower")])


@pytest.mark.parametrize("ansi", [True, False])
def test_cast_overflow_raises_regardless_of_ansi_mode(spark, ansi):
    schema = Schema({"day": TIME, "amount": numeric(4, 1), "count": INTEGER})
    input_schema = "day string, amount string, count double"
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        valid_df = make_df(
            spark, input_schema, ("2024-03-10", "12.34", 1.6), (None, None, None)
        )
        expected = [(at("2024-03-10"), Decimal("12.3"), 2), (None, None, None)]
        assert_rows(cast_columns(valid_df, schema), expected)
        with pytest.raises(Exception, match="amount .* 12345"):
            cast_columns(
                make_df(spark, input_schema, (None, "12345", None)), schema
            ).collect()


def test_populates_only_declared_audit_columns(spark):
    schema = Schema({"id": INTEGER, "touched": TIME}, updated_column="touched")
    df = make_df(spark, schema.struct, (1, at("2000-01-01")))
    assert collect_single_row(with_audit_columns(df, schema, at("2024-03-16"))) == {
        "id": 1,
        "touched": at("2024-03-16"),
    }


def test_declared_columns_override_reflected_schema(spark):
    reflected = StructType.fromDDL("id int, amount decimal(7, 2), note string")
    schema = Schema({"id": "bigint"}, key="id").laid_over(reflected)
    assert (str(schema), schema.key) == (
        "id bigint, amount decimal(7,2), note string",
        ("id",),
    )


def test_numeric_defaults():
    assert numeric() == numeric(38, 18)
    assert numeric(9) == numeric(9, 0)
    assert numeric(scale=2) == numeric(38, 2)


def test_from_dicts_fills_missing_keys_with_null(spark):
    df = from_dicts(spark, [{"a": 1, "empty": None}, {"b": at("2024-03-10 02:30")}])
    assert df.dtypes == [("a", "bigint"), ("empty", "string"), ("b", "timestamp_ntz")]
    assert_rows(df, [(1, None, None), (None, None, at("2024-03-10 02:30"))])
    assert from_dicts(spark, []).count() == 0


def test_pivot_cells_keeps_last_value_for_duplicate_names(spark):
    cells = [("a", "1"), None, (None, "2"), ("A", "3"), ("b", "4"), ("b", None)]
    df = make_df(
        spark,
        "id int, cells array<struct<k: string, v: string>>",
        (1, cells),
        (2, None),
    )
    assert_rows(
        pivot_cells(df, "cells", "abc"), [(1, "1", None, None), (2, None, None, None)]
    )


def test_query_parameter_binding_prevents_sql_injection(spark):
    injection_payload = "x' OR '1' = '1"
    places = make_df(
        spark,
        "name string, seen timestamp_ntz",
        (injection_payload, at("2024-03-10 02:30")),
        ("y", None),
    )
    named_sql = "WITH p AS (TABLE places) SELECT '{a}' FROM p WHERE name = :name AND seen = :seen;"
    positional_sql = (
        "SELECT '{a}' FROM places WHERE name = ? AND seen = ? -- both must match"
    )
    params = {"name": injection_payload, "seen": at("2024-03-10 02:30")}
    assert_rows(run_query(spark, named_sql, params, {"places": places}), [("{a}",)])
    assert_rows(
        run_query(spark, positional_sql, list(params.values()), {"places": places}),
        [("{a}",)],
    )
    assert not spark.catalog.tableExists("places")
