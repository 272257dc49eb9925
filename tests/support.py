"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchload.jobs.tables import SOURCE_TABLE_SCHEMAS, table_path

_DUCKDB_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz", "integer": "int"}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(
    schema: str | StructType, rows: Iterable[tuple | dict]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: str | StructType, *rows: tuple | dict
) -> DataFrame:
    """Build a small DataFrame from Arrow instead of a list, so reads need no Python worker."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_source(data_dir: Path, table_name: str, rows: Iterable[tuple | dict]) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(SOURCE_TABLE_SCHEMAS[table_name], rows), part_file)


def read_sample_rows(table_name: str) -> list[dict]:
    """Read a source table's rows from the smallest sample dataset."""
    return pq.read_table(
        table_path(get_sample_data_dir("sf0.001"), table_name)
    ).to_pylist()


def to_multiset(rows: DataFrame | Iterable[Iterable[Any]]) -> Counter:
    """Convert rows to a multiset, rounding doubles so that summation order does not matter."""

    def normalize(value: Any) -> Any:
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.12g}")
        if isinstance(value, dict):
            return tuple(sorted(value.items()))
        return tuple(value) if isinstance(value, list) else value

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in collected_rows)


def assert_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Iterable[Any]]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:3]}; "
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
        )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in expected.types]
        columns = zip(
            expected.columns, (_DUCKDB_TYPES.get(dtype, dtype) for dtype in dtypes)
        )
        assert actual.dtypes == list(columns)
        assert_rows(actual, expected.fetchall())


def evaluate(
    spark: SparkSession, expression: Column, values: list, dtype: str = "string"
) -> list:
    """Evaluate an expression over column ``x`` for each of ``values``, preserving input order."""
    df = make_df(spark, f"position int, x {dtype}", *enumerate(values)).repartition(1)
    return [value for _, value in sorted(df.select("position", expression).collect())]


def assert_evaluates_to(
    spark: SparkSession, expression: Column, cases: dict, dtype: str = "string"
) -> None:
    """Assert that an expression over column ``x`` maps each key of ``cases`` to its value."""
    assert dict(zip(cases, evaluate(spark, expression, list(cases), dtype))) == cases


@contextmanager
def settings(spark: SparkSession, values: dict[str, Any]) -> Iterator[None]:
    """Override Spark session config for the duration of the ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()
