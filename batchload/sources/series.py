"""Flatten time-series query results to one row per data point.

A result contains a series' tags, its column names and a list of tuples. Each tuple becomes a row
of the tags and the tuple's values. Duplicate names resolve to the last entry, so a tuple value
overrides a tag even when null. A result with a null tuple list yields one row of tags; a result
with a null or wrong-length tuple is rejected entirely. Names are resolved once per result, and no
shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.functions.columns import last_wins_map, quoted

RESULT_COLUMNS = """
    result_id bigint, series_name string,
    tag_list array<struct<tag_name: string, tag_text: string>>,
    column_names array<string>, tuples array<array<string>>
"""
_STORE_SERIES_SCHEMA = """
    name string, tags map<string, string>, columns array<string>, values array<array<string>>
"""

_COLUMN_COUNT_SQL = "coalesce(array_size(column_names), 0)"
_FIRST_INVALID_TUPLE_SQL = f"""
    nullif(array_position(transform(tuples, cells -> array_size(cells) <=> {_COLUMN_COUNT_SQL}), false), 0)
"""
# Maps each name to the source of its value: a tag's text or an index into the tuple.
_ORIGINS_SQL = """concat(
    transform(
        coalesce(tag_list, array()),
        tag -> struct(tag.tag_name AS key, struct(tag.tag_text AS tag, int(NULL) AS cell) AS value)
    ),
    transform(
        IF(column_names IS NULL OR tuples IS NULL, array(), column_names),
        (name, at) -> struct(name AS key, struct(string(NULL) AS tag, at AS cell) AS value)
    )
)"""


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read results from JSON Lines files with the ``RESULT_COLUMNS`` schema."""
    return spark.read.json(path, schema=RESULT_COLUMNS, mode="FAILFAST")


def read_store_series(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines results in the store's native format: ``{name, tags, columns, values}``.

    The format has no id, so ``result_id`` is null.
    """
    return spark.read.json(
        path, schema=_STORE_SERIES_SCHEMA, mode="FAILFAST"
    ).selectExpr(
        "bigint(NULL) AS result_id",
        "name AS series_name",
        "CAST(map_entries(tags) AS array<struct<tag_name: string, tag_text: string>>) AS tag_list",
        "columns AS column_names",
        "values AS tuples",
    )


def refused_results(results: DataFrame) -> DataFrame:
    """Return rejected results with the position and length of their first invalid tuple."""
    return (
        results.selectExpr("*", f"int({_FIRST_INVALID_TUPLE_SQL}) AS tuple_no")
        .filter("tuple_no IS NOT NULL")
        .selectExpr(
            "result_id",
            "series_name",
            "tuple_no",
            "array_size(element_at(tuples, tuple_no)) AS cells",
            f"{_COLUMN_COUNT_SQL} AS expected_cells",
        )
    )


def flatten(results: DataFrame, names: Sequence[str]) -> DataFrame:
    """Flatten to ``result_id``, ``series_name``, ``tuple_no`` and one string column per name."""
    origin_cols = {
        f"origin_{index}": F.try_element_at("origins", F.lit(name))
        for index, name in enumerate(names)
    }
    exploded_df = _explode_tuples(_with_origins(results).withColumns(origin_cols))
    value_exprs = [
        f"{_content_sql(origin)} AS {quoted(name)}"
        for origin, name in zip(origin_cols, names)
    ]
    return exploded_df.selectExpr("result_id", "series_name", "tuple_no", *value_exprs)


def flatten_entries(results: DataFrame) -> DataFrame:
    """Flatten to long format, one row per entry, for when names are not known in advance."""
    entries = F.explode("origins").alias("entry_name", "origin")
    return (
        _explode_tuples(_with_origins(results))
        .select("result_id", "tuple_no", "cells", entries)
        .selectExpr(
            "result_id",
            "tuple_no",
            "entry_name",
            f"{_content_sql('origin')} AS content",
        )
    )


def _with_origins(results: DataFrame) -> DataFrame:
    valid_df = results.filter(f"{_FIRST_INVALID_TUPLE_SQL} IS NULL")
    return valid_df.withColumn("origins", last_wins_map(F.expr(_ORIGINS_SQL)))


def _explode_tuples(results: DataFrame) -> DataFrame:
    """Explode tuples into rows numbered from 1. A null tuple list yields one row numbered 0."""
    tuples = F.posexplode(F.expr("coalesce(tuples, array(NULL))")).alias(
        "position", "cells"
    )
    return (
        results.withColumn("first_no", F.expr("IF(tuples IS NULL, 0, 1)"))
        .select("*", tuples)
        .withColumn("tuple_no", F.expr("first_no + position"))
    )


def _content_sql(origin: str) -> str:
    return f"coalesce(get(cells, {origin}.cell), {origin}.tag)"
