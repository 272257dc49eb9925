"""SQL source that runs a user-supplied Spark SQL query over arbitrary tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.batch import to_naive_utc
from batchload.functions.columns import quoted

Parameters = Mapping[str, Any] | Sequence[Any]


def run_query(
    spark: SparkSession,
    sql: str,
    parameters: Parameters = (),
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a query with named (``:name``) or positional (``?``) parameters.

    Parameters are bound after the query is parsed, so they are never interpreted as SQL. The
    ``tables`` are exposed by name as CTEs, visible only to this query.
    """
    if isinstance(parameters, Mapping):
        bind_values = {
            name: _to_bind_value(value) for name, value in parameters.items()
        }
    else:
        bind_values = [_to_bind_value(value) for value in parameters]
    if not tables:
        return spark.sql(sql, bind_values)
    table_args = {f"table_{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quoted(name)} AS (TABLE {{{placeholder}}})"
        for name, placeholder in zip(tables, table_args)
    )
    escaped_sql = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_sql}\n)", bind_values, **table_args)


def _to_bind_value(value: Any) -> Any:
    """Bind datetimes as ``TIMESTAMP_NTZ`` so that Spark does not apply the local time zone."""
    return (
        F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(value)}'")
        if isinstance(value, datetime)
        else value
    )
