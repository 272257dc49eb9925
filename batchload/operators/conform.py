"""Operators for conforming a DataFrame to a schema: rename, select, cast and add audit columns.

Column names are case-sensitive here, although Spark itself is case-insensitive. All operators are
plain projections, so Catalyst collapses them and prunes unused columns from the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from batchload.errors import SchemaError
from batchload.functions.columns import column, quoted
from batchload.functions.periods import moment
from batchload.schema import Schema, column_types

Renames = Mapping[str, str] | Sequence[tuple[str, str]]


def resolve_renames(renames: Renames) -> tuple[dict[str, str | None], list[str]]:
    """Resolve the net effect of applying ``renames`` in order, independent of any input.

    Returns a mapping from each affected name to its source column (``None`` if the name no longer
    exists), and the list of required input columns.
    """
    source_cols: dict[str, str | None] = {}
    required_cols = []
    for old, new in renames.items() if isinstance(renames, Mapping) else renames:
        if old not in source_cols:
            required_cols.append(old)
        source = source_cols.get(old, old)
        if source is None:
            raise SchemaError(f"cannot rename {old!r}: an earlier rename took it away")
        source_cols[old] = None
        source_cols[new] = source
    return source_cols, required_cols


def get_renamed_positions(
    names: Sequence[str], renames: Renames = ()
) -> dict[str, int]:
    """Map each column name after ``renames`` to the position of its source column in ``names``."""
    positions = {name: position for position, name in enumerate(names)}
    source_cols, required_cols = resolve_renames(renames)
    if missing := [name for name in required_cols if name not in positions]:
        raise SchemaError(f"cannot rename missing columns: {', '.join(missing)}")
    unchanged = {
        name: position
        for name, position in positions.items()
        if name not in source_cols
    }
    renamed = {
        name: positions[source]
        for name, source in source_cols.items()
        if source is not None
    }
    return dict(sorted((unchanged | renamed).items(), key=lambda item: item[1]))


def rename_columns(rows: DataFrame, renames: Renames) -> DataFrame:
    """Apply renames in order, replacing existing targets. Raise if a source column is missing."""
    if not renames:
        return rows
    return _select_by_position(rows, get_renamed_positions(rows.columns, renames))


def conform(rows: DataFrame, schema: Schema, carry: Iterable[str] = ()) -> DataFrame:
    """Select the schema's columns in order, filling missing ones with null, followed by ``carry``."""
    positions = get_renamed_positions(rows.columns)
    passthrough_cols = [name for name in carry if name not in schema.columns]
    if missing := [name for name in passthrough_cols if name not in positions]:
        raise SchemaError(f"the input lacks the columns {', '.join(missing)}")
    output_cols = [*schema.columns, *passthrough_cols]
    if output_cols == rows.columns:
        return rows
    selected_df = _select_by_position(
        rows, {name: positions[name] for name in output_cols if name in positions}
    )
    null_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in schema.columns.items()
        if name not in positions
    }
    return (
        selected_df.withColumns(null_cols).selectExpr(*map(quoted, output_cols))
        if null_cols
        else selected_df
    )


def cast_columns(rows: DataFrame, schema: Schema) -> DataFrame:
    """Cast columns to their declared types. A value that cannot be cast fails the job."""
    source_types = column_types(rows.schema)
    casts = {
        name: _checked_cast(name, source_types[name], target_type)
        for name, target_type in schema.columns.items()
        if name in source_types
        and source_types[name].simpleString() != target_type.simpleString()
    }
    return rows.withColumns(casts) if casts else rows


def conform_to_columns(rows: DataFrame, table_schema: StructType) -> DataFrame:
    """Conform and cast ``rows`` to the schema of an existing table."""
    schema = Schema(column_types(table_schema))
    return cast_columns(conform(rows, schema), schema)


def with_audit_columns(
    rows: DataFrame, schema: Schema, load_time: datetime | None = None
) -> DataFrame:
    """Set the schema's audit columns to ``load_time`` (default: now), overwriting input values."""
    audit_cols = dict.fromkeys(schema.stamps, moment(load_time))
    return rows.withColumns(audit_cols) if audit_cols else rows


def _select_by_position(rows: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select columns by position, which works even when two names differ only in case."""
    positional_df = rows.toDF(
        *(f"c{position}" for position in range(len(rows.columns)))
    )
    return positional_df.selectExpr(
        *(f"c{i} AS {quoted(name)}" for name, i in positions.items())
    )


def _checked_cast(name: str, source_type: DataType, target_type: DataType) -> Column:
    value = column(name)
    needs_rounding = isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    )
    converted = (F.round(value) if needs_rounding else value).try_cast(target_type)
    message = F.concat(
        F.lit(f"{name} is not a {target_type.simpleString()}: "), value.cast("string")
    )
    return F.when(value.isNotNull(), F.coalesce(converted, F.raise_error(message)))
