"""Parse delivered records into typed rows and reject invalid records or files.

The input is a DataFrame of ``(file_id, line_id, raw_line)`` records, from ``read_records`` or a
landing table. Records are never partitioned by file: each file's header and validation result are
aggregated to one row and joined back, so a file of any size is processed in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchload.functions.casts import try_cast_text
from batchload.functions.columns import full_match
from batchload.operators.conform import Renames, get_renamed_positions, resolve_renames
from batchload.operators.joins import lookup_table
from batchload.schema import TEXT, Schema
from batchload.sources.delimited import CSV_DIALECT, Dialect
from batchload.storage import checkpoint


@dataclass(frozen=True)
class Layout:
    """Parsing and validation options for delivered files.

    Attributes:
        schema: The names (after renaming) and types of the columns to read. A column missing
            from a file is null.
        dialect: The delimited-text format of the files.
        names: Field names by position. If set, every record must have exactly that many fields
            and any header is discarded. Otherwise columns are resolved from each file's header,
            using the last occurrence of a duplicate name.
        renames: Column renames, applied in order. A file missing a column to rename is invalid.
        null_texts: Strings to read as null, in addition to the unquoted empty field.
        required: Columns that must not be null.
        exact_width: Whether a record must have as many fields as its header. Otherwise missing
            fields are null and extra fields are dropped.
    """

    schema: Schema
    dialect: Dialect = CSV_DIALECT
    names: Sequence[str] | None = None
    renames: Renames = ()
    null_texts: Sequence[str] = ()
    required: Sequence[str] = ()
    exact_width: bool = False

    def __post_init__(self) -> None:
        if self.names is None and not self.dialect.header:
            raise ValueError("files without a header need names for their fields")


class Delivery(NamedTuple):
    """A validation result: accepted data in ``rows``, rejections with reasons in ``refused``."""

    rows: DataFrame
    refused: DataFrame


def accept_files(records: DataFrame, layout: Layout) -> Delivery:
    """Parse records, rejecting an entire file if any of its records is invalid.

    Accepted rows have ``file_id``, ``line_id`` and the layout's columns. A rejected file has the
    ``line_id``, ``reason`` and ``bad_column`` of its first error, and an error count in ``faults``.
    """
    valid_df, rejected_df = _reject_invalid_files(validate_records(records, layout))
    return Delivery(
        valid_df.filter("NOT is_header").select("file_id", "line_id", "row.*"),
        rejected_df,
    )


def accept_records(records: DataFrame, layout: Layout) -> Delivery:
    """Parse records, rejecting invalid ones individually along with their raw text."""
    data_df = validate_records(records, layout).filter("NOT is_header")
    validated_df = checkpoint(
        data_df.withColumn("raw_line", F.expr("IF(reason IS NULL, NULL, raw_line)"))
    )
    return Delivery(
        validated_df.filter("reason IS NULL").select("file_id", "line_id", "row.*"),
        validated_df.filter("reason IS NOT NULL").drop("is_header", "row"),
    )


def parse_positional_fields(records: DataFrame, dialect: Dialect) -> Delivery:
    """Parse files with unnamed fields into ``(file_id, line_id, field_no, content)`` rows.

    Records may have different field counts. A file with malformed quoting is rejected.
    """
    split_df = records.withColumn(
        "fields", _split_fields(F.col("raw_line"), dialect)
    ).selectExpr(
        "*",
        "IF(fields IS NULL, 'broken_quoting', NULL) AS reason",
        "string(NULL) AS bad_column",
    )
    valid_df, rejected_df = _reject_invalid_files(split_df)
    fields_df = valid_df.selectExpr(
        "file_id", "line_id", "posexplode(fields) AS (field_no, field)"
    )
    content = _unquote_field(F.col("field"), dialect)
    return Delivery(fields_df.withColumn("content", content).drop("field"), rejected_df)


def extract_file_headers(
    records: DataFrame, dialect: Dialect = CSV_DIALECT
) -> DataFrame:
    """Return each file's ``header_line``, ``names`` (null if malformed) and data record count."""
    fields = _split_fields(F.col("header"), dialect)
    names = F.transform(
        fields, lambda field: F.coalesce(_unquote_field(field, dialect), F.lit(""))
    )
    return (
        records.groupBy("file_id")
        .agg(
            F.min("line_id").alias("header_line"),
            F.min_by("raw_line", "line_id").alias("header"),
            F.expr("count(*) - 1 AS records"),
        )
        .select("file_id", "header_line", names.alias("names"), "records")
    )


def detect_header_drift(
    records: DataFrame, expected_columns: Sequence[str], dialect: Dialect = CSV_DIALECT
) -> DataFrame:
    """Report the ``missing``, ``extra`` and ``moved`` columns in each file's header."""
    expected_names = F.lit(list(expected_columns))
    name = F.col("column_name")
    actual_position = F.col("found_at")
    expected_position = _last_position(expected_names, name)
    drift_type = (
        F.when(actual_position.isNull(), "missing")
        .when(expected_position.isNull(), "extra")
        .when(actual_position != expected_position, "moved")
    )
    return (
        extract_file_headers(records, dialect)
        .withColumn("column_name", F.explode(F.array_union(expected_names, "names")))
        .withColumn("found_at", _last_position(F.col("names"), name))
        .select(
            "file_id", "column_name", drift_type.alias("finding"), "found_at", "records"
        )
        .filter("finding IS NOT NULL")
    )


def validate_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Return every record with its typed ``row``, an ``is_header`` flag and any validation error.

    ``reason`` is the first that applies of ``broken_quoting`` (in the record or its header),
    ``missing_column``, ``field_count`` and ``bad_value``. ``bad_value`` also sets ``bad_column``.
    """
    dialect = layout.dialect
    columns = layout.schema.columns
    split_df = _locate_columns(records, layout).withColumn(
        "fields", _split_fields(F.col("raw_line"), dialect)
    )
    text_exprs = {}
    value_exprs = {}
    column_checks = [F.lit(None).cast("string")]
    for index, (name, data_type) in enumerate(columns.items()):
        text = _unquote_field(F.get("fields", f"position_{index}"), dialect)
        if layout.null_texts:
            text = F.when(~text.isin(*layout.null_texts), text)
        text_exprs[f"text_{index}"] = text
        value_exprs[f"value_{index}"] = try_cast_text(f"text_{index}", data_type)
        if data_type != TEXT or name in layout.required:
            expects_value = (
                "true" if name in layout.required else f"text_{index} IS NOT NULL"
            )
            is_invalid = F.expr(
                f"NOT is_header AND {expects_value} AND value_{index} IS NULL"
            )
            column_checks.append(F.when(is_invalid, name))

    reason = """CASE
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN header_fault IS NOT NULL THEN header_fault
        WHEN size(fields) <> width THEN 'field_count'
        WHEN misfit IS NOT NULL THEN 'bad_value'
    END"""
    row = F.struct(
        *(F.expr(value).alias(name) for value, name in zip(value_exprs, columns))
    )
    return (
        split_df.withColumns(text_exprs)
        .withColumns(value_exprs)
        .withColumn("misfit", F.coalesce(*column_checks))
        .withColumns({"reason": F.expr(reason), "row": row})
        .withColumn("bad_column", F.expr("IF(reason = 'bad_value', misfit, NULL)"))
        .select(
            "file_id", "line_id", "raw_line", "is_header", "reason", "bad_column", "row"
        )
    )


def _locate_columns(records: DataFrame, layout: Layout) -> DataFrame:
    """Add each column's position, the expected field count (``width``) and any ``header_fault``."""
    layout_exprs = (
        _locate_columns_by_header(layout)
        if layout.names is None
        else _locate_columns_by_names(layout)
    )
    if not layout.dialect.header:
        return records.withColumns(layout_exprs | {"is_header": F.lit(False)})
    headers_df = (
        extract_file_headers(records, layout.dialect)
        .withColumns(layout_exprs)
        .drop("names", "records")
    )
    joined_df = records.join(lookup_table(headers_df), "file_id")
    return joined_df.withColumn("is_header", F.expr("line_id = header_line"))


def _locate_columns_by_names(layout: Layout) -> dict[str, Column]:
    positions = get_renamed_positions(layout.names, layout.renames)
    position_exprs = {
        f"position_{index}": F.lit(positions.get(name)).cast("int")
        for index, name in enumerate(layout.schema.columns)
    }
    return position_exprs | {
        "width": F.lit(len(layout.names)),
        "header_fault": F.lit(None).cast("string"),
    }


def _locate_columns_by_header(layout: Layout) -> dict[str, Column]:
    names = F.col("names")
    source_names, required_names = resolve_renames(layout.renames)
    position_exprs = {
        f"position_{index}": _last_position(
            names, F.lit(source_names.get(name, name)).cast("string")
        )
        for index, name in enumerate(layout.schema.columns)
    }
    has_missing_column = (
        F.size(F.array_except(F.lit(required_names).cast("array<string>"), names)) > 0
    )
    header_error = F.when(names.isNull(), "broken_quoting").when(
        has_missing_column, "missing_column"
    )
    width = F.size(names) if layout.exact_width else F.lit(None).cast("int")
    return position_exprs | {"width": width, "header_fault": header_error}


def _reject_invalid_files(validated_df: DataFrame) -> Delivery:
    # A filter on reason would be pushed down below the parsing, repeating it for every column.
    error = F.when(F.isnotnull("reason"), F.struct("line_id", "reason", "bad_column"))
    rejected_df = lookup_table(
        validated_df.groupBy("file_id")
        .agg(F.min(error).alias("first_fault"), F.count("reason").alias("faults"))
        .filter("faults > 0")
        .select("file_id", "first_fault.*", "faults")
    )
    return Delivery(validated_df.join(rejected_df, "file_id", "left_anti"), rejected_df)


def _split_fields(record: Column, dialect: Dialect) -> Column:
    """Split a record into fields, keeping their quotes. Return null if quoting is malformed."""
    quote = re.escape(dialect.quote)
    separator = re.escape(dialect.separator)
    terminated = F.concat(record, F.lit(dialect.separator))
    return F.when(~record.rlike(rf"[{quote}\r\n]"), F.split(record, separator)).when(
        full_match(terminated, f"(?:{dialect.field}{separator})++"),
        F.regexp_extract_all(terminated, F.lit(f"({dialect.field}){separator}")),
    )


def _unquote_field(field: Column, dialect: Dialect) -> Column:
    """Unquote a field. An empty field becomes null if unquoted, or an empty string if quoted."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit(dialect.quote * 2), F.lit(dialect.quote))
    return F.when(field.startswith(dialect.quote), unescaped).when(field != "", field)


def _last_position(names: Column, name: Column) -> Column:
    reverse_position = F.nullif(F.array_position(F.reverse(names), name), F.lit(0))
    return (F.size(names) - reverse_position).cast("int")
