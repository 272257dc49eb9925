"""Convert rows to time-series points.

A point is ``series``, ``point_time``, ``tags`` (a map to strings) and ``values`` (a map to numbers).
Keys are normalised by ``tag_key``; if two collide, the last is kept. Both maps are sorted by key.
A point without values defaults to the value 1 under the key ``value``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from batchload.functions.casts import finite_or_null, to_number
from batchload.functions.columns import column, last_wins_map
from batchload.functions.dates import parse_series_timestamp, parse_iso_to_utc
from batchload.functions.periods import EPOCH, moment, seconds_between
from batchload.functions.text import tag_key, column_name_to_tag_key, tag_value
from batchload.operators.conform import cast_columns
from batchload.schema import TEXT, TIME, Schema, column_types

# The earliest and latest microsecond timestamps that fit in signed 64-bit epoch nanoseconds.
_NANOSECOND_RANGE = (
    datetime(1677, 9, 21, 0, 12, 43, 145225),
    datetime(2262, 4, 11, 23, 47, 16, 854775),
)
_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


@dataclass(frozen=True)
class PointShape:
    """Options for converting rows to points.

    Attributes:
        series: The series name.
        schema: Declared columns are classified by type: numeric columns are values, the rest tags.
            Undeclared columns are classified per cell: a value if numeric, otherwise a tag.
        time_column: The column holding the point's timestamp. Falls back to the load time.
        empty_tag: The placeholder for a null or empty tag.
        date_format: The Spark pattern used to format declared dates and timestamps as tags.
        series_column: The column holding each row's series name. Overrides ``series``.
    """

    series: str | None = None
    schema: Schema = field(default_factory=Schema)
    time_column: str = "time"
    empty_tag: str = "[empty]"
    date_format: str = "yyyy-MM-dd"
    series_column: str | None = None

    def __post_init__(self) -> None:
        if not self.series and not self.series_column:
            raise ValueError("points need a series name")

    def series_name(self) -> Column:
        return column(self.series_column) if self.series_column else F.lit(self.series)

    def tag(self, text: Column) -> Column:
        """Normalise ``text`` as a tag. Whitespace-only text becomes ``''``, not ``empty_tag``."""
        return tag_value(F.when(text != "", text).otherwise(self.empty_tag))


def to_points(
    df: DataFrame,
    shape: PointShape,
    load_time: datetime | None = None,
    *,
    carry: Sequence[str] = (),
    values_as_text: bool = False,
) -> DataFrame:
    """Convert each row to a point. ``carry`` columns pass through without becoming tags or values.

    Null, NaN and infinite declared values are omitted. Values are doubles, or numeric strings with
    ``values_as_text``, which preserves the precision of large integers and decimals for export.

    Maps cannot be compared, so the tags are also serialised to the string ``tag_set``, delimited by
    tabs and line feeds, which no normalised tag contains.
    """
    df = _cast_in_utc(df, shape.schema.with_columns(**{shape.time_column: TIME}))
    tags = defaultdict(list)
    values = defaultdict(list)
    for name, data_type in column_types(df.schema).items():
        if name in (shape.time_column, shape.series_column, *carry):
            continue
        cell, key = column(name), column_name_to_tag_key(name)
        if name not in shape.schema.columns:
            number = to_number(cell)
            values[key].append(number.cast("string") if values_as_text else number)
            tags[key].append(F.when(number.isNull(), shape.tag(cell.cast("string"))))
        elif isinstance(data_type, NumericType):
            values[key].append(
                _to_numeric_string(cell, data_type)
                if values_as_text
                else _to_finite_double(cell, data_type)
            )
        elif isinstance(data_type, _TIME_TYPES):
            tags[key].append(shape.tag(F.date_format(cell, shape.date_format)))
        else:
            tags[key].append(shape.tag(cell.cast("string")))

    time_columns = (
        [column(shape.time_column)] if shape.time_column in df.columns else []
    )
    # When several columns map to the same key, keep the last non-null value.
    entry_columns = [
        F.coalesce(*reversed(candidates)).alias(prefix + key)
        for prefix, entries in (("_tag_", tags), ("_value_", values))
        for key, candidates in entries.items()
    ]
    tag_pairs = [F.concat(F.lit(f"{key}\t"), f"_tag_{key}") for key in sorted(tags)]
    value_type = "string" if values_as_text else "double"
    points = df.select("*", *entry_columns).select(
        shape.series_name().alias("series"),
        F.coalesce(*time_columns, moment(load_time)).alias("point_time"),
        _columns_to_map("_tag_", tags, "string").alias("tags"),
        _columns_to_map("_value_", values, value_type).alias("values"),
        F.concat_ws("\n", *tag_pairs).alias("tag_set"),
        *map(column, carry),
    )
    return _with_default_value(points, value_type)


def cells_to_points(
    df: DataFrame,
    cells_column: str,
    shape: PointShape,
    load_time: datetime | None = None,
) -> DataFrame:
    """Build one point per row from a column of ``(name, text)`` pairs that vary between rows.

    Each cell is classified as a tag or a value; for duplicate names, the last is kept. A row whose
    time cell is not ``YYYY-MM-DDTHH:MM:SSZ`` is dropped. Other columns are passed through.
    """
    name_field, text_field = df.schema[cells_column].dataType.elementType.names

    def parse_cell(cell: Column, position: Column) -> Column:
        name, text = cell[name_field], cell[text_field]
        parsed_cell = F.struct(
            position.alias("position"),
            tag_key(name).alias("key"),
            text.alias("text"),
            to_number(text).alias("number"),
        )
        return _map_entry(name, parsed_cell)

    def to_tag_entry(cell: Column) -> Column:
        return F.when(
            cell["number"].isNull(), _map_entry(cell["key"], shape.tag(cell["text"]))
        )

    def to_value_entry(cell: Column) -> Column:
        return F.when(
            cell["number"].isNotNull(), _map_entry(cell["key"], cell["number"])
        )

    time_cell = F.try_element_at("_by_name", F.lit(shape.time_column))
    point_time = F.when(time_cell.isNull(), moment(load_time)).otherwise(
        parse_series_timestamp(time_cell["text"])
    )
    other_cells = F.map_filter("_by_name", lambda name, _: name != shape.time_column)
    points = (
        df.withColumn(
            "_by_name", last_wins_map(F.transform(column(cells_column), parse_cell))
        )
        # Drop null times with explode: a filter would be pushed down and build the map twice.
        .withColumn("point_time", F.explode(F.array_compact(F.array(point_time))))
        .withColumn("_in_order", F.sort_array(F.map_values(other_cells)))
        .select(
            shape.series_name().alias("series"),
            "point_time",
            last_wins_map(F.transform("_in_order", to_tag_entry)).alias("tags"),
            last_wins_map(F.transform("_in_order", to_value_entry)).alias("values"),
            *(column(name) for name in df.columns if name != cells_column),
        )
        .withColumn("tags", F.coalesce("tags", F.create_map()))
    )
    return _with_default_value(points, "double")


def parse_tag_set(tag_set: Column) -> Column:
    """Parse a serialised ``tag_set`` into a map of tags."""
    tags = F.str_to_map(tag_set, F.lit("\n"), F.lit("\t"))
    return F.when(tag_set != "", tags).otherwise(F.create_map())


def explode_point_entries(points: DataFrame) -> DataFrame:
    """Explode tags and values into rows of ``kind``, ``entry_name`` and ``tag_text`` or ``number``."""
    entries = """inline(concat(
        transform(map_entries(tags), entry -> struct(
            'tag' AS kind, entry.key AS entry_name,
            entry.value AS tag_text, double(NULL) AS number
        )),
        transform(map_entries(values), entry -> struct(
            'value' AS kind, entry.key AS entry_name,
            string(NULL) AS tag_text, entry.value AS number
        ))
    ))"""
    return points.selectExpr("*", entries).drop("tags", "values")


def in_nanosecond_range(timestamp: Column) -> Column:
    """Check whether ``timestamp`` fits the 64-bit nanosecond range of a time-series store."""
    return timestamp.between(*map(moment, _NANOSECOND_RANGE))


def to_epoch_nanoseconds(timestamp: Column) -> Column:
    """Convert ``timestamp`` to nanoseconds since the Unix epoch, or null on overflow."""
    micros = (seconds_between(moment(EPOCH), timestamp) * 1_000_000).cast("bigint")
    return F.when(in_nanosecond_range(timestamp), micros * 1000)


def to_line_protocol(points: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Format each point as ``series,tag=text value=number nanoseconds`` in ``point_line``.

    Empty tags are omitted. The line is null if the timestamp is outside the nanosecond range.
    """

    def escape(text: Column | str, special_chars: str = ",= ") -> Column:
        return F.regexp_replace(text, f"[{special_chars}]", r"\\$0")

    def format_tag(entry: Column) -> Column:
        pair = F.concat(F.lit(","), entry["key"], F.lit("="), escape(entry["value"]))
        return F.when(entry["value"] != "", pair)

    def format_value(entry: Column) -> Column:
        return F.concat(entry["key"], F.lit("="), entry["value"].cast("string"))

    line = F.concat(
        escape("series", ", "),
        F.array_join(F.transform(F.map_entries("tags"), format_tag), ""),
        F.lit(" "),
        F.array_join(F.transform(F.map_entries("values"), format_value), ","),
        F.lit(" "),
        to_epoch_nanoseconds(F.col("point_time")).cast("string"),
    )
    return points.select(line.alias("point_line"), *carry)


def _cast_in_utc(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast like ``cast_columns``, but convert timestamps to UTC instead of dropping their zone."""
    utc_columns = {}
    for name, data_type in column_types(df.schema).items():
        value = column(name)
        if schema.columns.get(name) == TIME and data_type == TEXT:
            utc_columns[name] = F.coalesce(
                parse_iso_to_utc(value).cast("string"), value
            )
        elif schema.columns.get(name) == TIME and isinstance(data_type, TimestampType):
            utc_columns[name] = F.timestamp_add(
                "MICROSECOND", F.unix_micros(value), moment(EPOCH)
            )
    return cast_columns(df.withColumns(utc_columns), schema)


def _map_entry(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def _to_finite_double(number: Column, data_type: DataType) -> Column:
    is_exact = isinstance(data_type, (IntegralType, DecimalType))
    return number.cast("double") if is_exact else finite_or_null(number.cast("double"))


def _to_numeric_string(number: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return F.concat(number.cast("string"), F.lit(".0"))
    return (
        number if isinstance(data_type, DecimalType) else finite_or_null(number)
    ).cast("string")


def _columns_to_map(prefix: str, keys: Iterable[str], value_type: str) -> Column:
    """Build a map from each key to the column ``prefix + key``, omitting nulls.

    Keys are sorted once rather than per row. Lambdas are avoided because they prevent codegen.
    """
    empty_map = f"CAST(map() AS map<string, {value_type}>)"
    entries = {
        f"{prefix}{key} IS NOT NULL": f"'{key}', {prefix}{key}" for key in sorted(keys)
    }
    if not entries:
        return F.expr(empty_map)
    full_map = f"map({', '.join(entries.values())})"
    entry_maps = ", ".join(
        f"IF({not_null}, map({pair}), {empty_map})"
        for not_null, pair in entries.items()
    )
    return F.expr(f"IF({' AND '.join(entries)}, {full_map}, map_concat({entry_maps}))")


def _with_default_value(points: DataFrame, value_type: str) -> DataFrame:
    values = f"IF(size(values) > 0, values, map('value', CAST(1.0 AS {value_type})))"
    return points.withColumn("values", F.expr(values))
