"""Strict casts from strings.

Spark's built-in casts accept ``NaN``, ``4d``, a bare year and other values that are data entry
errors in an input file. These casts validate the format first and return null for invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from batchload.functions.columns import ColumnOrName, column, full_match
from batchload.functions.dates import parse_plain_timestamp

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?\d++(?:\.\d++)?"
_SCIENTIFIC_PATTERN = r"\s*+[+-]?(?:\d++(?:\.\d++)?|\.\d++)(?:[eE][+-]?\d++)?\s*+"


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < float("inf"), number)


def try_cast_text(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is malformed or out of range.

    Numbers are digits with an optional sign and, for non-integer types, an optional fraction.
    Decimals round half away from zero. Timestamps must match ``YYYY-MM-DD[ HH:MM:SS]``.
    """
    text = column(text)
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType):
        return parse_plain_timestamp(text)
    if isinstance(data_type, IntegralType):
        return F.when(full_match(text, _INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return F.when(full_match(text, _DECIMAL_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(
            full_match(text, _DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
        )
    return text.try_cast(data_type)


def to_number(value: ColumnOrName) -> Column:
    """Cast a number, or a string in decimal or scientific notation, to a double."""
    text = column(value).cast("string")
    return F.when(full_match(text, _SCIENTIFIC_PATTERN), text.try_cast("double"))


def is_numeric(value: ColumnOrName) -> Column:
    """Check whether ``to_number`` accepts ``value``, which may be of any type. Never null."""
    return F.coalesce(
        full_match(column(value).cast("string"), _SCIENTIFIC_PATTERN), F.lit(False)
    )
