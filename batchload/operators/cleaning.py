"""Schema-aware cleaning operators for replacing sentinel values and redacting secrets."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from batchload.functions.columns import column, quoted
from batchload.functions.json_documents import SECRET_KEYS
from batchload.functions.periods import moment
from batchload.schema import column_types

# The column types that a sentinel of each Python type can match.
_SENTINEL_TYPES = {
    str: (StringType,),
    bool: (BooleanType,),
    int: (IntegralType,),
    float: (FloatType, DoubleType),
    Decimal: (DecimalType,),
    date: (DateType,),
    datetime: (TimestampNTZType, TimestampType),
}


def sentinels_to_null(
    rows: DataFrame, sentinels: Collection[Any], names: Iterable[str] | None = None
) -> dict[str, Column]:
    """Build the column expressions for ``replace_sentinels_with_null``. Usable as a row hook."""
    dtypes = column_types(rows.schema)
    cleaned_cols = {}
    for name in dtypes if names is None else names:
        compatible_sentinels = [
            moment(sentinel) if isinstance(sentinel, datetime) else sentinel
            for sentinel in sentinels
            if isinstance(dtypes.get(name), _SENTINEL_TYPES.get(type(sentinel), ()))
        ]
        if compatible_sentinels:
            value = column(name)
            cleaned_cols[name] = F.when(~value.isin(compatible_sentinels), value)
    return cleaned_cols


def replace_sentinels_with_null(
    rows: DataFrame, sentinels: Collection[Any], names: Iterable[str] | None = None
) -> DataFrame:
    """Replace sentinel values with null in the named columns, or in all columns by default.

    Both value and type must match: the integer -1 matches neither the string ``"-1"`` nor the
    decimal -1.0.
    """
    return rows.withColumns(sentinels_to_null(rows, sentinels, names))


def redact_secrets(rows: DataFrame, replacement: str = "") -> DataFrame:
    """Mask every column, struct field and map entry named ``password`` or ``passwd``.

    Arrays are left unchanged. Column types are preserved, so a non-string secret becomes null
    instead of ``replacement``.
    """
    redacted_cols = {
        field.name: _redact_value(column(field.name), field, replacement)
        for field in rows.schema
        if _may_contain_secret(field)
    }
    return rows.withColumns(redacted_cols)


def _may_contain_secret(field: StructField) -> bool:
    dtype = field.dataType
    if field.name in SECRET_KEYS or isinstance(dtype, MapType):
        return True
    return isinstance(dtype, StructType) and any(map(_may_contain_secret, dtype))


def _mask_literal(dtype: DataType, replacement: str) -> Column:
    return F.lit(replacement if isinstance(dtype, StringType) else None).cast(dtype)


def _redact_value(value: Column, field: StructField, replacement: str) -> Column:
    dtype = field.dataType
    if field.name in SECRET_KEYS:
        return _mask_literal(dtype, replacement)
    if isinstance(dtype, MapType):
        entry_field = StructField("entry", dtype.valueType)
        return F.transform_values(
            value,
            lambda key, entry: F.when(
                key.cast("string").isin(*SECRET_KEYS),
                _mask_literal(dtype.valueType, replacement),
            ).otherwise(_redact_value(entry, entry_field, replacement)),
        )
    redacted = value
    if isinstance(dtype, StructType):
        for subfield in filter(_may_contain_secret, dtype):
            redacted = redacted.withField(
                quoted(subfield.name),
                _redact_value(value[subfield.name], subfield, replacement),
            )
    return redacted
