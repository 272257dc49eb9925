"""Target schema definitions: columns, merge key, partition columns and audit columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
FLOAT = DoubleType()
TIME = TimestampNTZType()


def numeric(precision: int | None = None, scale: int | None = None) -> DecimalType:
    """Return a decimal type with the given ``precision`` and ``scale``."""
    if precision is None and scale is None:
        return DecimalType(38, 18)
    return DecimalType(precision or 38, scale or 0)


def normalise_column_names(names: str | Iterable[str]) -> tuple[str, ...]:
    """Convert a single column name or an iterable of names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def column_types(struct: StructType) -> dict[str, DataType]:
    """Map each column name in a Spark schema to its data type, preserving order."""
    return {column.name: column.dataType for column in struct}


@dataclass(frozen=True)
class Schema:
    """The target schema of a load.

    Attributes:
        columns: Ordered mapping of column names to Spark types or DDL strings. Leave it empty to
            use the target's columns.
        key: The columns on which updates and upserts match rows.
        partition_columns: Maps batch keys to column names, where the two differ.
        created_column: Audit timestamp set on insert, if present in the columns.
        updated_column: Audit timestamp set on insert or update, if present in the columns.
    """

    columns: Mapping[str, DataType | str] = field(default_factory=dict)
    key: str | Sequence[str] = ()
    partition_columns: Mapping[str, str] = field(default_factory=dict)
    created_column: str = "dw_created"
    updated_column: str = "dw_updated"

    def __post_init__(self) -> None:
        columns = {
            name: DataType.fromDDL(dtype) if isinstance(dtype, str) else dtype
            for name, dtype in self.columns.items()
        }
        object.__setattr__(self, "columns", columns)
        object.__setattr__(self, "key", normalise_column_names(self.key))

    @classmethod
    def of_text(cls, *names: str) -> Schema:
        """Create a schema in which every column is a string."""
        return cls(dict.fromkeys(names, TEXT))

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def stamps(self) -> list[str]:
        """The names of the audit columns present in this schema."""
        return [
            name
            for name in (self.created_column, self.updated_column)
            if name in self.columns
        ]

    def select(self, *names: str) -> Schema:
        """Return a copy with only the named columns, in the order given."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def with_columns(self, **columns: DataType | str) -> Schema:
        """Return a copy with the given columns appended."""
        return replace(self, columns={**self.columns, **columns})

    def laid_over(self, target_schema: StructType) -> Schema:
        """Merge with ``target_schema``; declared columns override those with the same name."""
        return replace(self, columns={**column_types(target_schema), **self.columns})

    def __str__(self) -> str:
        return ", ".join(
            f"{name} {dtype.simpleString()}" for name, dtype in self.columns.items()
        )
