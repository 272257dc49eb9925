"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a name to a top-level column, or return an existing ``Column`` unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether all of ``text``, not just a substring or line, matches a Java regex."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions inside lambdas and conditional branches.
    """
    return F.get(F.transform(F.array(value), func), 0)


def last_wins_map(entries: Column) -> Column:
    """Build a key-sorted map from an array of ``struct(key, value)``.

    The last entry for each key wins, even if its value is null. Entries with null keys are dropped.
    """
    indexed_entries = F.transform(
        entries,
        lambda entry, position: F.struct(
            entry["key"].alias("key"),
            position.alias("position"),
            entry["value"].alias("value"),
        ),
    )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            key = entry["key"]
            return key.isNotNull() & ~key.eqNullSafe(
                F.get(sorted_entries, index + 1)["key"]
            )

        return F.filter(sorted_entries, is_last)

    deduplicated = bind(F.sort_array(indexed_entries), keep_last_per_key)
    return F.map_from_entries(
        F.transform(deduplicated, lambda entry: entry.dropFields("position"))
    )


def to_json_value(value: ColumnOrName) -> Column:
    """Serialize any value to JSON. Spark's ``to_json`` only accepts structs, arrays and maps."""
    return F.regexp_extract(F.to_json(F.array(value)), r"(?s)\A\[(.*)\]\z", 1)
