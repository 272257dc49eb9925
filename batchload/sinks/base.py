"""The sink interface and the base class shared by the Parquet and SQL table sinks."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchload.batch import EMPTY_BATCH, Batches
from batchload.errors import DuplicateKeyError, SchemaError
from batchload.operators.batching import resolve_batch_columns
from batchload.operators.conform import cast_columns, conform, with_audit_columns
from batchload.operators.merge import SOURCE_ROWS, MergeRule, deduplicate_for_merge
from batchload.schema import Schema, normalise_column_names, column_types
from batchload.storage import write_and_reread

log = logging.getLogger(__name__)

INPUT_MESSAGE = "Processed %d input rows for %s"


@dataclass(frozen=True)
class LoadResult:
    """The result of a successful load. ``rows_processed`` counts input rows, not affected rows."""

    rows_processed: int
    message: str

    @classmethod
    def logged(cls, rows_processed: int, message: str) -> LoadResult:
        log.info(message)
        return cls(rows_processed, message)

    @classmethod
    def of_input(cls, row_count: int, destination: str) -> LoadResult:
        return cls.logged(row_count, INPUT_MESSAGE % (row_count, destination))


class Sink(Protocol):
    """A load target. A failed write raises an exception and leaves the target unchanged."""

    name: str
    schema: Schema

    def conform(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Conform ``df`` to the sink's schema, passing through the ``carry`` columns."""

    def write(
        self,
        df: DataFrame,
        batch: Batches = EMPTY_BATCH,
        load_time: datetime | None = None,
    ) -> LoadResult:
        """Conform and load ``df`` for a single batch or a DataFrame of batches."""


class Strategy(StrEnum):
    """The write mode used to apply input rows to a table."""

    APPEND = "insert_append"
    REPLACE_TABLE = "insert_table"
    REPLACE_PARTITION = "insert_partition"
    UPDATE = "update"
    UPSERT = "upsert"

    @property
    def matches_keys(self) -> bool:
        return self in (Strategy.UPDATE, Strategy.UPSERT)


@dataclass(frozen=True, kw_only=True)
class StrategySink(ABC):
    """Base class for sinks that load a table using a ``Strategy``.

    Attributes:
        strategy: A ``Strategy`` or its string value. Replacing a partition deletes the batch's rows
            and then inserts all input rows, even those outside the batch.
        schema: The columns to load; defaults to all table columns. Other columns are preserved on
            update and set to null on insert.
        reflect: Load all table columns, with ``schema`` overriding those of the same name.
            Values are cast to the declared type first, then to the stored type.
        order_by: Input columns used to deduplicate by key; the row with the highest values is
            kept. If omitted, duplicate keys raise an error.
        keep_newer: See ``MergeRule``. Requires the ``order_by`` columns to be in the schema.
        null_keys_match: See ``MergeRule``.
        table_hook: Transforms the whole input just before the write, after casting and adding
            audit columns. It may join, add and remove rows; the input is counted before it runs.
    """

    strategy: Strategy | str
    schema: Schema = field(default_factory=Schema)
    reflect: bool = False
    order_by: str | Sequence[str] = ()
    keep_newer: bool = False
    null_keys_match: bool = False
    table_hook: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "strategy", Strategy(self.strategy))
        object.__setattr__(self, "order_by", normalise_column_names(self.order_by))

    @property
    @abstractmethod
    def name(self) -> str:
        """The name of the target table."""

    @property
    @abstractmethod
    def stored_columns(self) -> StructType:
        """The schema of the target table."""

    @cached_property
    def loaded_schema(self) -> Schema:
        """The declared schema, merged with the target's if it is empty or ``reflect`` is set."""
        if self.reflect or not self.schema.columns:
            return self.schema.laid_over(self.stored_columns)
        return self.schema

    @cached_property
    def merge_rule(self) -> MergeRule:
        schema = self.schema
        return MergeRule(
            schema.key,
            self.order_by,
            schema.created_column,
            self.keep_newer,
            self.null_keys_match,
        )

    def conform(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        return conform(df, self.loaded_schema, dict.fromkeys([*self.order_by, *carry]))

    def _validate(self, batch: Batches) -> None:
        """Validate the load configuration before reading any data."""
        schema = self.loaded_schema
        if unknown := [
            name for name in schema.columns if name not in self.stored_columns.names
        ]:
            raise SchemaError(f"the table has no column {', '.join(unknown)}")
        if self.strategy is Strategy.REPLACE_PARTITION:
            resolve_batch_columns(batch, schema.struct, schema.partition_columns)
        if self.strategy.matches_keys:
            required = self.merge_rule.key + (self.order_by if self.keep_newer else ())
            if missing := [name for name in required if name not in schema.columns]:
                raise SchemaError(f"the schema has no column {', '.join(missing)}")

    def _prepare(
        self, df: DataFrame, load_time: datetime | None, staging_dir: str
    ) -> tuple[DataFrame, int | None]:
        """Return the rows to load, cast to the table's types, and the input count if a hook ran."""
        schema, input_count = self.loaded_schema, None
        df = cast_columns(
            with_audit_columns(self.conform(df), schema, load_time), schema
        )
        if self.table_hook is not None:
            staged_df, metrics = write_and_reread(df, f"{staging_dir}/before_hook")
            df = self.conform(self.table_hook(staged_df))
            input_count = metrics["rows"]
        return cast_columns(df, Schema(column_types(self.stored_columns))), input_count

    def _winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping only the loaded columns and ``SOURCE_ROWS``."""
        return conform(
            deduplicate_for_merge(df, self.merge_rule),
            self.loaded_schema,
            [SOURCE_ROWS],
        )

    def _stage_winners(self, df: DataFrame, staging_dir: str) -> tuple[DataFrame, int]:
        """Stage the deduplicated rows, which a merge rereads; return them with the input count."""
        deduped_df = self._winners(df)
        staged_df, metrics = write_and_reread(
            deduped_df, f"{staging_dir}/winners", **input_metrics()
        )
        return staged_df.drop(SOURCE_ROWS), self._input_behind(metrics)

    def _input_behind(self, metrics: Mapping[str, int | None]) -> int:
        """Return the ``input_metrics`` row count; raise on duplicate keys without ``order_by``."""
        if not self.order_by and metrics["repeated_keys"]:
            raise DuplicateKeyError(
                f"{metrics['repeated_keys']} values of ({', '.join(self.schema.key)}) occur more "
                "than once in the input; give order_by to say which row wins"
            )
        return metrics["input_rows"] or 0


def input_metrics() -> dict[str, Column]:
    """Return aggregates over ``SOURCE_ROWS`` to observe during a write, avoiding an extra scan."""
    return {
        "input_rows": F.sum(SOURCE_ROWS),
        "repeated_keys": F.count_if(F.col(SOURCE_ROWS) > 1),
    }
