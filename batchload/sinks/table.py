"""Parquet table sink that reads and rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchload.batch import EMPTY_BATCH, Batches
from batchload.operators.batching import exclude_batches
from batchload.operators.conform import conform
from batchload.operators.merge import SOURCE_ROWS, find_matched_rows, update, upsert
from batchload.schema import Schema, column_types
from batchload.sinks.base import LoadResult, Strategy, StrategySink, input_metrics
from batchload.sinks.parquet_table import Change, Increment, Table
from batchload.storage import scratch_folder


@dataclass(frozen=True)
class TableSink(StrategySink):
    """Writes to ``table`` atomically.

    See ``StrategySink`` for the settings, and ``MergeRule`` for ``accumulate``. A load also
    compacts the small folders of any written partition with more than ``max_small_folders``, so
    streaming and run history tables do not accumulate one folder per write.
    """

    table: Table
    accumulate: Mapping[str, str] = field(default_factory=dict, kw_only=True)
    max_small_folders: int = field(default=32, kw_only=True)

    @property
    def name(self) -> str:
        return self.table.name

    @cached_property
    def stored_columns(self) -> StructType:
        return self.table.version.columns

    def write(
        self,
        df: DataFrame,
        batch: Batches = EMPTY_BATCH,
        load_time: datetime | None = None,
        increment: Increment | None = None,
        within: DataFrame | None = None,
    ) -> LoadResult:
        """Load ``df`` for one batch or a table of batches. A replayed ``increment`` is skipped.

        ``within`` avoids the partition search when the batch does not specify the partition column.
        It holds values of that column, whose partitions must contain all the batch's existing rows.
        """
        self._validate(batch)
        if self.table.version.has_taken(increment):
            return LoadResult.logged(
                0, f"{self.name} already has increment {increment.number}"
            )
        with scratch_folder(self.table.spark) as scratch_dir, self.table.change(
            increment
        ) as change:
            source_df, pre_hook_count = self._prepare(df, load_time, scratch_dir)
            if self.strategy.matches_keys:
                loaded_count = self._merge(change, source_df, scratch_dir)
            else:
                loaded_count = self._insert(change, source_df, batch, within)
            change.compact(change.written_partitions(), self.max_small_folders)
        return LoadResult.of_input(
            loaded_count if pre_hook_count is None else pre_hook_count, self.name
        )

    @property
    def holds_its_input(self) -> bool:
        """Whether a batch's stored rows exactly match its input rows after a load."""
        return self.strategy is Strategy.REPLACE_PARTITION and self.table_hook is None

    def _insert(
        self,
        change: Change,
        source_df: DataFrame,
        batch: Batches,
        within: DataFrame | None,
    ) -> int:
        df = self._widened(conform(source_df, self.loaded_schema))
        df = df.withColumn(SOURCE_ROWS, F.lit(1))
        if self.strategy is Strategy.REPLACE_TABLE:
            change.drop()
        elif self.strategy is Strategy.REPLACE_PARTITION:
            # Rows from other batches in the same folders are rewritten but not counted as input.
            mapping = self.schema.partition_columns
            if within is None:
                affected_partitions = change.partitions_of_batch(batch, mapping)
            else:
                affected_partitions = change.partitions_of(within)
            change.drop(affected_partitions)
            retained_df = exclude_batches(
                change.read(affected_partitions), batch, mapping
            )
            df = df.unionByName(retained_df.withColumn(SOURCE_ROWS, F.lit(0)))
        return self._input_behind(change.insert(df, **input_metrics()))

    def _merge(self, change: Change, source_df: DataFrame, scratch_dir: str) -> int:
        rule = replace(self.merge_rule, accumulate=self.accumulate)
        if self.strategy is Strategy.UPSERT and not change.version.folders:
            deduped_df = self._widened(self._winners(source_df), SOURCE_ROWS)
            return self._input_behind(change.insert(deduped_df, **input_metrics()))

        deduped_df, input_count = self._stage_winners(source_df, scratch_dir)
        partitioning = change.version.partitioning
        if not change.can_skip_folders or partitioning.column in rule.key:
            affected_partitions = change.partitions_of(deduped_df)
        else:
            # A key may be in any partition, so locate it by scanning the key and partition columns.
            affected_partitions = change.partitions_of(
                find_matched_rows(change.read(), deduped_df, rule)
            )
        merge_fn = upsert if self.strategy is Strategy.UPSERT else update
        change.drop(affected_partitions)
        change.insert(merge_fn(change.read(affected_partitions), deduped_df, rule))
        return input_count

    def _widened(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Conform ``df`` to the table schema, filling missing columns with null."""
        return conform(df, Schema(column_types(self.stored_columns)), passthrough_cols)
