"""A versioned Parquet table with atomic commits.

Spark cannot overwrite files it is reading or swap several folders atomically. A load therefore
writes new folders under ``data/``, then commits a small manifest under ``versions/`` that lists
the table's folders. Readers see the version before or after a load, never a partial write.

Superseded folders are retained so that running queries do not fail. Cleanup is left to the owner's
retention policy; ``Table.unused_folders`` lists them.

If two loads run concurrently, the second to commit fails. Conflict detection is race-free only on
file systems where a rename fails if the target exists, such as HDFS; elsewhere, run one load per
table at a time.
"""

from __future__ import annotations

import itertools
import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from batchload.batch import Batches
from batchload.errors import ConcurrentLoadError, SchemaError
from batchload.functions.columns import column
from batchload.functions.periods import floor_time
from batchload.operators.batching import (
    PartitionColumns,
    build_batch_table,
    filter_to_batches,
    is_instant,
)
from batchload.operators.conform import conform_to_columns
from batchload.schema import TIME, Schema, column_types
from batchload.sources.rows import create_empty_df
from batchload.storage import FileSystem, attach_observation, generate_unique_name

SMALL_FOLDER_BYTES = 32 << 20

_PARTITION_LABEL_COLUMN = "table_partition"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: a time column truncated to ``grain``, or a low-cardinality column."""

    column: str
    grain: str | None = "day"

    @property
    def is_finer_than_days(self) -> bool:
        return self.grain in (None, "minute", "hour")

    def check(self, columns: StructType) -> None:
        """Validate that the partition column exists and has a supported type.

        A grain cannot be used with a zoned timestamp, whose day depends on the session time zone.
        """
        dtype = column_types(columns).get(self.column)
        if dtype is None:
            raise SchemaError(f"cannot partition by the missing column {self.column}")
        if self.grain and dtype not in (TIME, DateType()):
            raise SchemaError(f"{self.column} must be a date or a zone-free time")

    def label(self) -> Column:
        """Return an expression for a row's partition label, which names its folder."""
        value = (
            floor_time(column(self.column), self.grain)
            if self.grain
            else column(self.column)
        )
        if self.is_finer_than_days:
            name = F.regexp_replace(value.cast("string"), r"[^-\w]|\A\z", "_")
        else:
            name = F.to_date(value).cast("string")
        return F.coalesce(name, F.lit("none"))


class Increment(NamedTuple):
    """Identifies a streaming micro-batch. Each is committed to a table at most once."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """The manifest of a committed table version.

    ``folders`` maps each folder to its partition label, or to ``None`` if it may contain rows from
    any partition. ``increments`` maps each stream to its last committed micro-batch.
    """

    number: int
    columns: StructType
    partitioning: Partitioning | None
    folders: Mapping[str, str | None]
    increments: Mapping[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(
            asdict(self) | {"columns": self.columns.jsonValue()}, indent=1
        )

    @classmethod
    def from_json(cls, text: str) -> Version:
        manifest = json.loads(text)
        manifest["columns"] = StructType.fromJson(manifest["columns"])
        manifest["partitioning"] = manifest["partitioning"] and Partitioning(
            **manifest["partitioning"]
        )
        return cls(**manifest)

    def has_taken(self, increment: Increment | None) -> bool:
        return (
            bool(increment)
            and self.increments.get(increment.stream, -1) >= increment.number
        )

    def followed_by(
        self, folders: Mapping[str, str | None], increment: Increment | None
    ) -> Version:
        new_increments = {increment.stream: increment.number} if increment else {}
        increments = {**self.increments, **new_increments}
        return replace(
            self, number=self.number + 1, folders=folders, increments=increments
        )

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        """Return the folders that may contain rows in ``partitions``, or all folders if ``None``."""
        return [
            folder
            for folder, label in self.folders.items()
            if partitions is None or label is None or label in partitions
        ]


class Table:
    """A versioned Parquet table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._files = FileSystem(spark, path)
        self._known: Version | None = None

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str,
        columns: StructType,
        partitioning: Partitioning | None = None,
        start_from: str | None = None,
    ) -> Table:
        """Open the table at ``path``, creating it if it does not exist.

        A new table is empty unless seeded with the Parquet data at ``start_from``. Seed data is
        never copied or modified: the table reads it in place until a load rewrites its rows.
        """
        if partitioning:
            partitioning.check(columns)
        table = cls(spark, path)
        if not table._version_numbers():
            folders = {table._files.absolute(start_from): None} if start_from else {}
            table._publish(
                Version(0, Schema(column_types(columns)).struct, partitioning, folders)
            )
        return table

    @property
    def version(self) -> Version:
        """The latest committed version."""
        number = (
            self._known.number
            if self._known
            else max(self._version_numbers(), default=None)
        )
        if number is None:
            raise FileNotFoundError(f"no table at {self.path}")
        while self._files.exists(self._version_file(number + 1)):
            number += 1
        if self._known is None or self._known.number != number:
            self._known = Version.from_json(
                self._files.read_text(self._version_file(number))
            )
        return self._known

    def read(self) -> DataFrame:
        """Read the current snapshot. Later loads do not affect the returned DataFrame."""
        return Snapshot(self).read()

    def read_partitioned(self, name: str = _PARTITION_LABEL_COLUMN) -> DataFrame:
        """Read the table, adding the partition label (e.g. ``2024-03-10``) as column ``name``.

        Spark treats it as a string partition column, so DataFrame and SQL filters on it use
        partition pruning.
        """
        snapshot = Snapshot(self)
        schema = snapshot.version.columns
        partitioning = snapshot.version.partitioning
        if partitioning is None:
            raise SchemaError(f"{self.name} is not partitioned")
        unpartitioned_df = snapshot.read(partitions=()).withColumn(
            name, partitioning.label()
        )
        partition_paths = [
            f"{self.path}/{f}" for f, label in snapshot.version.folders.items() if label
        ]
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_PARTITION_LABEL_COLUMN, "string")
        )
        # Partitions are nested under per-load folders, which Spark treats as conflicting paths.
        reader = reader.options(
            basePath=f"{self.path}/data", ignoreInvalidPartitionPaths=True
        )
        return (
            unpartitioned_df.union(reader.parquet(*partition_paths))
            if partition_paths
            else unpartitioned_df
        )

    def started_from(self, location: str) -> bool:
        """Return whether the table was seeded with the data at ``location``."""
        initial_version = Version.from_json(
            self._files.read_text(self._version_file(0))
        )
        return self._files.absolute(location) in initial_version.folders

    def read_batch(
        self, batch: Batches, partition_columns: PartitionColumns = None
    ) -> DataFrame:
        """Read the rows of one or more batches, scanning only the partitions that contain them."""
        snapshot = Snapshot(self)
        df = snapshot.read(snapshot.partitions_of_batch(batch, partition_columns))
        return filter_to_batches(df, batch, partition_columns)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` would be written to."""
        snapshot = Snapshot(self)
        return snapshot.read(snapshot.partitions_of(rows))

    @contextmanager
    def change(self, increment: Increment | None = None) -> Iterator[Change]:
        """Open a transaction that commits on exit, unless the ``with`` block raises."""
        with self._files.own_folder(f"{self.path}/data", keep=True) as folder:
            transaction = Change(
                self, self._files, folder.removeprefix(f"{self.path}/")
            )
            if transaction.version.has_taken(increment):
                raise ConcurrentLoadError(f"{self.name} already has {increment}")
            yield transaction
        self._publish(transaction.version.followed_by(transaction.folders, increment))

    def compact(self, max_folders: int = 1) -> None:
        """Compact the small folders of every partition with more than ``max_folders`` of them."""
        with self.change() as transaction:
            transaction.compact(set(transaction.folders.values()), max_folders)

    def unused_folders(self) -> list[str]:
        """List load folders the current version does not use. Call only when no load is running."""
        referenced = {folder.split("/")[1] for folder in self.version.folders}
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in self._files.names(data_dir)
            if name not in referenced
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _version_numbers(self) -> list[int]:
        names = self._files.names(f"{self.path}/versions")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _publish(self, version: Version) -> None:
        temp_path = f"{self.path}/versions/{generate_unique_name('_draft')}"
        self._files.write_text(temp_path, version.to_json())
        try:
            self._files.move(temp_path, self._version_file(version.number))
        except FileExistsError as exc:
            raise ConcurrentLoadError(f"{self.name} changed during the load") from exc
        self._known = version


class Snapshot:
    """A view of a table, pinned to the version that was current when the view was created."""

    def __init__(self, table: Table):
        self._table = table
        self.version = table.version

    @property
    def can_skip_folders(self) -> bool:
        return any(self.version.folders.values())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all folders, or those that may contain ``partitions`` (and possibly other rows)."""
        return self._read_folders(self.version.folders_of(partitions))

    def partitions_of(self, rows: DataFrame) -> set[str] | None:
        """Return the partition labels of ``rows``, or ``None`` if pruning is not possible.

        Only distinct labels are collected to the driver. Sub-daily and value-based partitioning
        can produce many labels, so these are limited to partitions that exist in the table.
        """
        if not self.can_skip_folders:
            return None
        partitioning = self.version.partitioning
        labels_df = rows.select(
            partitioning.label().alias(_PARTITION_LABEL_COLUMN)
        ).distinct()
        if partitioning.is_finer_than_days:
            existing_labels = ", ".join(
                map(repr, sorted(set(self.version.folders.values()) - {None}))
            )
            labels_df = labels_df.filter(
                f"{_PARTITION_LABEL_COLUMN} IN ({existing_labels})"
            )
        return {label for (label,) in labels_df.collect()}

    def partitions_of_batch(
        self, batch: Batches, partition_columns: PartitionColumns = None
    ) -> set[str] | None:
        """Return a batch's partition labels, avoiding a table scan if its keys determine them."""
        partitioning = self.version.partitioning
        if partitioning is None:
            return None
        batch_df = build_batch_table(
            self._table.spark, batch, self.version.columns, partition_columns
        )
        spans_partitions = (
            is_instant(partitioning.column) and partitioning.is_finer_than_days
        )
        if partitioning.column in batch_df.columns and not spans_partitions:
            return self.partitions_of(batch_df)
        return self.partitions_of(
            filter_to_batches(self.read(), batch, partition_columns)
        )

    def _location(self, folder: str) -> str:
        return f"{self._table.path}/{folder}" if folder.startswith("data/") else folder

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        spark = self._table.spark
        schema = self.version.columns
        paths = [self._location(folder) for folder in folders]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )


class Change(Snapshot):
    """An uncommitted transaction. Reads still see its base version."""

    def __init__(self, table: Table, fs: FileSystem, load_folder: str):
        super().__init__(table)
        self._files = fs
        self._new_folders = (f"{load_folder}/{number}" for number in itertools.count(1))
        self.folders = dict(self.version.folders)

    def drop(self, partitions: Collection[str] | None = None) -> None:
        """Remove exactly the rows that ``read(partitions)`` returns from the next version."""
        for folder in self.version.folders_of(partitions):
            self.folders.pop(folder, None)

    def written_partitions(self) -> set[str | None]:
        """Return the labels of the partitions this transaction has added a folder to."""
        return {
            self.folders[folder]
            for folder in self.folders.keys() - self.version.folders
        }

    def compact(self, partitions: Collection[str | None], max_folders: int) -> None:
        """Compact small folders in each of ``partitions`` with more than ``max_folders`` of them.

        Large folders are skipped, so the amount of data rewritten does not grow with the table.
        """
        folder_counts = Counter(self.folders.values())
        small_folders = defaultdict(list)
        for folder, label in self.folders.items():
            is_fragmented = label in partitions and folder_counts[label] > max_folders
            if (
                is_fragmented
                and self._files.size(self._location(folder)) < SMALL_FOLDER_BYTES
            ):
                small_folders[label].append(folder)
        if to_compact := [
            f
            for group in small_folders.values()
            if len(group) > max_folders
            for f in group
        ]:
            for folder in to_compact:
                del self.folders[folder]
            self.insert(self._read_folders(to_compact).hint("rebalance"))

    def insert(self, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Append ``rows`` and return the row count along with any additional ``metrics``.

        Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        """
        folder = next(self._new_folders)
        path = f"{self._table.path}/{folder}"
        partitioning = self.version.partitioning
        schema = self.version.columns
        if partitioning is None:
            observed_df, observation = attach_observation(rows, **metrics)
            conform_to_columns(observed_df, schema).write.parquet(path)
            written_folders = {folder: None} if observation.get["rows"] else {}
        else:
            rebalanced_df = rows.withColumn(
                _PARTITION_LABEL_COLUMN, partitioning.label()
            ).hint("rebalance", _PARTITION_LABEL_COLUMN)
            observed_df, observation = attach_observation(rebalanced_df, **metrics)
            write_schema = StructType(list(schema)).add(
                _PARTITION_LABEL_COLUMN, "string"
            )
            conform_to_columns(observed_df, write_schema).write.partitionBy(
                _PARTITION_LABEL_COLUMN
            ).parquet(path)
            names = [
                name
                for name in self._files.names(path)
                if name.startswith(_PARTITION_LABEL_COLUMN)
            ]
            written_folders = {
                f"{folder}/{name}": name.partition("=")[2] for name in names
            }
        self.folders.update(written_folders)
        return observation.get
