"""Sinks for time-series points: a series table and line-protocol files for bulk import."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from batchload.batch import EMPTY_BATCH, Batch, Batches
from batchload.functions.columns import column
from batchload.operators.conform import conform
from batchload.operators.points import (
    PointShape,
    in_nanosecond_range,
    to_line_protocol,
    parse_tag_set,
    to_points,
)
from batchload.schema import FLOAT, INTEGER, TEXT, TIME, Schema, normalise_column_names
from batchload.sinks.base import LoadResult, Strategy
from batchload.sinks.folders import (
    FOLDER,
    Publisher,
    folder_name_of,
    with_folders,
    write_text,
)
from batchload.sinks.parquet_table import Increment, Partitioning, Table
from batchload.sinks.table import TableSink
from batchload.storage import attach_observation

STORED_POINTS_SCHEMA = Schema(
    {
        "series": TEXT,
        "point_time": TIME,
        "tag_set": TEXT,
        "values": MapType(TEXT, FLOAT),
        "sequence": ArrayType(INTEGER),
    },
    key=("point_time", "series", "tag_set"),
)


def open_series_table(spark: SparkSession, path: str, grain: str = "day") -> Table:
    """Open or create a table of points, partitioned by ``grain``."""
    return Table.ensure(
        spark, path, STORED_POINTS_SCHEMA.struct, Partitioning("point_time", grain)
    )


class _PointSink:
    shape: PointShape

    @property
    def schema(self) -> Schema:
        return self.shape.schema

    def conform(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Add missing declared columns. Undeclared columns are kept, to be classified per value."""
        return conform(df, self.schema.laid_over(df.schema), carry)


@dataclass(frozen=True)
class SeriesSink(_PointSink):
    """Upserts rows as points, fully replacing any point with the same series, tags and time.

    The timestamp is part of the key, so a write reads only the partitions it has points for.

    Attributes:
        table: A table returned by ``open_series_table``.
        shape: The mapping from rows to points.
        sequence: Integer input columns that order points with the same key; the highest is kept,
            regardless of arrival order. If omitted, later loads overwrite earlier ones, and a
            single load must not contain duplicate keys.
    """

    table: Table
    shape: PointShape
    sequence: str | Sequence[str] = ()

    @property
    def name(self) -> str:
        return self.table.name

    def write(
        self,
        df: DataFrame,
        batch: Batches = EMPTY_BATCH,
        load_time: datetime | None = None,
        increment: Increment | None = None,
    ) -> LoadResult:
        sequence_cols = normalise_column_names(self.sequence)
        points_df = to_points(
            self.conform(df), self.shape, load_time, carry=sequence_cols
        )
        if has_sequence := bool(sequence_cols):
            points_df = points_df.withColumn(
                "sequence", F.array(*map(column, sequence_cols))
            )
        upsert_sink = TableSink(
            self.table,
            strategy=Strategy.UPSERT,
            schema=STORED_POINTS_SCHEMA,
            order_by="sequence" if has_sequence else (),
            keep_newer=has_sequence,
            null_keys_match=True,
        )
        return upsert_sink.write(points_df, increment=increment)

    def read(self) -> DataFrame:
        """Read the stored points."""
        tags = parse_tag_set(F.col("tag_set")).alias("tags")
        return self.table.read().select("series", "point_time", tags, "values")


@dataclass(frozen=True)
class LineProtocolSink(_PointSink):
    """Writes rows as line-protocol files at ``root/batch_id``, overwriting the batch's output.

    Rows whose timestamp is null or outside the protocol's range are skipped and counted.
    """

    root: str
    shape: PointShape

    @property
    def name(self) -> str:
        return self.root.rstrip("/").rpartition("/")[2]

    def write(
        self,
        df: DataFrame,
        batch: Batches = EMPTY_BATCH,
        load_time: datetime | None = None,
    ) -> LoadResult:
        df = self.conform(df)
        partition_by = [FOLDER] if isinstance(batch, DataFrame) else []
        if partition_by:
            df, expected_folders = with_folders(
                df, batch, self.schema.partition_columns
            )
            df = df.hint("rebalance", FOLDER)
        observed_df, observation = attach_observation(df)
        valid_df = observed_df.filter(
            in_nanosecond_range(column(self.shape.time_column).try_cast(TIME))
        )
        lines_df = to_line_protocol(
            to_points(valid_df, self.shape, carry=partition_by, values_as_text=True),
            partition_by,
        )
        publisher = Publisher(df.sparkSession, self.root)
        with publisher.staging() as staging_dir:
            line_count = write_text(lines_df, staging_dir, *partition_by)
            if partition_by:
                publisher.replace(
                    publisher.staged_batches(
                        staging_dir, expected_folders, "part-0.txt"
                    )
                )
            else:
                publisher.replace({folder_name_of(batch): staging_dir})
        input_count = observation.get["rows"]
        message = f"Wrote {line_count} lines to {self.root} and skipped {input_count - line_count} rows"
        return LoadResult.logged(input_count, message)

    def read(self, spark: SparkSession, batch: Batch = EMPTY_BATCH) -> DataFrame:
        """Read the lines written for ``batch`` into a ``point_line`` column."""
        folder = f"{self.root}/{folder_name_of(batch)}"
        return spark.read.text(folder, lineSep="\n").toDF("point_line")
