"""Read delimited files as ``(file_id, line_id, raw_line)`` records.

Spark's CSV reader assumes one header for all files, silently repairs malformed quoting, and reads
each file in a single task in multiline mode. None of these behaviors suits deliveries, so they are
read as text and split into fields by ``batchload.operators.deliveries``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from batchload.functions.columns import full_match
from batchload.operators.joins import lookup_table
from batchload.storage import (
    checkpoint,
    attach_observation,
    scratch_folder,
    write_and_reread,
)

FileId = Callable[[Column], Column]


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file. Quotes inside a quoted field are escaped by doubling."""

    separator: str = ","
    quote: str = '"'
    header: bool = True
    line_end: str = "\n"

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or len(self.quote) != 1
            or self.separator == self.quote
        ):
            raise ValueError(
                "separator and quote must be two different single characters"
            )

    @property
    def quoted_text(self) -> str:
        """Regex matching the contents of a quoted field.

        Possessive quantifiers avoid using one stack frame per character on long fields.
        """
        quote = re.escape(self.quote)
        return f"(?:[^{quote}]++|{quote}{quote})*+"

    @property
    def field(self) -> str:
        """Regex matching one field: fully quoted, or without quotes, separators or line breaks."""
        quote = re.escape(self.quote)
        separator = re.escape(self.separator)
        return rf"(?:{quote}{self.quoted_text}{quote}|[^{quote}{separator}\r\n]*+)"


CSV_DIALECT = Dialect()
PIPE_DIALECT = Dialect(separator="|", header=False)


def read_records(
    spark: SparkSession,
    path: str,
    dialect: Dialect = CSV_DIALECT,
    file_id: FileId | None = None,
) -> DataFrame:
    """Read the records of all files under ``path``, including headers.

    ``file_id`` derives a file's id from its path; the default id is the path itself. Files with the
    same id are parts of one delivery, in path order. ``line_id`` is the 1-based line number on
    which a record starts. Files whose names start with ``_`` or ``.`` are skipped as incomplete.

    The lines are checkpointed once; Spark's cleaner removes the checkpoint after its last use.
    """
    return assemble_records(
        read_lines(spark.read, path, dialect), None, dialect, file_id
    )


@contextmanager
def open_records(
    spark: SparkSession,
    path: str,
    dialect: Dialect = CSV_DIALECT,
    file_id: FileId | None = None,
) -> Iterator[DataFrame]:
    """Context manager version of ``read_records`` that deletes the staged lines on exit."""
    with scratch_folder(spark) as scratch_dir:
        yield assemble_records(
            read_lines(spark.read, path, dialect), scratch_dir, dialect, file_id
        )


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    dialect: Dialect = CSV_DIALECT,
) -> DataFrame:
    """Read the physical lines under ``path``, each with its file path and input split offset."""
    lines = reader.text(path, lineSep=dialect.line_end, recursiveFileLookup=True)
    return lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "value AS raw_line",
    )


def assemble_records(
    lines: DataFrame,
    scratch_dir: str | None,
    dialect: Dialect = CSV_DIALECT,
    file_id: FileId | None = None,
) -> DataFrame:
    """Assemble ``read_lines`` output into records, staging it in ``scratch_dir`` or a checkpoint.

    Only lines that open or close a multiline field are sorted, within each input split, so a file
    is assembled with one task per split and single-line records are never shuffled. An unmatched
    quote corrupts only its own line.
    """
    # Positions depend on how the scan is partitioned, so materialize them before reuse.
    position = F.monotonically_increasing_id()
    tagged_df = lines.withColumns({"position": position, "role": _quote_role(dialect)})
    if scratch_dir:
        staged_df, metrics = write_and_reread(
            tagged_df, scratch_dir, marks=F.count("role")
        )
    else:
        observed_df, observation = attach_observation(tagged_df, marks=F.count("role"))
        staged_df = checkpoint(observed_df)
        metrics = observation.get

    split_stats = lookup_table(
        _describe_splits(staged_df, file_id or (lambda path: path))
    )
    numbered_df = staged_df.join(split_stats, ["path", "split"]).withColumn(
        "line_id", F.expr("lines_before + position - first_position + 1")
    )
    physical_lines = numbered_df.select("file_id", "line_id", "raw_line")
    if not metrics["marks"]:
        return physical_lines

    multiline_index = lookup_table(
        _find_multiline_record_lines(numbered_df.filter("role IS NOT NULL"))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "raw_line")))[
        "raw_line"
    ]
    multiline_records = (
        physical_lines.join(multiline_index, ["file_id", "line_id"])
        .groupBy("file_id", "first_line")
        .agg(F.array_join(sorted_lines, dialect.line_end))
    )
    return physical_lines.join(
        multiline_index, ["file_id", "line_id"], "left_anti"
    ).union(checkpoint(multiline_records))


def _quote_role(dialect: Dialect) -> Column:
    """Classify multiline field boundaries as ``opens``, ``closes`` or ``either``; else null."""
    quote = re.escape(dialect.quote)
    separator = re.escape(dialect.separator)
    opens = full_match(
        "raw_line", f"(?:{dialect.field}{separator})*+{quote}{dialect.quoted_text}"
    )
    closes = full_match(
        "raw_line", f"{dialect.quoted_text}{quote}(?:{separator}{dialect.field})*+"
    )
    role = F.when(opens, F.when(closes, "either").otherwise("opens")).when(
        closes, "closes"
    )
    return F.when(F.contains("raw_line", F.lit(dialect.quote)), role)


def _describe_splits(lines: DataFrame, file_id: FileId) -> DataFrame:
    """Return each split's first position and its file's preceding line and boundary line counts."""
    preceding_splits = _preceding_splits_window("path", "split")
    return (
        lines.groupBy("path", "split")
        .agg(
            F.count("*").alias("lines"),
            F.count("role").alias("marks"),
            F.min("position").alias("first_position"),
        )
        .withColumn("file_id", file_id(F.col("path")))
        .withColumns(
            {
                f"{name}_before": F.coalesce(
                    F.sum(name).over(preceding_splits), F.lit(0)
                )
                for name in ("lines", "marks")
            }
        )
    )


def _find_multiline_record_lines(boundary_lines: DataFrame) -> DataFrame:
    """Return ``(file_id, first_line, line_id)`` for every line of each multiline record.

    Opening and closing lines alternate, so an ambiguous line is resolved by its distance from the
    last unambiguous one. ``phase`` is the parity of the opening lines' sequence numbers as of that
    line; it changes only at an unmatched quote.
    """
    split_window = Window.partitionBy("file_id", "lines_before").orderBy("line_id")
    phase = F.expr(
        "CASE role WHEN 'opens' THEN number % 2 WHEN 'closes' THEN 1 - number % 2 END"
    )
    numbered_df = boundary_lines.withColumn(
        "number", F.col("marks_before") + F.row_number().over(split_window)
    )
    phase_df = numbered_df.withColumn(
        "phase", F.last(phase, ignorenulls=True).over(split_window)
    )
    inherited_phase = F.last("last_phase", ignorenulls=True).over(
        _preceding_splits_window("lines_before")
    )
    split_phases = (
        phase_df.groupBy("file_id", "lines_before")
        .agg(F.max_by("phase", "number").alias("last_phase"))
        .withColumn("inherited", inherited_phase)
    )
    is_closing = "number % 2 <> coalesce(phase, inherited, 1)"
    return (
        phase_df.join(split_phases, ["file_id", "lines_before"])
        .groupBy("file_id", F.expr(f"number - int({is_closing}) AS opened_by"))
        .agg(F.min("line_id").alias("first_line"), F.max("line_id").alias("last_line"))
        .filter("last_line > first_line")
        .selectExpr(
            "file_id",
            "first_line",
            "explode(sequence(first_line, last_line)) AS line_id",
        )
    )


def _preceding_splits_window(*order_cols: str) -> WindowSpec:
    return (
        Window.partitionBy("file_id")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
