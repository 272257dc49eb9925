"""Helpers for running vectorised Python over a DataFrame's Arrow batches in bounded memory."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchload.storage import generate_unique_name

# Intermediate arrays take tens of bytes per byte of text, so this determines memory use per task.
BLOCK_BYTES = 2 << 20

Columns = dict[str, pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of output columns keyed by name."""
    _ship_package(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused across tasks, so release memory before this one goes idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each block of ``df`` produced by ``iter_text_blocks``."""
    return map_batches(
        df,
        lambda batches: map(func, iter_text_blocks(batches, block_bytes, column)),
        schema,
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with about ``block_bytes`` in ``column``. Oversized rows are never split."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        num_blocks = max(round(offsets[-1] / block_bytes), 1)
        split_points = (
            np.flatnonzero(np.diff(offsets[:-1] * num_blocks // (offsets[-1] + 1))) + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def compute_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given the run lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def sum_by_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values`` delimited by ``offsets``. Empty runs sum to zero."""
    dtype = np.result_type(values, np.int64)
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@cache
def _ship_package(context: SparkContext) -> None:
    """Distribute this package so executors can import it even where it is not installed."""
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        return
    # Spark serves added files to current and future executors, and clears this directory on exit.
    path = Path(
        SparkFiles.getRootDirectory(),
        generate_unique_name("package"),
        f"{package.name}_tasks.zip",
    )
    path.parent.mkdir(parents=True)
    with zipfile.ZipFile(path, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    context.addPyFile(path.as_uri())
