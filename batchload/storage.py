"""Shared storage utilities: Hadoop file system access, checkpoints and scratch space.

Intermediate results are always written to ``spark.checkpoint.dir``, which is accessible to all
executors, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Tasks buffer a whole row group when reading or writing, so keep row groups small for large rows.
_SCRATCH_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}

Store = Callable[[DataFrame], DataFrame]


def generate_unique_name(prefix: str) -> str:
    """Generate a file or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


class FileSystem:
    """Minimal wrapper around the Hadoop file system of ``location``, used to publish output."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the sorted entry names in ``folder``, or return an empty list if it is missing."""
        if not self.exists(folder):
            return []
        entries = self._hadoop.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"could not move {source} to {target}")

    @contextmanager
    def own_folder(self, parent: str, *, keep: bool = False) -> Iterator[str]:
        """Yield a unique folder path in ``parent``, deleted on exit (only on error if ``keep``)."""
        folder = f"{parent}/{generate_unique_name('load')}"
        completed = False
        try:
            yield folder
            completed = True
        finally:
            if not (keep and completed):
                self._hadoop.delete(self._path(folder), True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="batchload-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{generate_unique_name(purpose)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def attach_observation(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Observe a row count, named ``rows``, and any extra ``metrics`` during the next action.

    Call this immediately before a write. Spark counts each final-stage task once regardless of
    retries, but does not guarantee this for stages before a shuffle.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.count("*").alias("rows"), *metric_cols),
        observation,
    )


def write_and_reread(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` as Parquet; return the reread DataFrame and ``attach_observation`` metrics.

    Unlike a checkpoint, Parquet supports column pruning and provides the size statistics that
    Spark uses to choose broadcast joins.
    """
    observed_df, observation = attach_observation(rows, **metrics)
    observed_df.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder in shared storage that is deleted on exit."""
    parent = get_shared_folder(spark).rstrip("/")
    with FileSystem(spark, parent).own_folder(parent) as folder:
        yield folder


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield an alternative to ``checkpoint`` whose output is deleted on exit.

    Results are stored as compressed Parquet, which suits rows with long text: it takes less space
    than a checkpoint, and column pruning lets later steps skip text they do not need.
    """
    with scratch_folder(spark) as scratch_dir:

        def materialize(rows: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{generate_unique_name('table')}"
            rows.write.options(**_SCRATCH_TABLE_OPTIONS).parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize
