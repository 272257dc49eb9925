"""Fixtures shared by all tests."""

from __future__ import annotations

import random
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from batchload import get_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import read_sample_rows, write_source

# Tests run many tiny queries, so JVM startup time matters more than peak throughput.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session with two attempts per task and a non-UTC zone to expose time zone bugs."""
    session = get_session(
        "tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each source table's smallest sample plus edge-case rows, shuffled across two files."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, edge_case_rows in EDGE_CASE_ROWS.items():
        rows = read_sample_rows(name) + edge_case_rows
        random.Random(name).shuffle(rows)
        write_source(tables_dir, name, rows[::2])
        write_source(tables_dir, name, rows[1::2])
    return str(tables_dir)
