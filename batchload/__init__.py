"""Batch loading and roll-ups on Spark.

A load reads rows from a source, cleans them, conforms them to a schema and writes them to a
sink, for one or more batches. This module exports the most commonly used APIs.
"""

from batchload.operators.deliveries import Layout, accept_files, accept_records
from batchload.operators.points import PointShape
from batchload.schema import FLOAT, INTEGER, TEXT, TIME, Schema, numeric
from batchload.session import get_session
from batchload.sinks.base import LoadResult, Strategy
from batchload.sinks.parquet_table import Partitioning, Table
from batchload.sinks.points import LineProtocolSink, SeriesSink
from batchload.sinks.run_log import RunLog
from batchload.sinks.table import TableSink
from batchload.sources.delimited import Dialect, open_records, read_records

__all__ = [
    "FLOAT",
    "INTEGER",
    "TEXT",
    "TIME",
    "Dialect",
    "Layout",
    "LineProtocolSink",
    "LoadResult",
    "Partitioning",
    "PointShape",
    "RunLog",
    "Schema",
    "SeriesSink",
    "Strategy",
    "Table",
    "TableSink",
    "accept_files",
    "accept_records",
    "get_session",
    "numeric",
    "open_records",
    "read_records",
]
