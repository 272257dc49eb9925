"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)``. Its output is written as Parquet to the shared folder
and becomes the next stage's ``docs``, so executor loss recomputes at most part of one stage.

Every stage drops rows with a null ``doc_id`` and returns empty output for empty input. All but the
last pass extra columns through, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.llm import bpe, lines, mixing, quality, simhash
from batchload.llm.ordering import apply_with_stored_position
from batchload.llm.queries import (
    CURRICULUM,
    LINE_DEDUP_PARAMS,
    MIX_PARAMS,
    SIMHASH_PARAMS,
    SITE_COLUMNS,
    read_table,
    get_tokenizer_path,
)
from batchload.storage import new_scratch_path, write_and_reread


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or that contain no words."""
    return quality.drop_low_quality(
        docs, read_table(spark, data_dir, "labels"), **SITE_COLUMNS
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines repeated across many documents and recompute ``n_chars``.

    A document with every line removed is kept with empty text, and null text stays null.
    """
    cleaned_df = lines.drop_repeated_lines(docs, **LINE_DEDUP_PARAMS)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates, duplicate rows or empty texts."""
    return simhash.drop_near_duplicates(docs, **SIMHASH_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return documents in training order, each repeated as often as the curriculum samples it.

    Null is treated as its own source. Duplicate rows count as one document, and empty documents
    are excluded.
    """
    return mixing.mix_documents(
        docs, mixing.assign_schedules_round_robin(docs, CURRICULUM), **MIX_PARAMS
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids, training ``position`` and the SHA-256 of its decoded text.

    Null or empty text yields no tokens, and duplicate rows are each encoded.
    """
    encoded_df = apply_with_stored_position(
        docs,
        lambda passthrough_cols: bpe.encode(
            docs, get_tokenizer_path(), round_trip=True, carry=passthrough_cols
        ),
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Intermediate outputs are written by stage name under ``out_dir``, which defaults to a new path
    in the shared folder.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs, _ = write_and_reread(stage(spark, docs, data_dir), f"{out_dir}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
