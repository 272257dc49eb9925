"""Jobs that run the operators with production settings on the corpus tables in a data directory.

Each job reports on every row. Large outputs such as texts and token ids are replaced with SHA-256
digests, so that runs are cheap to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.llm import bpe, mixing
from batchload.llm.embedding_dedup import find_near_duplicate_vectors
from batchload.llm.language_model import score_documents
from batchload.llm.lines import dedup_lines
from batchload.llm.neighbours import find_nearest_neighbours
from batchload.llm.pii import PII_PATTERNS, find_personal_data
from batchload.llm.quality import score_quality
from batchload.llm.simhash import find_near_duplicates
from batchload.llm.substrings import remove_repeated_spans
from batchload.session import configure

SIMHASH_PARAMS = {"shingle_words": 4, "max_distance": 4}
# The documents have no URL, so use the source as the host and the language as the path.
SITE_COLUMNS = {"host": "source", "path": "lang"}
LINE_DEDUP_PARAMS = {"min_documents": 3, "min_length": 20}
MIX_PARAMS = {"budget": 1.5, "max_epochs": 2}
# Weights at the start, middle and end of training. They average 5, 2 and 1 over the full run.
CURRICULUM = ((6.5, 5.0, 3.5), (1.0, 2.0, 3.0), (0.5, 1.0, 1.5))
TOKENIZER_FILE = "word_bpe_49k.json"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Documents are large, so use small Arrow batches unless configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether to keep it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, **SITE_COLUMNS)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, get_tokenizer_path(tokenizer_dir), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the cleaned text."""
    return _replace_text_with_digest(
        dedup_lines(read_table(spark, data_dir, "documents"), **LINE_DEDUP_PARAMS)
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's curriculum allocation and its first and last training positions."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_schedules_round_robin(docs, CURRICULUM), **MIX_PARAMS
    )
    return plan.select(
        *plan.drop("positions").columns,
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained on 6/7 of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and text digest."""
    cleaned_df = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    return _replace_text_with_digest(cleaned_df.drop("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the standard-format matches."""
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"))
    seed_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(seed_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return pii_df.select(
        "doc_id",
        *map(count_spans, PII_PATTERNS),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _replace_text_with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")
