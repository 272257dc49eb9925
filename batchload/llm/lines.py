"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchload.functions.columns import bind
from batchload.llm.documents import DOCUMENT_KEY, texts
from batchload.llm.words import WHITE_SPACE, lower_ascii
from batchload.operators.joins import lookup_table
from batchload.storage import checkpoint


def dedup_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Deduplicate lines across documents.

    Each output row has ``doc_id``, the original ``n_lines``, ``n_dropped`` and the remaining
    ``text``.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A-Z
    lower-cased. If a key has at least ``min_length`` code points and occurs under at least
    ``min_documents`` distinct ids, its lines are dropped from all but the largest of those ids.

    A null or empty text counts as one empty line, and a text becomes empty if all its lines are
    dropped. Duplicate rows count as one document and produce duplicate output rows. Rows without
    an id are dropped.
    """
    marked = _mark_duplicate_lines(
        docs.select("doc_id", "text"), min_documents, min_length
    )
    return marked.select(
        "doc_id",
        F.size(_split_lines(F.col("row.text"))).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.coalesce(_deduplicated_text(), F.lit("")).alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in ``dedup_lines``.

    Rows with no dropped lines are unchanged.
    """
    marked = _mark_duplicate_lines(docs, min_documents, min_length)
    cleaned = marked.select(
        F.col("row").withField("text", _deduplicated_text()).alias("row")
    )
    return cleaned.select("row.*")


def _mark_duplicate_lines(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return each document's ``row`` and the positions of its ``dropped`` lines (null if none)."""
    lines = checkpoint(_hash_lines(docs, min_length))
    line_stats = lines.groupBy("hash").agg(
        F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
    )
    frequent_lines = lookup_table(
        line_stats.filter(F.col("documents") >= min_documents).drop("documents")
    )
    dropped_positions = (
        lines.join(frequent_lines, "hash")
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set("position").alias("dropped"))
    )
    keyed_docs = texts(docs, row=F.struct("*")).drop("text")
    return keyed_docs.join(lookup_table(dropped_positions), DOCUMENT_KEY, "left")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit key hash of each line whose key meets ``min_length``."""
    lines = texts(docs).select(
        *DOCUMENT_KEY,
        F.posexplode(_split_lines(F.col("text"))).alias("position", "line"),
    )
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    digest = F.unhex(F.md5(lower_ascii(stripped)))
    return lines.filter(F.length(stripped) >= min_length).select(
        *DOCUMENT_KEY, "position", digest.alias("hash")
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _deduplicated_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: F.get(lines, position)),
            "\n",
        )

    text = F.col("row.text")
    return F.when(F.col("dropped").isNull(), text).otherwise(
        bind(_split_lines(text), join_remaining_lines)
    )
