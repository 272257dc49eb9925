"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchload.llm.components import connected_components
from batchload.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_DDL,
    texts,
    join_document_rows,
)
from batchload.llm.gray_index import find_hamming_edges
from batchload.llm.tasks import Columns, map_texts, compute_run_indices, to_byte_buffers
from batchload.llm.words import Words
from batchload.operators.joins import lookup_table
from batchload.storage import checkpoint

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` and 64-bit SimHash ``fingerprint`` of each document.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces, with
    duplicates included. A bit is set if it is set in the XXH64 of more than half of them. A shorter
    text forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = _compute_simhash(
            Words.of(pc.ascii_lower(batch["text"])), shingle_words
        )
        return {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "fingerprint": fingerprints,
        }

    return map_texts(
        texts(docs), fingerprint_batch, f"{DOCUMENT_KEY_DDL}, fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are connected when the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. The search
    is exact. Each distinct fingerprint is indexed once, however many documents share it.

    Null and empty texts all have fingerprint 0 and so form one group. Duplicate rows produce
    duplicate results, rows with a null id are dropped, and empty input gives empty output.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group: the one with the smallest id."""
    groups = _group_near_duplicates(docs, shingle_words, max_distance)
    canonical_keys = (
        groups.filter(F.struct(*DOCUMENT_KEY) == F.col("first"))
        .select(DOCUMENT_KEY)
        .distinct()
    )
    return join_document_rows(canonical_keys, docs).select("row.*")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the fingerprints, each with its group's smallest ``DOCUMENT_KEY`` as ``first``."""
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    edges = find_hamming_edges(
        fingerprints.select(F.col("fingerprint").alias("code")), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = fingerprints.join(roots, "fingerprint", "left")
    members = checkpoint(members.withColumn("root", F.coalesce("root", "fingerprint")))
    canonical_keys = members.groupBy("root").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    )
    return members.join(lookup_table(canonical_keys), "root")


def _compute_simhash(words: Words, shingle_words: int) -> np.ndarray:
    counts = words.counts
    shingle_counts = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    text_indices, positions = compute_run_indices(shingle_counts)
    starts = words.offsets[text_indices] + positions
    ends = np.minimum(starts + shingle_words, words.offsets[text_indices + 1])

    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    buffer, byte_offsets = to_byte_buffers(
        pc.binary_join_element_wise(words.flat, "", " ")
    )
    slices = map(
        slice, byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()
    )
    digests = map(
        xxhash.xxh64_intdigest, map(buffer.tobytes().__getitem__, slices), repeat(_SEED)
    )
    hash_bytes = np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)

    fingerprints = np.zeros((len(counts), 8), np.uint8)
    for byte in range(8):
        histogram = np.bincount(
            text_indices * 256 + hash_bytes[:, byte], minlength=len(counts) * 256
        )
        bit_counts = histogram.reshape(-1, 256) @ _BYTE_TO_BITS
        fingerprints[:, byte] = np.packbits(2 * bit_counts > shingle_counts[:, None])
    return fingerprints.view("<i8").ravel()
