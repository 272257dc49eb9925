"""BPE encoding and decoding, with passages shared across documents encoded only once.

Texts are split by content-defined chunking: a rolling hash picks boundaries that depend only on the
preceding bytes, so a passage is split the same way at any offset. Chunks found in several documents
are encoded once and joined back to them. A boundary may fall inside a token, so the text around it
is re-encoded in a growing window until the tokens match those on both sides.

Only documents with a shared chunk are shuffled. The rest are encoded in their input partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.functions.columns import ColumnOrName
from batchload.llm.codec import TOKEN_ID_DTYPE, TokenizerCodec, find_word_boundaries
from batchload.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_DDL, map_joined, texts
from batchload.llm.key_filter import KeyFilter
from batchload.llm.tasks import Columns, from_byte_buffers, map_texts, to_byte_buffers
from batchload.storage import FileSystem, checkpoint

# Gear hash lookup table: for each byte, shift the hash left one bit and add the byte's random value.
_GEAR_HASH_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_HASH_WINDOW = 16
# About two words are re-encoded at each end of a chunk, so shorter chunks are not worth reusing.
_MIN_CHUNK_WORDS = 8
_ID_BYTES = TOKEN_ID_DTYPE.itemsize


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    round_trip: bool = False,
    carry: Mapping[str, Column] | None = None,
    chunk_bytes: int = 512,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    The ids match what the ``tokenizers`` library returns for the full text using the JSON file at
    ``tokenizer_path``, without added special tokens, truncation or padding. ``round_trip`` adds a
    ``decoded`` column with the result of decoding them. ``carry`` columns are passed through.
    ``chunk_bytes`` is the average chunk size and does not affect the result.

    Null or empty texts have no tokens. Duplicate rows are preserved, rows with a null id are
    dropped, and empty input returns an empty DataFrame.
    """
    codec = _load_codec(docs.sparkSession, tokenizer_path)
    occurrences = checkpoint(find_shared_chunks(docs, chunk_bytes))
    text_df = texts(docs, **(carry or {}))
    passthrough_cols = ["doc_id", *(carry or {})]

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = pa.array(list(_assemble_token_ids(codec.value, batch)), pa.binary())
        n_tokens = np.diff(to_byte_buffers(ids)[1]) // _ID_BYTES
        decoded = {"decoded": codec.value.decode_block(ids)} if round_trip else {}
        passthrough = {name: batch[name] for name in passthrough_cols}
        return passthrough | {"n_tokens": n_tokens, "ids": ids} | decoded

    added_ddl = ", n_tokens bigint, ids binary" + ", decoded string" * round_trip
    schema = text_df.select(passthrough_cols).schema.toDDL() + added_ddl
    return map_joined(
        text_df, _encode_chunks(occurrences, codec), occurrences, encode_batch, schema
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and packed ``ids`` into ``doc_id`` and ``text``.

    Special tokens are kept, unknown ids are skipped, and null ids decode to an empty string.
    """
    codec = _load_codec(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "text": codec.value.decode_block(batch["text"]),
        }

    packed_df = encoded_df.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("text"))
    return map_texts(packed_df, decode_batch, "doc_id bigint, text string")


def unpack_ids(ids: ColumnOrName) -> Column:
    """Unpack binary token ids into an array of integers."""
    big_endian = F.regexp_replace(F.hex(ids), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_ids = F.regexp_extract_all(big_endian, F.lit(".{8}"), 0)
    return F.transform(hex_ids, lambda hex_id: F.conv(hex_id, 16, 10).cast("bigint"))


def find_shared_chunks(docs: DataFrame, chunk_bytes: int = 512) -> DataFrame:
    """Find chunks that occur under more than one document id.

    Returns ``DOCUMENT_KEY``, byte offsets ``start`` and ``end``, and ``text`` for each occurrence.
    Only hashes are shuffled to find them, and the result may include Bloom filter false positives.
    If the filter is over capacity, a semi join removes those to avoid extra work downstream.
    """
    text_df = texts(docs)

    def hash_chunks(batch: pa.RecordBatch) -> Columns:
        chunks = _CandidateChunks.of(batch["text"], chunk_bytes)
        return {"doc_id": batch["doc_id"].take(chunks.rows), "key": chunks.keys}

    by_hash = map_texts(text_df, hash_chunks, "doc_id bigint, key bigint").groupBy(
        "key"
    )
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("in_several")
    shared_keys = checkpoint(by_hash.agg(is_shared).filter("in_several").select("key"))
    bloom_filter = KeyFilter.of(shared_keys)

    def extract_occurrences(batch: pa.RecordBatch) -> Columns:
        chunks = _CandidateChunks.of(batch["text"], chunk_bytes)
        maybe_shared = bloom_filter.may_hold(chunks.keys)
        return {
            name: batch[name].take(chunks.rows[maybe_shared]) for name in DOCUMENT_KEY
        } | {
            "start": chunks.starts[maybe_shared],
            "end": chunks.ends[maybe_shared],
            "text": chunks.texts.filter(maybe_shared),
            "key": chunks.keys[maybe_shared],
        }

    occurrences = map_texts(
        text_df,
        extract_occurrences,
        f"{DOCUMENT_KEY_DDL}, start int, end int, text binary, key bigint",
    )
    if bloom_filter.is_overfull:
        occurrences = occurrences.join(shared_keys.hint("merge"), "key", "left_semi")
    return occurrences.drop("key")


@dataclass(frozen=True)
class _CandidateChunks:
    """The chunks in a batch that are long enough to reuse, with row indices and byte ranges."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: pa.Array
    keys: np.ndarray

    @classmethod
    def of(cls, text_array: pa.Array, chunk_bytes: int) -> _CandidateChunks:
        data, offsets = to_byte_buffers(text_array)
        rolling_hash = _GEAR_HASH_TABLE[data]
        window_size = 1
        while window_size < _HASH_WINDOW:
            rolling_hash[window_size:] += rolling_hash[:-window_size] << window_size
            window_size *= 2
        splits = np.flatnonzero(rolling_hash[:-1] <= (2**32 - 1) // chunk_bytes) + 1
        has_full_window = (
            splits - offsets[np.searchsorted(offsets, splits, "right") - 1]
            >= _HASH_WINDOW
        )
        is_char_boundary = data[splits] & 0xC0 != 0x80
        bounds = np.union1d(offsets, splits[has_full_window & is_char_boundary])

        word_counts = np.diff(np.searchsorted(find_word_boundaries(data), bounds))
        selected = np.flatnonzero(word_counts >= _MIN_CHUNK_WORDS)
        row_indices = np.searchsorted(offsets, bounds[selected], "right") - 1
        chunks = from_byte_buffers(data, bounds).take(selected)
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks.to_pylist()), np.uint64)
        starts = bounds[selected] - offsets[row_indices]
        ends = bounds[selected + 1] - offsets[row_indices]
        return cls(row_indices, starts, ends, chunks, keys.view(np.int64))


def _load_codec(spark: SparkSession, path: str) -> Broadcast:
    """Load and broadcast a tokenizer from a driver-local path or any Hadoop file system URI."""
    if ":/" in path:
        definition = FileSystem(spark, path).read_text(path)
    else:
        with open(path, encoding="utf-8") as file:
            definition = file.read()
    return spark.sparkContext.broadcast(TokenizerCodec(definition))


def _encode_chunks(occurrences: DataFrame, codec: Broadcast) -> DataFrame:
    """Encode each distinct chunk once and collect the encoded ``chunks`` per document."""
    occurrences = occurrences.withColumn("digest", F.unhex(F.sha2("text", 224)))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.value.encode_block(*to_byte_buffers(batch["text"]))
        return {"digest": batch["digest"], "ids": ids}

    distinct_chunks = occurrences.select("digest", "text").distinct()
    encoded_chunks = map_texts(
        distinct_chunks, encode_batch, "digest binary, ids binary"
    )
    chunks = F.sort_array(F.collect_list(F.struct("start", "end", "ids")))
    encoded_spans = (
        occurrences.drop("text").distinct().join(encoded_chunks.hint("merge"), "digest")
    )
    return (
        encoded_spans.repartition(*DOCUMENT_KEY)
        .groupBy(DOCUMENT_KEY)
        .agg(chunks.alias("chunks"))
    )


def _assemble_token_ids(
    codec: TokenizerCodec, batch: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield each text's token ids, reusing its encoded ``chunks`` and encoding the gaps."""
    full_texts = batch["text"].cast(pa.binary()).to_pylist()
    layouts, unshared_texts = [], []
    for text, chunks in zip(full_texts, batch["chunks"].to_pylist()):
        shared_ids = {
            (chunk["start"], chunk["end"]): chunk["ids"] for chunk in chunks or ()
        }
        spans = list(pairwise(sorted({0, len(text)}.union(*shared_ids))))
        unshared_texts += [
            text[start:end] for start, end in spans if (start, end) not in shared_ids
        ]
        layouts.append((spans, shared_ids))
    unshared_ids = iter(
        codec.encode_block(
            *to_byte_buffers(pa.array(unshared_texts, pa.binary()))
        ).to_pylist()
    )

    for text, (spans, shared_ids) in zip(full_texts, layouts):
        ids = bytearray()
        word_boundaries = find_word_boundaries(np.frombuffer(text, np.uint8))
        for span in spans:
            span_ids = shared_ids[span] if span in shared_ids else next(unshared_ids)
            _append_piece(codec, text, word_boundaries, ids, span, span_ids)
        yield bytes(ids)


def _append_piece(
    codec: TokenizerCodec,
    text: bytes,
    word_boundaries: np.ndarray,
    ids: bytearray,
    span: tuple[int, int],
    span_ids: bytes,
) -> None:
    """Extend ``ids``, the token ids of the text before ``span``, in place to cover the span.

    A window around the boundary is re-encoded. It matches a side if that side's ids split at the
    window's edge and the token at the edge is unchanged. BPE merges adjacent token pairs, so tokens
    beyond such an edge cannot change. The window doubles until both sides match.
    """
    start, end = span
    if start == 0:
        ids += span_ids
        return
    boundary_idx = int(np.searchsorted(word_boundaries, start))
    margin = 2
    while True:
        low = (
            int(word_boundaries[boundary_idx - margin]) if boundary_idx >= margin else 0
        )
        high_idx = boundary_idx + margin - 1
        high = (
            min(int(word_boundaries[high_idx]), end)
            if high_idx < len(word_boundaries)
            else end
        )
        left_ids, right_ids, window_ids = codec.encode(
            [text[low:start], text[start:high], text[low:high]]
        )
        left_matches = (
            left_ids
            and ids.endswith(left_ids)
            and window_ids[:_ID_BYTES] == left_ids[:_ID_BYTES]
        )
        right_matches = (
            right_ids
            and span_ids.startswith(right_ids)
            and window_ids[-_ID_BYTES:] == right_ids[-_ID_BYTES:]
        )
        if (low == 0 or left_matches) and (high == end or right_matches):
            ids[len(ids) - len(left_ids) :] = window_ids + span_ids[len(right_ids) :]
            return
        margin *= 2
