"""Word tokenisation and hashing. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from batchload.llm.tasks import lengths_to_offsets, to_byte_buffers

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd number nearest to 2**64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_THRESHOLD = 32


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Words:
    """A tokenised block of texts. The words of text ``i`` are ``flat[offsets[i]:offsets[i+1]]``."""

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        flat = tokens.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ]
        return cls(flat.filter(is_word), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across tasks. Reads eight bytes at a time."""
        data, offsets = to_byte_buffers(self.flat)
        uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
        starts, lengths = offsets[:-1], np.diff(offsets)
        hashes, pending = lengths.astype(np.uint64), slice(None)
        for bytes_read in range(0, _LONG_WORD_THRESHOLD, 8):
            chunk = uint64_view[starts[pending] + bytes_read]
            chunk &= _BYTE_PREFIX_MASKS.take(lengths[pending] - bytes_read, mode="clip")
            hashes[pending] = _combine_hashes(hashes[pending], chunk)
            pending = np.flatnonzero(lengths > bytes_read + 8)
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]]) for i in pending
        ]
        return hashes

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces into texts of ``counts[i]`` words."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(counts), self.flat.take(indices)
            ),
            " ",
        )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of every complete n-gram of ``ngram_size`` words, ordered by start position."""
    hashes, window_size = word_hashes, 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = _combine_hashes(hashes[:-step], hashes[step:])
        window_size = window_size + step
    return hashes


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed += right
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed
