"""Executor-side tokenizer wrapper for batches of texts, with token ids packed into bytes."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from batchload.llm.tasks import from_byte_buffers, to_byte_buffers

# Ids are packed as little-endian uint32, the format that training data loaders memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]
)
_PROBE_TEXT = "It's 12:30,  isn't it?\n Straße \t №5 -- of the ΟΔΟΣ é x  y 北京 !"


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces that directly precede a word in UTF-8 data."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]


class TokenizerCodec:
    """A tokenizer built from a JSON ``definition``, with truncation and padding disabled.

    Broadcast it so that each worker loads it once and keeps a bounded cache of encoded words.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._known_words: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text into packed token ids, bypassing the word cache."""
        strings = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode texts stored in a contiguous buffer, returning the same ids as ``encode``."""
        if self._keeps_words_apart:
            return self._encode_by_word(data, offsets)
        return pa.array(
            self.encode(from_byte_buffers(data, offsets).to_pylist()), pa.large_binary()
        )

    def decode_block(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of ids, keeping special tokens and skipping unknown ids."""
        data, offsets = to_byte_buffers(packed_ids)
        ids = data.view(TOKEN_ID_DTYPE)
        bounds = offsets // TOKEN_ID_DTYPE.itemsize
        if self._tokenizer.decoder is None and ids.max(initial=0) < len(self._tokens):
            # Without a decoder the library joins tokens with spaces, which Arrow can vectorize.
            tokens = self._tokens.take(ids)
            if not tokens.null_count:
                return pc.binary_join(
                    pa.LargeListArray.from_arrays(bounds, tokens), " "
                )
        sequences = [part.tolist() for part in np.split(ids, bounds[1:])[:-1]]
        decoded = self._tokenizer.decode_batch(sequences, skip_special_tokens=False)
        return pa.array(decoded, pa.string())

    def _encode_by_word(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_word_boundaries(data)] = True
        # A trailing space is not a word boundary: the next word belongs to another text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, boundaries).dictionary_encode()
        encoded_words = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = to_byte_buffers(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        return from_byte_buffers(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        cache = self._known_words
        encoded = list(map(cache.get, words))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), 1000):
            indices = cache_misses[start : start + 1000]
            for idx, ids in zip(indices, self.encode([words[idx] for idx in indices])):
                encoded[idx] = ids
                if (
                    len(cache) < _MAX_CACHED_WORDS
                    and len(words[idx]) <= _MAX_CACHED_WORD_LENGTH
                ):
                    cache[words[idx]] = ids
        return encoded

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _keeps_words_apart(self) -> bool:
        """Whether the tokenizer splits at every word boundary and encodes words independently."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        probe = _PROBE_TEXT.encode()
        if (
            pre_tokenizer is None
            or len(pre_tokenizer.pre_tokenize_str("of the , , 1 1")) < 6
        ):
            return False
        ids_by_word = self._encode_by_word(
            np.frombuffer(probe, np.uint8), np.array([0, len(probe)])
        )
        return ids_by_word.to_pylist() == self.encode([probe])

    @cached_property
    def _tokens(self) -> pa.Array:
        vocab_size = self._tokenizer.get_vocab_size()
        return pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
