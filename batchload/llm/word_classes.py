"""Word class induction by exchange clustering, which reassigns words to maximise corpus likelihood.

The objective is the likelihood of a class bigram model (Kneser and Ney, 1993). It is optimised in
two steps, both using counts from the whole corpus. First, the most frequent words (the anchors) are
reassigned until convergence; their bigram table has a fixed size. Every other word is then assigned
once, on the executors, to the class that best predicts the classes of its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchload.llm.tasks import (
    Columns,
    from_byte_buffers,
    map_batches,
    map_texts,
    lengths_to_offsets,
    to_byte_buffers,
    iter_text_blocks,
)
from batchload.llm.words import Words
from batchload.storage import checkpoint

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""
# Reserved classes: one for the end-of-text token, one for words with too little data to classify.
END_CLASS, RARE_CLASS = 0, 1

# Use large blocks to reduce shuffle size, since each block emits one row per distinct word.
COUNTING_BLOCK_BYTES = 8 << 20
_MAX_SWEEPS = 12


@dataclass(frozen=True)
class Tokens:
    """Texts as ``codes`` into a local ``vocabulary``: ASCII-lowercased words followed by END."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch) -> Tokens:
        words = Words.of(pc.ascii_lower(block["text"]))
        encoded = words.flat.dictionary_encode()
        return cls(
            pa.concat_arrays([encoded.dictionary, pa.array([END])]),
            np.insert(
                encoded.indices.to_numpy(), words.offsets[1:], len(encoded.dictionary)
            ),
            lengths_to_offsets(words.counts + 1),
        )

    def places_in(self, words: pa.Array) -> np.ndarray:
        """Return the index in ``words`` of each vocabulary entry, or -1 if it is absent."""
        return pc.index_in(self.vocabulary, words).fill_null(-1).to_numpy()


def induce_word_classes(
    rows: DataFrame, classes: int, anchors: int, min_count: int
) -> DataFrame:
    """Build a lexicon from ``text``: every ``word`` with its ``count`` and ``word_class``.

    Words seen fewer than ``min_count`` times stay in ``RARE_CLASS``.
    """
    if not 3 <= classes <= 256:
        raise ValueError("classes must be between 3 and 256")
    anchor_words = _select_anchor_words(rows, anchors, min_count)
    bigrams = _count_anchor_bigrams(rows, anchor_words)
    anchor_classes, class_bigrams = run_exchange_clustering(bigrams, classes)
    gains = _compute_context_gains(class_bigrams)

    def extract_contexts(block: pa.RecordBatch) -> Columns:
        """Return word counts and, for non-anchors, the classes before and after each occurrence."""
        tokens = Tokens.of(block)
        anchor_idx = tokens.places_in(anchor_words)
        labels = anchor_classes[anchor_idx].astype(np.uint8)[tokens.codes]
        positions = np.flatnonzero(anchor_idx[tokens.codes] < 0)
        positions = (
            np.sort(tokens.codes[positions].astype(np.int64) << 32 | positions)
            & 0xFFFFFFFF
        )
        contexts = np.column_stack(
            [labels[positions - 1], labels[positions + 1]]
        ).ravel()
        counts = np.bincount(tokens.codes)
        contexts = from_byte_buffers(
            contexts, lengths_to_offsets(2 * counts * (anchor_idx < 0))
        )
        return {"word": tokens.vocabulary, "count": counts, "around": contexts}

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for words, counts, contexts in _aggregate_contexts(batches, classes):
            anchor_idx = pc.index_in(words, anchor_words).fill_null(-1).to_numpy()
            labels = anchor_classes[anchor_idx]
            is_eligible = (anchor_idx < 0) & (counts >= min_count)
            labels[is_eligible] = RARE_CLASS + np.argmax(
                contexts[is_eligible] @ gains, axis=1
            )
            yield {"word": words, "count": counts, "word_class": labels}

    contexts_df = map_texts(
        rows,
        extract_contexts,
        "word string, count bigint, around binary",
        COUNTING_BLOCK_BYTES,
    )
    contexts_df = contexts_df.repartition("word").sortWithinPartitions("word")
    return checkpoint(
        map_batches(
            contexts_df, assign_classes, "word string, count bigint, word_class int"
        )
    )


def run_exchange_clustering(
    bigrams: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a class label for each row of a bigram count matrix, and the class bigram counts.

    The first row is END and the last covers all non-anchor words; these two are never reassigned.
    """

    def x_log_x(counts: np.ndarray) -> np.ndarray:
        return counts * np.log(np.maximum(counts, 1))

    def x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
        return x_log_x(counts + increment) - x_log_x(counts)

    num_reserved = RARE_CLASS + 1
    labels = num_reserved + np.arange(len(bigrams)) % (classes - num_reserved)
    labels[[0, -1]] = END_CLASS, RARE_CLASS
    membership = np.eye(classes)[labels]
    class_bigrams = membership.T @ bigrams @ membership
    for _ in range(_MAX_SWEEPS):
        previous_labels = labels.copy()
        for word in range(1, len(bigrams) - 1):
            old_class = labels[word]
            self_loops = bigrams[word, word]
            outgoing = np.bincount(labels, bigrams[word], classes)
            incoming = np.bincount(labels, bigrams[:, word], classes)
            frequency = outgoing.sum()
            outgoing[old_class] -= self_loops
            incoming[old_class] -= self_loops
            class_bigrams[old_class] -= outgoing
            class_bigrams[:, old_class] -= incoming
            class_bigrams[old_class, old_class] -= self_loops

            pair_gains = x_log_x_delta(class_bigrams, outgoing) + x_log_x_delta(
                class_bigrams.T, incoming
            )
            np.fill_diagonal(
                pair_gains,
                x_log_x_delta(
                    class_bigrams.diagonal(), outgoing + incoming + self_loops
                ),
            )
            gain = pair_gains.sum(axis=1) - 2 * x_log_x_delta(
                class_bigrams.sum(axis=1) + incoming, frequency
            )
            labels[word] = new_class = num_reserved + np.argmax(gain[num_reserved:])

            class_bigrams[new_class] += outgoing
            class_bigrams[:, new_class] += incoming
            class_bigrams[new_class, new_class] += self_loops
        if np.array_equal(previous_labels, labels):
            break
    return labels, class_bigrams


def collect_count_table(counts_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``(cell, count)`` rows on the executors and collect them into an array of ``shape``."""
    totals = counts_df.groupBy("cell").sum("count").toArrow()
    table = np.zeros(shape)
    table.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return table


def to_sparse_counts(table: np.ndarray) -> Columns:
    """Convert a task's partial count table to sparse rows for ``collect_count_table``."""
    cells = np.flatnonzero(table)
    return {"cell": cells, "count": table.flat[cells]}


def _select_anchor_words(rows: DataFrame, anchors: int, min_count: int) -> pa.Array:
    """Return END followed by the most frequent words."""

    def count_words(block: pa.RecordBatch) -> Columns:
        tokens = Tokens.of(block)
        return {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}

    counts_df = map_texts(
        rows, count_words, "word string, count bigint", COUNTING_BLOCK_BYTES
    )
    top_words_df = (
        counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter((F.col("count") >= min_count) & (F.col("word") != END))
        .orderBy(F.desc("count"), "word")
        .limit(anchors)
    )
    return pa.array([END, *top_words_df.toArrow()["word"].to_pylist()], pa.string())


def _count_anchor_bigrams(rows: DataFrame, anchor_words: pa.Array) -> np.ndarray:
    """Return the anchor bigram count matrix. The last row and column cover all non-anchor words."""
    size = len(anchor_words) + 1

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = np.zeros(size * size, np.int64)
        for tokens in map(Tokens.of, iter_text_blocks(batches)):
            anchor_idx = (tokens.places_in(anchor_words) % size).astype(np.int64)[
                tokens.codes
            ]
            # Each block ends with END, so np.roll also places END before the first word.
            np.add.at(table, np.roll(anchor_idx, 1) * size + anchor_idx, 1)
        yield to_sparse_counts(table)

    return collect_count_table(
        map_batches(rows, count_bigrams, "cell int, count bigint"), (size, size)
    )


def _compute_context_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Return one neighbour's log-likelihood contribution to each candidate class except END_CLASS.

    The first half of the rows is indexed by preceding class, the second half by following class.
    """
    smoothed = class_bigrams + 0.5
    preceding_probs = smoothed / smoothed.sum(axis=0)
    following_probs = smoothed.T / smoothed.sum(axis=1)
    return np.log(np.vstack([preceding_probs, following_probs]))[:, RARE_CLASS:]


def _aggregate_contexts(
    batches: Iterator[pa.RecordBatch], classes: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Aggregate rows sorted by word into words, word counts and neighbouring class counts.

    A word's rows may span batches, so the partial sums for each batch's last word are carried over.
    """
    pending = None
    for batch in batches:
        encoded = batch["word"].cast(pa.string()).dictionary_encode()
        words = encoded.dictionary
        word_idx = encoded.indices.to_numpy().astype(np.int64)
        labels, offsets = to_byte_buffers(batch["around"])
        word_side_idx = (
            np.repeat(word_idx * 2, np.diff(offsets)) + np.arange(len(labels)) % 2
        )
        contexts = np.bincount(
            word_side_idx * classes + labels, minlength=len(words) * 2 * classes
        )
        contexts = contexts.reshape(len(words), -1)
        counts = np.zeros(len(words), np.int64)
        np.add.at(counts, word_idx, batch["count"].to_numpy())
        if pending and pending[0][0] == words[0]:
            counts[:1] += pending[1]
            contexts[:1] += pending[2]
        elif pending:
            yield pending
        yield words[:-1], counts[:-1], contexts[:-1]
        pending = words[-1:], counts[-1:], contexts[-1:]
    if pending:
        yield pending
