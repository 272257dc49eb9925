"""Score documents with a class-based trigram language model (Brown et al., 1992).

A token's probability is the transition probability of its class given the previous two classes,
times its emission probability within that class. Transitions are smoothed by Witten-Bell
interpolation down to the uniform distribution. Out-of-vocabulary words are treated as one extra
member of the rare class, with the combined frequency of all words seen only once.

The lexicon contains every training word and stays distributed. Only a bounded subset of the most
frequent words is broadcast. All other tokens are looked up by a join, which then has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchload.llm.documents import texts
from batchload.llm.tasks import (
    Columns,
    from_byte_buffers,
    map_batches,
    map_texts,
    to_byte_buffers,
    sum_by_offsets,
    iter_text_blocks,
)
from batchload.llm.word_classes import (
    COUNTING_BLOCK_BYTES,
    END,
    END_CLASS,
    RARE_CLASS,
    Tokens,
    to_sparse_counts,
    induce_word_classes,
    collect_count_table,
)
from batchload.storage import checkpoint

# Per-document aggregates over each token's count in the training data.
_TOKEN_AGGREGATES = {
    "n_known": "count_if(count > 0)",
    "log_counts": "sum(log10(greatest(count, 1)))",
    "log_counts_plus_one": "sum(log10(count + 1))",
}
_MAX_BROADCAST_WORD_LENGTH = 32


def score_documents(
    docs: DataFrame,
    held_out: Column,
    classes: int = 48,
    anchors: int = 1024,
    min_count: int = 5,
    broadcast_words: int = 400_000,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Tokens are the words with A-Z lower-cased, followed by an end token. Each output row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-one smoothed unigrams), ``score`` (log10 probability
    under the model) and the model's ``perplexity``. See ``word_classes`` for ``classes``,
    ``anchors`` and ``min_count``. ``broadcast_words`` limits the broadcast size and does not affect
    the result.

    A null or empty text has only the end token. A null ``held_out`` is treated as false. With no
    training documents, every token is unknown and all classes are equally likely. Duplicate rows
    are each counted and produce duplicate output rows. Rows without an id are dropped.
    """
    text_df = texts(docs, held_out=F.coalesce(held_out, F.lit(False))).drop("version")
    lexicon = induce_word_classes(
        text_df.filter("NOT held_out").select("text"), classes, anchors, min_count
    )
    class_stats = lexicon.groupBy("word_class").agg(
        F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1)
    )
    class_sizes = np.zeros(classes)
    vocab_size = 0
    unknown_count = 1
    for word_class, token_count, n_words, n_singletons in class_stats.collect():
        class_sizes[word_class] = token_count
        vocab_size = vocab_size + n_words
        unknown_count = unknown_count + n_singletons
    train_tokens = int(class_sizes.sum())
    class_sizes[RARE_CLASS] += unknown_count

    tagged = checkpoint(_tag_tokens(text_df, lexicon, broadcast_words))
    trigram_counts = _count_trigrams(
        tagged.filter("NOT held_out").select("classes"), classes
    )
    # Emission probability is word count / class size. Divide here; log_counts has the numerator.
    log_weights = np.log10(
        compute_transition_probabilities(trigram_counts) / np.maximum(class_sizes, 1)
    )
    log_weights_bc = docs.sparkSession.sparkContext.broadcast(log_weights)

    def score_transitions(block: pa.RecordBatch) -> Columns:
        class_ids, offsets = to_byte_buffers(block["classes"])
        token_scores = log_weights_bc.value.ravel()[
            _compute_trigram_indices(class_ids, classes)
        ]
        totals = {
            "n_tokens": np.diff(offsets),
            "log_steps": sum_by_offsets(token_scores, offsets),
        }
        return dict(zip(block.column_names, block.columns)) | totals

    schema = (
        tagged.drop("classes").schema.toDDL() + ", n_tokens bigint, log_steps double"
    )
    n_tokens = F.col("n_tokens")
    n_known = F.col("n_known")
    base_score = F.col("log_counts_plus_one") - n_tokens * math.log10(
        train_tokens + vocab_size + 1
    )
    score = (
        F.col("log_steps")
        + F.col("log_counts")
        + (n_tokens - n_known) * math.log10(unknown_count)
    )
    return map_texts(tagged, score_transitions, schema, column="classes").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def compute_transition_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed probability of each class given the previous two classes."""
    probabilities = np.full(len(trigram_counts), 1 / len(trigram_counts))
    for counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        n_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
        context_counts = counts.sum(axis=-1, keepdims=True)
        probabilities = (counts + n_successors * probabilities) / (
            context_counts + n_successors
        )
    return probabilities


def _tag_tokens(df: DataFrame, lexicon: DataFrame, broadcast_words: int) -> DataFrame:
    """Compute each row's ``_TOKEN_AGGREGATES`` and ``classes``, encoded as one byte per token."""
    frequent_words_bc = df.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(lexicon, broadcast_words)
    )

    def tag_frequent_tokens(block: pa.RecordBatch) -> Columns:
        words, counts, word_classes = frequent_words_bc.value
        tokens = Tokens.of(block)
        word_indices = tokens.places_in(words)
        count = counts[word_indices]
        word_class = word_classes[word_indices]
        unmatched = np.flatnonzero((word_indices < 0)[tokens.codes])
        unmatched_offsets = np.searchsorted(unmatched, tokens.offsets).astype(np.int32)
        positions = unmatched - np.repeat(
            tokens.offsets[:-1], np.diff(unmatched_offsets)
        )
        word_stats = (count > 0, np.log10(np.maximum(count, 1)), np.log10(count + 1))
        sums = [
            sum_by_offsets(values[tokens.codes], tokens.offsets)
            for values in word_stats
        ]
        return dict(zip(_TOKEN_AGGREGATES, sums)) | {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "classes": from_byte_buffers(word_class[tokens.codes], tokens.offsets),
            "places": pa.ListArray.from_arrays(
                unmatched_offsets, positions.astype(np.int32)
            ),
            "words": pa.ListArray.from_arrays(
                unmatched_offsets, tokens.vocabulary.take(tokens.codes[unmatched])
            ),
        }

    def apply_class_updates(block: pa.RecordBatch) -> Columns:
        class_ids, offsets = to_byte_buffers(block["classes"])
        class_ids = class_ids.copy()
        updates = block["fixes"].flatten().to_numpy()
        row_starts = offsets[pc.list_parent_indices(block["fixes"]).to_numpy()]
        class_ids[row_starts + updates // 256] = updates % 256
        updated_columns = {"classes": from_byte_buffers(class_ids, offsets)}
        return dict(zip(block.column_names, block.columns)) | updated_columns

    schema = (
        "doc_id bigint, held_out boolean, classes binary,"
        "n_known bigint, log_counts double, log_counts_plus_one double"
    )
    partial_schema = f"{schema}, places array<int>, words array<string>"
    partially_tagged = map_texts(
        df, tag_frequent_tokens, partial_schema, COUNTING_BLOCK_BYTES
    )
    partially_tagged = checkpoint(
        partially_tagged.withColumn("row", F.monotonically_increasing_id())
    )
    packed_update = F.when(
        F.col("word_class") != RARE_CLASS, F.expr("places * 256L + word_class")
    )
    lookup_results = (
        partially_tagged.select("row", F.inline(F.arrays_zip("places", "words")))
        .join(lexicon.hint("merge"), F.col("words") == F.col("word"))
        .select("row", "count", packed_update.alias("fix"))
        .repartition("row")
        .groupBy("row")
        .agg(
            F.collect_list("fix").alias("fixes"),
            *(
                F.expr(agg_sql).alias(f"more_{name}")
                for name, agg_sql in _TOKEN_AGGREGATES.items()
            ),
        )
    )
    joined = partially_tagged.drop("places", "words").join(
        lookup_results.hint("merge"), "row", "left"
    )
    total_exprs = [
        f"{name} + coalesce(more_{name}, 0) AS {name}" for name in _TOKEN_AGGREGATES
    ]
    joined = joined.selectExpr("doc_id", "held_out", "classes", "fixes", *total_exprs)
    return map_texts(joined, apply_class_updates, schema, column="classes")


def _collect_frequent_words(
    lexicon: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Collect END and up to ``limit`` frequent short words, with their counts and classes.

    The count and class arrays end with a fallback entry for all other words. Words are selected in
    whole log2 frequency buckets to avoid sorting the lexicon.
    """
    short_words = lexicon.filter(F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequency_bucket = F.floor(F.log2("count"))
    min_bucket, cumulative_words = math.inf, 0
    for bucket, words in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_words += words
        if cumulative_words <= limit:
            min_bucket = bucket
    table = short_words.filter(
        (frequency_bucket >= min_bucket) | (F.col("word") == END)
    ).toArrow()
    words = table["word"].cast(pa.string()).combine_chunks()
    # The appended END entry is matched only when the training set is empty.
    return (
        pa.concat_arrays([words, pa.array([END])]),
        np.append(table["count"].to_numpy(), [0, 0]),
        np.append(table["word_class"].to_numpy(), [END_CLASS, RARE_CLASS]).astype(
            np.uint8
        ),
    )


def _count_trigrams(tagged: DataFrame, classes: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(classes**3, np.int64)
        for block in iter_text_blocks(batches, column="classes"):
            np.add.at(
                counts,
                _compute_trigram_indices(to_byte_buffers(block["classes"])[0], classes),
                1,
            )
        yield to_sparse_counts(counts)

    return collect_count_table(
        map_batches(tagged, count_partition, "cell int, count bigint"), (classes,) * 3
    )


def _compute_trigram_indices(class_ids: np.ndarray, classes: int) -> np.ndarray:
    """Return the flat trigram index of each token in a concatenation of complete texts.

    Each text starts with a context of two end tokens.
    """
    lag1 = np.roll(class_ids, 1).astype(np.int32)
    lag2 = np.where(lag1 == END_CLASS, END_CLASS, np.roll(lag1, 1))
    return (lag2 * classes + lag1) * classes + class_ids
