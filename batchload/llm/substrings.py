"""Exact substring deduplication using matching statistics over suffix automata.

The reference is the corpus itself, reduced to the distinct segments that may contain a repeat and
sharded by group (see ``passages``). A suffix automaton is built for each shard. Matching text
against it gives, at every word, the longest sequence ending there that occurs at least twice; the
maximal spans where that length reaches the threshold are removed.

Automata for the most duplicated passages are broadcast, up to a size limit, and documents are
matched against them map-side. That covers all of a small corpus, and the hot passages of a large
one. The remaining shards are matched within the tasks that build their automata.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchload.llm.documents import DOCUMENT_KEY, map_joined, texts
from batchload.llm.passages import (
    Passages,
    choose_anchor_length,
    deduplicate_segments,
    find_candidate_segments,
)
from batchload.llm.suffix_automaton import RepeatAutomaton
from batchload.llm.tasks import Columns, map_batches, sum_by_offsets
from batchload.llm.words import Words
from batchload.operators.joins import lookup_table
from batchload.storage import Store, checkpoint, scratch_tables

_SPAN_TYPE = "struct<start int, end int>"


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 35,
    shard_words: int = 30_000,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once.

    Repeats are detected on the original input and all occurrences are removed, including those
    within one document. Each result row has ``doc_id``, ``n_words``, ``n_removed``, the removed
    ``spans`` (word offsets, end exclusive) and the remaining ``text``, joined by single spaces.

    A shard holds about ``shard_words`` words, and the broadcast shards at most ``broadcast_words``
    in total. Neither setting affects the result.

    Null or empty texts have no words. Duplicate rows count as repeats, so both are emptied if they
    have at least ``min_words`` words. Rows with a null id are dropped.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts_df = texts(docs)
    anchor_length = choose_anchor_length(min_words)
    with scratch_tables(docs.sparkSession) as store:
        automata, repeated_spans = _match_reference(
            texts_df, min_words, shard_words, broadcast_words, store
        )

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        spans = batch["spans"].flatten()
        text_starts = words.offsets[pc.list_parent_indices(batch["spans"]).to_numpy()]
        starts, ends = (
            [text_starts + spans.field(x).to_numpy()] for x in ("start", "end")
        )
        passages = Passages.cut(words, min_words, anchor_length)
        for anchors, automaton in automata.value:
            candidates = passages.subset(np.isin(passages.anchors, anchors))
            match_lengths = automaton.matching_statistics(
                candidates.as_words(), min_words
            )
            ends.append(candidates.places()[match_lengths >= min_words] + 1)
            starts.append(ends[-1] - min_words)
        cleaned = _remove_spans(words, np.concatenate(starts), np.concatenate(ends))
        return {"doc_id": batch["doc_id"]} | cleaned

    spans_by_doc = (
        repeated_spans.repartition(*DOCUMENT_KEY)
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_list("span").alias("spans"))
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans array<{_SPAN_TYPE}>, text string"
    return map_joined(texts_df, spans_by_doc, repeated_spans, deduplicate_batch, schema)


def _match_reference(
    texts_df: DataFrame,
    min_words: int,
    shard_words: int,
    broadcast_words: int,
    store: Store,
) -> tuple[Broadcast, DataFrame]:
    """Return the hot shards' automata and each document's repeated ``span`` in the other shards.

    Neither result depends on the intermediate text materialized through ``store``.
    """
    anchor_length = choose_anchor_length(min_words)
    segments = find_candidate_segments(
        texts_df.withColumn("copies", F.expr("1L")), min_words, anchor_length, store
    )
    reference = store(deduplicate_segments(segments))
    hot_df, oversized_df, regular_df = _split_reference(
        reference, broadcast_words, shard_words
    )
    automata = _broadcast_automata(
        _build_shards(hot_df, shard_words), min_words, anchor_length
    )
    repeats = _find_repeats_in_shards(_build_shards(regular_df, shard_words), min_words)
    if not oversized_df.isEmpty():
        # A common phrase can anchor more distinct passages than fit in a shard. Split these
        # skewed groups again, using each window as its own anchor.
        parent_segments = store(
            oversized_df.selectExpr("digest AS whole", "copies", "text")
        )
        subsegments = find_candidate_segments(
            parent_segments, min_words, min_words, store
        )
        shards = _build_shards(store(deduplicate_segments(subsegments)), shard_words)
        subsegment_repeats = _find_repeats_in_shards(shards, min_words)
        repeats = repeats.union(
            _merge_overlapping_spans(
                _map_spans_to_texts(subsegment_repeats, subsegments, ["whole"]), "whole"
            )
        )
    return automata, checkpoint(_map_spans_to_texts(repeats, segments, DOCUMENT_KEY))


def _split_reference(
    reference: DataFrame, broadcast_words: int, shard_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split into the most duplicated groups to broadcast, oversized groups, and the rest."""
    groups = checkpoint(
        reference.groupBy("group").agg(
            F.sum("words").alias("words"),
            F.floor(4 * F.log2(F.avg("copies"))).alias("heat"),
        )
    )
    fits_in_shard = F.col("words") <= shard_words // 2
    min_hot_bucket, total_words = math.inf, 0
    for frequency_bucket, word_count in sorted(
        groups.filter(fits_in_shard).groupBy("heat").sum("words").collect()
    )[::-1]:
        total_words += word_count
        if total_words <= broadcast_words:
            min_hot_bucket = frequency_bucket
    hot_groups = F.broadcast(
        groups.filter(fits_in_shard & (F.col("heat") >= min_hot_bucket)).select("group")
    )
    oversized_groups = lookup_table(groups.filter(~fits_in_shard).select("group"))
    return (
        reference.join(hot_groups, "group", "left_semi"),
        reference.join(oversized_groups, "group", "left_semi"),
        reference.join(hot_groups, "group", "left_anti").join(
            oversized_groups, "group", "left_anti"
        ),
    )


def _build_shards(reference: DataFrame, shard_words: int) -> DataFrame:
    """Hash-partition segments by group and collect each shard's segments into ``stretches``."""
    num_shards = (reference.agg(F.sum("words")).first()[0] or 0) // shard_words + 1
    shard = F.pmod(F.xxhash64("group"), F.lit(num_shards)).alias("shard")
    sharded_df = reference.select(
        shard, F.struct("digest", "copies", "text").alias("stretch")
    )
    shards = sharded_df.repartition("shard").groupBy("shard")
    return shards.agg(F.collect_list("stretch").alias("stretches"))


def _build_automata(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, Words, RepeatAutomaton]]:
    """Yield the segments, words and suffix automaton of each shard."""
    for segments in (shard.values for batch in batches for shard in batch["stretches"]):
        words = Words.of(segments.field("text"))
        yield segments, words, RepeatAutomaton.build(
            words, segments.field("copies").to_numpy()
        )


def _broadcast_automata(
    shards: DataFrame, window_size: int, anchor_length: int
) -> Broadcast:
    """Build the automata on the executors and broadcast each with the anchors it covers."""

    def build_serialized_automata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for _, words, automaton in _build_automata(batches):
            anchors = np.unique(Passages.cut(words, window_size, anchor_length).anchors)
            yield {"automaton": [pickle.dumps((anchors, automaton))]}

    automaton_rows = map_batches(
        shards, build_serialized_automata, "automaton binary"
    ).collect()
    return shards.sparkSession.sparkContext.broadcast(
        [pickle.loads(row[0]) for row in automaton_rows]
    )


def _find_repeats_in_shards(shards: DataFrame, min_words: int) -> DataFrame:
    """Match each shard against its automaton, returning a ``digest`` per repeated ``span``."""

    def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segments, words, automaton in _build_automata(batches):
            ends = (
                np.flatnonzero(
                    automaton.matching_statistics(words, min_words) >= min_words
                )
                + 1
            )
            spans = _mask_to_spans(
                words, _build_coverage_mask(words, ends - min_words, ends)
            )
            digests = segments.field("digest").take(pc.list_parent_indices(spans))
            yield {"digest": digests, "span": spans.flatten()}

    return map_batches(shards, match_shards, f"digest binary, span {_SPAN_TYPE}")


def _map_spans_to_texts(
    repeats: DataFrame, segments: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Map each segment-relative ``span`` to its offsets in every text containing the segment."""
    shifted_span = F.struct(
        *((F.col("span")[x] + F.col("start")).alias(x) for x in ("start", "end"))
    )
    return segments.join(repeats.hint("merge"), "digest").select(
        *key_cols, shifted_span.alias("span")
    )


def _merge_overlapping_spans(spans: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping spans per ``key_col``, before they fan out to every copy of the text."""
    window = Window.partitionBy(key_col).orderBy("span")
    prev_max_end = F.max("span.end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("span.start") > prev_max_end, F.lit(True))
    runs = spans.withColumn("opens", is_run_start).withColumn(
        "run", F.count_if("opens").over(window)
    )
    merged_span = F.struct(
        F.min("span.start").alias("start"), F.max("span.end").alias("end")
    )
    return runs.groupBy(key_col, "run").agg(merged_span.alias("span")).drop("run")


def _build_coverage_mask(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words that fall in any ``[start, end)`` range."""
    size = len(words.flat) + 1
    depth = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    return depth[:-1] > 0


def _mask_to_spans(words: Words, mask: np.ndarray) -> pa.ListArray:
    """Convert a coverage mask into spans of consecutive covered words for each text."""
    continues_run = np.append(mask & np.roll(mask, 1), False)
    continues_run[words.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    list_offsets = np.searchsorted(starts, words.offsets).astype(np.int32)
    text_starts = np.repeat(words.offsets[:-1], np.diff(list_offsets))
    ranges = [
        (positions - text_starts).astype(np.int32) for positions in (starts, ends)
    ]
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(ranges, ["start", "end"])
    )


def _remove_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> Columns:
    mask = _build_coverage_mask(words, starts, ends)
    n_removed = sum_by_offsets(mask, words.offsets)
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "spans": _mask_to_spans(words, mask),
        "text": words.joined(np.flatnonzero(~mask), words.counts - n_removed),
    }
