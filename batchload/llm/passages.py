"""Cutting documents into passages so that equal windows of words can be sent to the same shard.

A window's *anchor* is the smallest hash among its shorter word sequences (its minimizer), so equal
windows have equal anchors. Neighbouring windows mostly share theirs. A *passage* is a run of such
windows, and a *stretch* a run of passages that go to one shard. No window lies in two of either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchload.llm.key_filter import KeyFilter
from batchload.llm.tasks import (
    Columns,
    map_texts,
    lengths_to_offsets,
    compute_run_indices,
)
from batchload.llm.words import Words, hash_ngrams
from batchload.storage import Store, checkpoint

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Together these bound a group of merged passages: so many occurrences of so many words.
_FEW_PASSAGES = 16
_PLACE_WORDS = 512


@dataclass(frozen=True)
class Passages:
    """Passages of a block, each with its text's row, first place in ``words``, length, anchor."""

    words: Words
    rows: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray

    @classmethod
    def cut(cls, words: Words, window: int, gram: int) -> Passages:
        """Cut by anchors of ``gram`` words. If that is all of it, a window is a passage."""
        hashes = hash_ngrams(words.hashes(), gram)
        # With its place in the low bits, a sliding minimum also tells where the smallest hash is.
        smallest = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered <= window - gram:
            step = min(covered, window - gram + 1 - covered)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            covered = covered + step

        rows, places = compute_run_indices(np.maximum(words.counts - window + 1, 0))
        starts = words.offsets[rows] + places
        chosen = (smallest[starts] & _LOW_32_BITS_MASK).astype(np.int64)
        opening = np.flatnonzero(np.diff(chosen, prepend=-1))
        lengths = np.diff(opening, append=len(starts)) + window - 1
        anchors = hashes[chosen[opening]]
        # Being the smallest skews a hash's high bits; its low bits are still evenly spread.
        anchors = (anchors ^ anchors << np.uint64(32)).view(np.int64)
        return cls(words, rows[opening], starts[opening], lengths, anchors)

    def subset(self, chosen: np.ndarray) -> Passages:
        fields = (self.rows, self.firsts, self.lengths, self.anchors)
        return Passages(self.words, *(field[chosen] for field in fields))

    def places(self) -> np.ndarray:
        """The place in ``words`` of every word of every passage."""
        passage, place = compute_run_indices(self.lengths)
        return self.firsts[passage] + place

    def as_words(self) -> Words:
        return Words(
            self.words.flat.take(self.places()), lengths_to_offsets(self.lengths)
        )


def choose_anchor_length(window: int) -> int:
    """Long enough that most short repeats hold no anchor, short enough that passages are long."""
    return max(2 * window // 5, 1)


def find_candidate_segments(
    rows: DataFrame, window: int, gram: int, store: Store = checkpoint
) -> DataFrame:
    """The parts of texts that may hold a repeat, in groups that keep equal windows together.

    Each of ``rows`` stands for some ``copies`` of a ``text``, which its other columns identify. A
    stretch keeps these, and has its ``start`` in words, its ``group``, its own ``text`` and the
    ``digest`` of that. A window whose anchor occurs only once is in no stretch.

    An anchor with few passages joins the group of one place where it occurs. Its neighbours mostly
    choose the same place, so their passages merge, and the words they share are not sent twice.
    Any other anchor is a group of its own, whose short passages have many exact copies. Anchors
    that are whole windows always merge: their stretches are pieces of that one place, and so few.

    ``store`` keeps the tables that hold text, the result among them.
    """
    regions = _find_recurring_regions(rows, window, gram)
    regions = store(regions.withColumn("region", F.monotonically_increasing_id()))
    passages = regions.select("region", "copies", F.inline("passages"))
    place = F.xxhash64("region", F.floor(F.col("first") / _PLACE_WORDS))
    merges = F.lit(gram == window) | (F.count("*") <= _FEW_PASSAGES)
    group = F.when(merges, F.min(place)).otherwise(F.col("anchor"))
    # The filter lets more single anchors through as the corpus grows. They get no group here.
    groups = passages.groupBy("anchor").agg(
        F.when(F.sum("copies") > 1, group).alias("group")
    )
    groups = checkpoint(groups.filter("group IS NOT NULL"))
    opens = "filter(all, (p, i) -> i = 0 OR p.group IS DISTINCT FROM all[i - 1].group) AS opens"
    openings = (
        passages.join(groups.hint("merge"), "anchor", "left")
        .select("region", F.struct("first", "group").alias("passage"))
        .repartition("region")
        .groupBy("region")
        .agg(F.sort_array(F.collect_list("passage")).alias("all"))
        .filter("exists(all, p -> p.group IS NOT NULL)")
        .selectExpr("region", opens)
    )
    stretches = f"""inline(transform(opens, (p, i) -> struct(
        start + p.first AS start,
        p.group AS group,
        array_join(slice(words, p.first + 1,
            coalesce(get(opens, i + 1).first + {window - 1}, size(words)) - p.first), ' ') AS text
    )))"""
    return store(
        regions.drop("passages")
        .join(openings.hint("merge"), "region")
        # Passing through a generator keeps the split from being repeated for every stretch.
        .withColumn("words", F.explode(F.array(F.split("text", " "))))
        .selectExpr(*rows.drop("text").columns, stretches)
        .filter("group IS NOT NULL")
        .withColumn("digest", F.unhex(F.md5("text")))
    )


def deduplicate_segments(stretches: DataFrame) -> DataFrame:
    """One row per ``group`` and ``digest``, with all ``copies``, the ``text`` and its ``words``."""
    distinct = stretches.groupBy("group", "digest", "text").agg(
        F.sum("copies").alias("copies")
    )
    return distinct.withColumn("words", F.size(F.split("text", " ")))


def _find_recurring_regions(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """Count the anchors; then cut the texts again, and keep each run of passages that recur."""
    carried = rows.drop("text")
    names = carried.columns

    def anchors(block: pa.RecordBatch) -> Columns:
        passages = Passages.cut(Words.of(block["text"]), window, gram)
        return {"key": passages.anchors, "copies": block["copies"].take(passages.rows)}

    counts = map_texts(
        rows.select("text", "copies"), anchors, "key bigint, copies bigint"
    )
    counts = counts.groupBy("key").agg(F.sum("copies").alias("copies"))
    recurring = KeyFilter.of(counts.filter("copies > 1"))

    def regions(block: pa.RecordBatch) -> Columns:
        words = Words.of(block["text"])
        passages = Passages.cut(words, window, gram)
        kept = np.flatnonzero(recurring.may_hold(passages.anchors))
        passages = passages.subset(kept)
        opening = np.flatnonzero(np.diff(kept + passages.rows, prepend=-2) > 1)
        bounds = np.append(opening, len(kept)).astype(np.int32)
        row = passages.rows[opening]
        first = passages.firsts[opening]
        lengths = (passages.firsts + passages.lengths)[bounds[1:] - 1] - first
        region, place = compute_run_indices(lengths)
        within = (passages.firsts - np.repeat(first, np.diff(bounds))).astype(np.int32)
        members = pa.StructArray.from_arrays(
            [within, passages.anchors], ["first", "anchor"]
        )
        return {name: block[name].take(row) for name in names} | {
            "start": (first - words.offsets[row]).astype(np.int32),
            "passages": pa.ListArray.from_arrays(bounds, members),
            "text": words.joined(first[region] + place, lengths),
        }

    added = "start int, passages array<struct<first int, anchor bigint>>, text string"
    return map_texts(rows, regions, f"{carried.schema.toDDL()}, {added}")
