"""Build a curriculum by mixing sources with target weights that vary over training.

Training runs from position 0 to 1. Each source has a ``schedule`` of weights at evenly spaced
positions, interpolated linearly. The integral of a schedule is the source's share of the words.
The running integral is its cumulative demand, and inverting it gives the training position of each
of the source's documents. Everything is implemented with DataFrame expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from batchload.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_DDL,
    texts,
    join_document_rows,
)
from batchload.llm.ordering import with_row_index
from batchload.llm.words import word_count
from batchload.operators.joins import join_on, lookup_table
from batchload.storage import checkpoint

_IDENTITY_COLUMNS = ["source"]
_TRAINING_ORDER = ["position", *DOCUMENT_KEY, "epoch"]
# A document is long if it has over 1/N of its source's words, so a source has fewer than N of them.
_MAX_LONG_DOCS = 200


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign a ``schedule`` to each ``source`` round-robin, in code point order with null last."""
    sources = with_row_index(
        docs.select("source").distinct(), "turn", F.asc_nulls_last("source")
    )
    schedule_array = F.from_json(F.lit(json.dumps(schedules)), "array<array<double>>")
    schedule = F.get(schedule_array, (F.col("turn") % len(schedules)).cast("int"))
    return sources.select("source", schedule.alias("schedule"))


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often each document is sampled, and at which training positions.

    A total of ``budget`` times the corpus word count is allocated to sources in proportion to the
    integrals of their ``schedules``. Each target is capped at ``max_epochs`` times the source size,
    and the excess is redistributed. Whole documents are then sampled epoch by epoch, in an order
    determined by ``seed``. In the final, partial epoch, shorter documents fill the quota left by
    long ones. Each source ends up within 0.25% of its size from its target, or else within half the
    amount by which one document exceeds all shorter ones combined.

    The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and the
    training ``positions`` of the document's copies. Rows are range-sorted by their first position.

    Null is treated as a regular source. Sources with no schedule are not sampled, nor are null
    texts or texts without words. Null and negative weights count as 0. If a source has several
    schedules, the greatest is used. Duplicate rows count as one document, and rows without an id
    are dropped.
    """
    plan = checkpoint(_build_mix_plan(docs, schedules, budget, max_epochs, seed))
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), *DOCUMENT_KEY).drop(
        "version"
    )


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row as many times as ``plan_mix`` samples it, range-sorted in training order."""
    plan = _build_mix_plan(docs, schedules, budget, max_epochs, seed)
    sampled = checkpoint(
        plan.filter(F.col("taken") > 0).select(*DOCUMENT_KEY, "positions")
    )
    copies = join_document_rows(sampled, docs, _IDENTITY_COLUMNS).select(
        *DOCUMENT_KEY, "row", F.posexplode("positions").alias("epoch", "position")
    )
    return copies.orderBy(_TRAINING_ORDER).select("row.*")


def _build_mix_plan(
    docs: DataFrame, schedules: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    text_df = texts(docs, _IDENTITY_COLUMNS, source=F.col("source"))
    doc_sizes = text_df.select(
        *DOCUMENT_KEY, "source", word_count(F.col("text")).alias("size")
    )
    doc_sizes = checkpoint(doc_sizes.distinct())
    sources = _compute_source_targets(doc_sizes, schedules, budget, max_epochs)
    size = F.col("size")
    source_size = F.col("source_size")
    full_epochs = F.coalesce(F.floor(F.try_divide("target", source_size)), F.lit(0))
    remainder = F.col("target") - full_epochs * source_size
    sources = sources.withColumns({"epochs": full_epochs, "rest": remainder})
    random_key = (
        F.shiftrightunsigned(F.xxhash64(*DOCUMENT_KEY, F.lit(seed)), 11) / 2**53
    )
    candidates = _join_on_source(
        doc_sizes, sources.select("source", "source_size", "buckets", "rest")
    )
    candidates = candidates.withColumns(
        {"lot": random_key, "is_long": size * _MAX_LONG_DOCS > source_size}
    )

    long_samples = lookup_table(_sample_long_documents(candidates.filter("is_long")))
    sampled_keys = long_samples.select(
        F.inline("picked"), F.lit(True).alias("is_picked")
    )
    plan = _with_cumulative_words(
        candidates.drop("source_size", "rest").join(sampled_keys, DOCUMENT_KEY, "left"),
        before=F.lit(True),
        short_before=~F.col("is_long"),
        picked_before=F.col("is_picked"),
    )
    plan = _join_on_source(plan, sources.drop("buckets"))
    plan = _join_on_source(plan, long_samples.drop("picked"), "left").fillna(
        0, ["picked_words"]
    )

    # Schedule each copy where the source's cumulative demand reaches the copy's midpoint.
    short_quota = F.greatest(F.col("rest") - F.col("picked_words"), F.lit(0.0))
    in_last_epoch = F.when(F.col("is_long"), F.col("is_picked"))
    in_last_epoch = in_last_epoch.otherwise(
        F.col("short_before") + size / 2 < short_quota
    )
    last_epoch_offset = F.col("picked_before") + F.least("short_before", short_quota)
    offsets = [
        F.when(F.col("epochs") > epoch, epoch * source_size + F.col("before"))
        for epoch in range(max_epochs)
    ]
    offsets.append(
        F.when(in_last_epoch, F.col("epochs") * source_size + last_epoch_offset)
    )
    copy_offsets = F.filter(
        F.array(*offsets), lambda offset: offset.isNotNull() & (size > 0)
    )
    total_words = F.col("epochs") * source_size + F.col("picked_words") + short_quota
    return plan.select(
        *DOCUMENT_KEY,
        "size",
        "source_size",
        "target",
        (F.size(copy_offsets) * size).alias("taken"),
        "source",
        F.transform(
            copy_offsets,
            lambda offset: _invert_demand_curve((offset + size / 2) / total_words),
        ).alias("positions"),
    )


def _sample_long_documents(long_docs: DataFrame) -> DataFrame:
    """Sample long documents for each source's last epoch, as ``picked`` and ``picked_words``.

    Documents are processed longest first. Each is selected with probability remaining quota /
    remaining words. It is always skipped if it would exceed the quota, and always selected if the
    shorter documents cannot fill the quota without it. If both apply, the option with the smaller
    error is used.
    """

    def make_state(
        remaining_words: Column, sampled_words: Column, sampled_keys: Column
    ) -> Column:
        return F.struct(
            remaining_words.alias("left"),
            sampled_words.alias("picked_words"),
            sampled_keys.alias("picked"),
        )

    def update_state(acc: Column, doc: Column) -> Column:
        sampled_words = acc["picked_words"]
        sampled_keys = acc["picked"]
        size = doc["size"]
        quota = F.col("rest") - sampled_words
        remaining_words = acc["left"] - size
        overshoot = size - quota
        shortfall = quota - remaining_words
        is_randomly_selected = doc["lot"] * acc["left"] < quota
        is_selected = F.when(
            (overshoot <= 0) & (shortfall <= 0), is_randomly_selected
        ).otherwise(overshoot < shortfall)
        selected_state = make_state(
            remaining_words,
            sampled_words + size,
            F.array_append(sampled_keys, doc["key"]),
        )
        return F.when(is_selected, selected_state).otherwise(
            make_state(remaining_words, sampled_words, sampled_keys)
        )

    # Break size ties by document key. Using the random value would favour documents that sort late.
    entry = F.struct("size", F.struct(*DOCUMENT_KEY).alias("key"), "lot")
    longest_first = F.sort_array(F.collect_list(entry), asc=False)
    empty_keys = F.array().cast(f"array<struct<{DOCUMENT_KEY_DDL}>>")
    initial_state = make_state(
        F.col("source_size"), F.lit(0).cast("bigint"), empty_keys
    )
    return (
        long_docs.groupBy("source", "source_size", "rest")
        .agg(longest_first.alias("docs"))
        .select(
            "source", F.aggregate("docs", initial_state, update_state).alias("outcome")
        )
        .select("source", "outcome.picked_words", "outcome.picked")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, demand curve and ``target`` word count."""
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("buckets"),
    )
    sources = lookup_table(
        _join_on_source(source_sizes, _build_demand_curves(schedules), "left")
    )
    weight = F.coalesce(F.try_element_at("demand", F.lit(-1)), F.lit(0.0))
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight, prev_n_uncapped = 0.0, math.inf
    while True:
        is_uncapped = cap > words_per_weight * weight
        total_words, capped_words, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_uncapped, 0).otherwise(cap)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if not 0 < n_uncapped < prev_n_uncapped:
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_n_uncapped = n_uncapped


def _build_demand_curves(schedules: DataFrame) -> DataFrame:
    """Return each source's weights at two or more ``knots`` and cumulative ``demand`` at each."""
    schedules = schedules.filter(F.array_size("schedule") > 0)
    weights = schedules.groupBy("source").agg(
        F.expr(
            "transform(max(schedule), w -> greatest(nanvl(double(w), 0D), 0D)) AS weights"
        )
    )
    knots_sql = "if(size(weights) = 1, concat(weights, weights), weights) AS knots"
    demand_sql = """
        transform(knots, (weight, k) ->
            (aggregate(slice(knots, 1, k + 1), 0D, (sum, w) -> sum + w) - (knots[0] + weight) / 2)
            / (size(knots) - 1)
        ) AS demand
    """
    return weights.selectExpr("source", knots_sql).selectExpr("*", demand_sql)


def _invert_demand_curve(fraction: Column) -> Column:
    """Return the position where demand reaches ``fraction`` of its total, for 0 < fraction < 1."""
    target_demand = fraction * F.element_at("demand", -1)
    n_intervals = F.size("knots") - 1
    interval = F.size(F.filter("demand", lambda demand: demand < target_demand)) - 1
    w0 = F.get("knots", interval)
    w1 = F.get("knots", interval + 1)
    area = (target_demand - F.get("demand", interval)) * n_intervals
    # Solve w0 * x + (w1 - w0) * x**2 / 2 = area, in a form that stays valid when w0 == w1.
    sqrt_discriminant = F.sqrt(F.greatest(w0**2 + 2 * (w1 - w0) * area, F.lit(0.0)))
    return (
        interval + F.least(F.try_divide(2 * area, w0 + sqrt_discriminant), F.lit(1.0))
    ) / n_intervals


def _with_cumulative_words(df: DataFrame, **conditions: Column) -> DataFrame:
    """Add a column per condition with the total words of the preceding documents that match it.

    Documents are ordered by ``lot`` within each source, and a source's n documents are split into
    sqrt(n) buckets. Running sums are computed within buckets and across bucket totals, so no task
    has to hold an entire source.
    """
    bucketed = df.withColumn("bucket", F.floor(F.col("lot") * F.col("buckets"))).drop(
        "buckets"
    )
    word_counts = {
        name: F.when(condition, F.col("size")).otherwise(0)
        for name, condition in conditions.items()
    }

    def sum_preceding(values: Column, window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(values).over(running_window) - values

    bucket_totals = bucketed.groupBy("source", "bucket").agg(
        *(F.sum(word_counts[n]).alias(n) for n in word_counts)
    )
    source_window = Window.partitionBy("source").orderBy("bucket")
    offsets = F.struct(
        *(sum_preceding(F.col(name), source_window).alias(name) for name in word_counts)
    )
    bucket_offsets = bucket_totals.select("source", "bucket", offsets.alias("start"))
    bucketed = join_on(
        bucketed, bucket_offsets, ["source", "bucket"], "inner", nulls_match=True
    )
    bucket_window = Window.partitionBy("source", "bucket").orderBy("lot", *DOCUMENT_KEY)
    sums = {
        name: F.col("start")[name] + sum_preceding(word_counts[name], bucket_window)
        for name in word_counts
    }
    return bucketed.select("l.*", "r.start").withColumns(sums).drop("start")


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    right_columns = [f"r.{name}" for name in sources.columns if name != "source"]
    return join_on(df, sources, ["source"], how, nulls_match=True).select(
        "l.*", *right_columns
    )
