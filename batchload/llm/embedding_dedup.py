"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash projects a
vector onto a Gaussian direction and quantizes the result. Several hashes form a bucket key, and
multiple tables make it unlikely that a close pair shares no bucket. Vectors within a bucket are
then compared by exact cosine similarity.

Pairs are never materialized as rows, and identical vectors are hashed once. Each task counts the
edges in its part of a bucket, attributing each to the first table that contains it, and emits only
enough edges to preserve connectivity. Oversized buckets are split into slices, and each pair of
slices is compared separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchload.llm.components import connected_components, spanning_edges
from batchload.llm.tasks import Columns, map_batches
from batchload.llm.vectors import inner_products, to_matrix, prepare_vectors
from batchload.operators.joins import lookup_table
from batchload.storage import checkpoint, attach_observation

# Cosine similarities within this tolerance of the threshold are recomputed term by term.
_COSINE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PStableHashFamily:
    """An LSH family of ``tables`` hash tables, each with ``hashes`` projections binned by ``width``."""

    tables: int
    hashes: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(
        cls, num_vectors: int, threshold: float, recall: float, bucket_rows: int
    ) -> PStableHashFamily:
        """Tune a family for ``recall``, with about ``bucket_rows`` unrelated vectors per bucket."""
        radius = max(math.sqrt(2 - 2 * threshold), 0.01)
        width = 4 * radius

        def collision_probability(distance: float) -> float:
            ratio = width / distance
            tail = (1 - math.exp(-(ratio**2) / 2)) * math.sqrt(2 / math.pi) / ratio
            return math.erf(ratio / math.sqrt(2)) - tail

        log_num_buckets = math.log(max(num_vectors / bucket_rows, 2))
        num_hashes = math.ceil(
            log_num_buckets / -math.log(collision_probability(math.sqrt(2)))
        )
        num_tables = math.ceil(
            math.log(1 - recall)
            / math.log(1 - collision_probability(radius) ** num_hashes)
        )
        return cls(num_tables, num_hashes, width)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector in each table."""
        directions, offsets, multipliers = _generate_projections(
            self, unit_vectors.shape[1]
        )
        # Fixed-point rounding makes the sums exact, so bucket assignment is the same in every task.
        projected = (np.rint(unit_vectors * 2**20) / 2**20) @ directions
        bins = np.floor(projected / self.width + offsets).astype(np.int64)
        return (
            bins.reshape(len(unit_vectors), self.tables, self.hashes) @ multipliers
            + unit_vectors.shape[1]
        )


@lru_cache(maxsize=8)
def _generate_projections(
    family: PStableHashFamily, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([family.seed, dimensions])
    num_projections = family.tables * family.hashes
    directions = (
        np.rint(rng.standard_normal((dimensions, num_projections)) * 2**10) / 2**10
    )
    return (
        directions,
        rng.random(num_projections),
        rng.integers(2**63, size=family.hashes) | 1,
    )


def find_near_duplicate_vectors(
    df: DataFrame, threshold: float = 0.9, recall: float = 0.99, slice_rows: int = 512
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked only if their double-precision cosine similarity is at least ``threshold``. A
    pair exactly at the threshold is found with probability ``recall``, and closer pairs with higher
    probability. ``component_id`` is the smallest id in the connected component.

    Invalid vectors (see the ``vectors`` module) have no links and are kept. Identical vectors with
    different ids are linked. Duplicate ids count once, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must be between 0 and 1")
    vectors = checkpoint(prepare_vectors(df))
    by_vector = vectors.filter("vector IS NOT NULL").groupBy("vector")
    vector_counts = by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    observed_df, observation = attach_observation(vector_counts)
    distinct_vectors = checkpoint(observed_df)
    family = PStableHashFamily.tuned(
        observation.get["rows"], threshold, recall, slice_rows // 2
    )

    def compare_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            group_edges = [
                _find_edges_in_group(members.values, table_idx, family, threshold)
                for table_idx, members in zip(
                    batch["table"].to_pylist(), batch["members"]
                )
            ]
            yield dict(zip(("a", "b", "links"), map(np.concatenate, zip(*group_edges))))

    candidate_groups = _build_candidate_groups(distinct_vectors, family, slice_rows)
    edges = checkpoint(
        map_batches(
            candidate_groups, compare_candidates, "a bigint, b bigint, links bigint"
        )
    )
    degrees = edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    assignments = (
        distinct_vectors.withColumnRenamed("id", "node")
        .join(degrees, "node", "left")
        .join(connected_components(edges.select("a", "b").distinct()), "node", "left")
        .selectExpr(
            "vector",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(root, node) AS root",
        )
    )
    return vectors.join(checkpoint(assignments), "vector", "left").selectExpr(
        "id AS vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root, id) AS component_id",
        "coalesce(root, id) = id AS kept",
    )


def _build_candidate_groups(
    distinct_vectors: DataFrame, family: PStableHashFamily, slice_rows: int
) -> DataFrame:
    """Group ``members`` to compare by bucket, or by slice and slice pair for oversized buckets."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                sub_batch = batch.filter(lengths == length)
                buckets = family.buckets(_l2_normalize(to_matrix(sub_batch["vector"])))
                buckets = pa.FixedSizeListArray.from_arrays(
                    buckets.ravel(), family.tables
                )
                yield dict(zip(sub_batch.column_names, sub_batch.columns)) | {
                    "buckets": buckets
                }

    hashed_df = map_batches(
        distinct_vectors,
        assign_buckets,
        distinct_vectors.schema.toDDL() + ", buckets array<bigint>",
    )
    entries = checkpoint(hashed_df).select(
        "id", "copies", "vector", F.posexplode("buckets").alias("table", "bucket")
    )
    required_slices = F.ceil(F.count("*") / slice_rows).alias("slices")
    slice_counts = entries.groupBy("table", "bucket").agg(required_slices)
    entries = entries.join(
        lookup_table(slice_counts.filter("slices > 1")), ["table", "bucket"], "left"
    )

    num_slices = F.coalesce("slices", F.lit(1))
    entries = entries.withColumn("own", F.pmod(F.xxhash64("id"), num_slices))
    entries = entries.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    side = F.signum(F.col("own") - F.col("partner")).cast("int").alias("side")
    entries = entries.select(
        "table",
        F.struct(
            "bucket", F.least("own", "partner"), F.greatest("own", "partner")
        ).alias("cell"),
        F.struct("id", "copies", side, "vector").alias("member"),
    )
    groups = entries.repartition("table", "cell").groupBy("table", "cell")
    groups = groups.agg(F.collect_list("member").alias("members"))
    return groups.filter(F.size("members") > 1).drop("cell")


def _find_edges_in_group(
    members: pa.StructArray, table_idx: int, family: PStableHashFamily, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return linked ids, their local roots and edge counts, excluding edges in earlier tables."""
    ids, copies, side = (
        members.field(name).to_numpy() for name in ("id", "copies", "side")
    )
    vectors = to_matrix(members.field("vector"))
    unit_vectors = _l2_normalize(vectors)
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    cosines = unit_vectors[left] @ unit_vectors[right].T
    is_close = cosines >= threshold - _COSINE_TOLERANCE
    a, b = np.nonzero(is_close if side.any() else np.triu(is_close, 1))
    if not len(a):
        return (ids[:0],) * 3
    cosines, a, b = cosines[a, b], left[a], right[b]

    borderline = np.flatnonzero(cosines < threshold + _COSINE_TOLERANCE)
    if len(borderline):
        x, y = a[borderline], b[borderline]
        xy, xx, yy = (
            inner_products(vectors, i, vectors, j) for i, j in ((x, y), (x, x), (y, y))
        )
        cosines[borderline] = xy / (np.sqrt(xx) * np.sqrt(yy))
    a = a[cosines >= threshold]
    b = b[cosines >= threshold]
    for earlier_buckets in family.buckets(unit_vectors).T[:table_idx]:
        is_new = earlier_buckets[a] != earlier_buckets[b]
        a, b = a[is_new], b[is_new]

    degrees = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root_indices = np.arange(len(ids))
    nodes, roots = spanning_edges(a, b)
    root_indices[nodes] = roots
    has_edges = degrees > 0
    return (
        ids[has_edges],
        ids[root_indices[has_edges]],
        degrees[has_edges].astype(np.int64),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
