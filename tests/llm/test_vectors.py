import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchload.llm.embedding_dedup import PStableHashFamily, find_near_duplicate_vectors
from batchload.llm.neighbours import find_nearest_neighbours
from tests.llm.test_simhash import reference_connected_components
from tests.support import assert_rows, make_df

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [1.0] * 15 + [None],
    [math.nan] * 16,
    [1.0] * 15 + [-math.inf],
]


def embeddings(spark, rows):
    df = make_df(spark, "vec_id bigint, embedding array<float>", *rows)
    return df.selectExpr(
        "*", "'other' AS id", "'other' AS vector", "1 AS tile"
    ).repartition(3)


def with_edge_case_rows(vectors):
    """Return the valid vectors by ID, and their rows plus invalid, duplicate and null-ID rows."""
    valid = {n: np.float32(vector).tolist() for n, vector in enumerate(vectors)}
    invalid = [(-20 * n, vector) for n, vector in enumerate(INVALID_VECTORS, start=1)]
    return valid, [*valid.items(), *invalid, (0, valid[0]), (1, None), (None, valid[0])]


def dot(a, b):
    return float(np.cumsum(np.multiply(a, b))[-1])


@pytest.mark.parametrize("tile_rows", [12, 4096])
def test_nearest_neighbours_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(0)
    vectors = list(
        rng.normal(size=(300, 16)) * 10.0 ** rng.uniform(-3, 3, size=(300, 1))
    )
    vectors += [vectors[20] * 50] * 60 + list(
        vectors[40] + 1e-4 * rng.normal(size=(60, 16))
    )
    valid, rows = with_edge_case_rows([*vectors, [1, 2], [2, 1], [-1, -1]])
    expected = []
    for query_id, query in list(valid.items())[::20]:
        candidates = [
            (n, v) for n, v in valid.items() if n != query_id and len(v) == len(query)
        ]
        top_k = sorted((-dot(query, vector), n) for n, vector in candidates)[:20]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_k, start=1)
        ]
    vectors_df = embeddings(spark, rows)
    actual_df = find_nearest_neighbours(
        vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, 20, tile_rows
    )
    assert sorted(actual_df.collect()) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, rows)
        ).collect()
        == []
    )


@pytest.mark.parametrize("slice_rows", [16, 512])
def test_edge_counts_and_duplicate_groups_match_brute_force(spark, slice_rows):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(120, 16)))
    vectors += list(vectors[0] + 0.3 * rng.normal(size=(70, 16)))
    vectors += [vectors[1]] * 40 + [vectors[1] * 1e-20, vectors[120], -vectors[2]]
    arc = [[math.cos(0.4 * step), math.sin(0.4 * step)] for step in range(8)]
    valid, rows = with_edge_case_rows(vectors + arc)
    edges = [
        (a, b)
        for a, x in valid.items()
        for b, y in valid.items()
        if a != b
        and len(x) == len(y)
        and np.dot(x, y) / math.hypot(*x) / math.hypot(*y) >= 0.9
    ]
    roots = reference_connected_components({n for n, _ in rows if n is not None}, edges)
    expected = [
        (n, sum(a == n for a, _ in edges), root, n == root) for n, root in roots.items()
    ]
    actual_df = find_near_duplicate_vectors(
        embeddings(spark, rows), 0.9, 0.999_999, slice_rows
    )
    assert_rows(actual_df, expected)


def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs():
    a, b = np.random.default_rng(2).normal(size=(2, 2_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= a * (a * b).sum(axis=1, keepdims=True)
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    hash_family = PStableHashFamily.tuned(10**6, 0.9, 0.99, 256)

    def compute_collision_rate(vectors):
        return (
            (hash_family.buckets(a) == hash_family.buckets(vectors)).any(axis=1).mean()
        )

    assert compute_collision_rate(0.9 * a + math.sqrt(0.19) * b) > 0.98
    assert compute_collision_rate(b) < 0.02


def test_empty_input_returns_no_duplicates(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
