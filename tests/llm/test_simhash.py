import random
from itertools import combinations

import pytest
import xxhash

from batchload.llm.components import connected_components
from batchload.llm.gray_index import ForestLayout, find_hamming_edges
from batchload.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    documents,
    drop_null_ids,
    lower_ascii,
    prose,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows, make_df, settings

UINT64_MASK = 2**64 - 1


def signed(code):
    return code - 2**64 if code >= 2**63 else code


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def find_close_pairs(codes, max_distance):
    pairs = combinations(codes, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    base_text = prose(1, 600)
    variants = [f"{base_text} {prose(seed, 2 * seed)}" for seed in range(25)]
    other_texts = [prose(2, 50), prose(3, 80), base_text.upper(), "a b c d e"]
    return with_edge_case_rows([*other_texts, *variants, *[base_text] * 30])


def expected_groups(rows):
    fingerprints = [
        (doc_id, signed(reference_simhash(text)))
        for doc_id, text in drop_null_ids(rows)
    ]
    codes = {code for _, code in fingerprints}
    roots = reference_connected_components(codes, find_close_pairs(codes, 4))
    return [
        (
            doc_id,
            code,
            min(other_id for other_id, c in fingerprints if roots[c] == roots[code]),
        )
        for doc_id, code in fingerprints
    ]


def test_duplicate_groups_match_brute_force(spark, rows):
    assert_rows(find_near_duplicates(documents(spark, rows)), expected_groups(rows))


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A  b c"),
        (8, None),
        (9, ""),
        (3, prose(1, 40)),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), [rows[0], rows[3], rows[5]])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("distance", "page_size"), [(4, 5), (9, 1024)])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, page_size):
    rng, codes = random.Random(distance), {0, UINT64_MASK, 2**63, 2**63 - 1}
    for size in [250, *[3] * 120]:
        code = rng.getrandbits(64)
        for _ in range(size):
            codes.add(
                code ^ sum(1 << bit for bit in rng.sample(range(64), distance // 2 + 1))
            )
            codes.add(
                code ^ sum(1 << bit for bit in rng.sample(range(64), distance // 2))
            )
    codes = sorted(map(signed, codes))
    codes_df = make_df(
        spark, "code bigint", *[(code,) for code in [*codes, codes[0], None]]
    )
    edges = find_hamming_edges(codes_df, distance, page_size).collect()
    assert reference_connected_components(
        codes, edges
    ) == reference_connected_components(codes, find_close_pairs(codes, distance))


def test_leading_bits_increase_with_corpus_size():
    leading_bits = [
        ForestLayout.sized_for(num_codes, 4, 1024).leading_bits
        for num_codes in (10**5, 10**8, 10**11)
    ]
    assert leading_bits == [12, 20, 27]


def test_connected_components_handles_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual_df = connected_components(
            make_df(spark, "a bigint, b bigint", *edges, *edges[:5])
        )
        assert_rows(
            actual_df, [(node, root) for node, root in roots.items() if node != root]
        )
