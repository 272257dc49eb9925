import random

import pytest

from batchload.llm.mixing import mix_documents, plan_mix, assign_schedules_round_robin
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.support import assert_rows, make_df

SOURCE_SCHEMA = "source string"


def make_schedules(spark, *rows):
    return make_df(spark, f"{SOURCE_SCHEMA}, schedule array<double>", *rows)


def make_source_rows(source, first_id, num_docs, num_words=10):
    return [(first_id + n, prose(n, num_words), source) for n in range(num_docs)]


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "￿", "😀", None]
    docs_df = documents(
        spark, [(n, "x", source) for n, source in enumerate(sources * 2)], SOURCE_SCHEMA
    )
    schedules_df = assign_schedules_round_robin(docs_df, [[5], [2, 2], [1]])
    assert_rows(
        schedules_df, zip(sources, [[5.0], [2.0, 2.0], [1.0], [5.0], [2.0, 2.0]])
    )


def test_redistributes_excess_budget_until_no_target_exceeds_cap(spark):
    rows = [
        *make_source_rows("small", 0, 10),
        *make_source_rows("middle", 100, 100),
        *make_source_rows(None, 1_000, 290),
        *make_source_rows("unscheduled", 2_000, 100),
        *((3_000 + n, text, "empty") for n, text in enumerate(EDGE_CASE_TEXTS[:4])),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "text", "small")], SOURCE_SCHEMA)
    schedules_df = make_schedules(
        spark, ("small", [5]), ("middle", [2]), (None, [1]), ("empty", [5])
    )
    plan = plan_mix(docs_df, schedules_df, budget=1.5).collect()

    assert {row.doc_id: row.size for row in plan} == {
        n: len(split_words(t)) for n, t, _ in rows
    }
    assert len(plan) == len(rows)
    targets = {"small": 200, "middle": 2_000, None: 5_300, "unscheduled": 0, "empty": 0}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {
        s: sum(row.taken for row in plan if row.source == s) for s in targets
    } == targets
    assert all(
        row.taken == len(row.positions) * row.size <= 2 * row.size for row in plan
    )
    assert plan_mix(docs_df.repartition(5), schedules_df, budget=1.5).collect() == plan


def test_prefixes_of_training_order_follow_schedules(spark):
    rows = [
        *make_source_rows("early", 0, 300),
        *make_source_rows("late", 300, 300),
        *make_source_rows("dip", 600, 300),
    ]
    docs_df = documents(spark, [*rows, rows[0]], SOURCE_SCHEMA)
    schedules_df = make_schedules(
        spark, ("early", [2, 0]), ("late", [None, 2]), ("dip", [3, 0, -1, 3])
    )
    mixed_df = mix_documents(docs_df, schedules_df, budget=1.5)
    assert mixed_df.columns == docs_df.columns
    source_order = [row.source for row in mixed_df.collect()]
    assert len(source_order) == 1_350

    def integrate_dip_schedule(t):
        early, late = min(t, 1 / 3), max(t - 2 / 3, 0)
        return 3 * early - 4.5 * early**2 + 4.5 * late**2

    for t in (0.1, 0.3, 0.5, 0.8, 1):
        expected = {
            "early": 450 * (2 * t - t * t),
            "late": 450 * t * t,
            "dip": 450 * integrate_dip_schedule(t),
        }
        prefix = source_order[: round(sum(expected.values()))]
        assert {source: prefix.count(source) for source in expected} == pytest.approx(
            expected, abs=2
        )


def test_sampled_size_is_within_half_a_document_of_target(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(99), range(99))]
    rows = [(n, text, "a") for n, text in enumerate(texts)]
    plan = plan_mix(
        documents(spark, rows, SOURCE_SCHEMA), make_schedules(spark, ("a", [1])), 0.7
    ).collect()
    assert (
        abs(sum(row.taken for row in plan) - plan[0].target)
        <= max(row.size for row in plan) / 2
    )


@pytest.mark.parametrize("budget", [0.3, 1.5, 1.9])
def test_meets_targets_with_skewed_document_sizes(spark, budget):
    rng = random.Random(0)
    sizes = {
        "one giant": [6_000, *[20] * 400],
        "few": [2**n for n in range(12)],
        None: [round(rng.lognormvariate(4, 1.3)) for _ in range(50)],
        "halves": [3_000, 3_000, *[15] * 300],
    }
    doc_specs = [(source, size) for source in sizes for size in sizes[source]]
    rows = [(n, prose(n, size), source) for n, (source, size) in enumerate(doc_specs)]
    schedules_df = make_schedules(
        spark, *((source, [sum(sizes[source])]) for source in sizes)
    )
    plan = plan_mix(
        documents(spark, rows, SOURCE_SCHEMA), schedules_df, budget
    ).collect()

    for source, total_words in zip(sizes, map(sum, sizes.values())):
        sampled_words = sum(row.taken for row in plan if row.source == source)
        assert sampled_words == pytest.approx(
            budget * total_words, abs=total_words / 400
        )
    assert {len(row.positions) for row in plan if row.size} == {
        int(budget),
        int(budget) + 1,
    }
    assert all(0 < position < 1 for row in plan for position in row.positions)


def test_long_and_short_documents_have_similar_sampling_rates(spark):
    rows = [
        (n, "x " * (20 if n % 4 == 0 else 2), f"source {n // 120}")
        for n in range(2_400)
    ]
    docs_df = documents(spark, rows, SOURCE_SCHEMA)
    plan = plan_mix(
        docs_df, assign_schedules_round_robin(docs_df, [[1]]), budget=0.4
    ).collect()
    for size in (2, 20):
        is_sampled = [row.taken > 0 for row in plan if row.size == size]
        assert sum(is_sampled) / len(is_sampled) == pytest.approx(0.4, abs=0.1)


def test_single_document_source_rounds_to_nearest_repeat_count(spark):
    docs_df = documents(
        spark, [(1, prose(1, 100), "a"), (2, prose(2, 100), "b")], SOURCE_SCHEMA
    )
    plan_df = plan_mix(
        docs_df, make_schedules(spark, ("a", [14]), ("b", [16])), budget=1.5
    )
    assert_rows(plan_df.select("doc_id", "taken"), [(1, 100), (2, 200)])


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [], SOURCE_SCHEMA)
    assert (
        mix_documents(docs_df, assign_schedules_round_robin(docs_df, [[1]])).collect()
        == []
    )
