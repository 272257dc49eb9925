import random

import pytest
from pyspark.sql import functions as F

from batchload.llm.quality import (
    drop_low_quality,
    score_quality,
    extract_host_and_path,
    with_site_rates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, drop_null_ids, prose, sample
from tests.support import assert_rows, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
SITE_SCHEMA = "host string, path string"


def collect_site_rates(spark, rows):
    rates_df = with_site_rates(
        make_df(spark, f"{SITE_SCHEMA}, text_score double", *rows)
    )
    return {(row.host, row.path): row for row in rates_df.collect()}


def test_predicts_held_out_labels_from_capped_training_sample(spark):
    rows = sample("documents", "doc_id", "text", "source", "lang", scale="sf0.01")
    rows += [(5_000 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0], (None, "text", "a", "b")]
    labels = sample("labels", "doc_id", "quality", scale="sf0.01")
    train_labels_df = make_df(
        spark, LABELS_SCHEMA, *labels[::2], (5_000, None), (None, 1), (9_999, 0)
    )
    scores = score_quality(
        documents(spark, rows, SITE_SCHEMA),
        train_labels_df,
        "host",
        "path",
        max_examples=180,
    )
    scores = scores.collect()

    assert sorted(row.doc_id for row in scores) == sorted(
        row[0] for row in drop_null_ids(rows)
    )
    assert all(0 <= row.score <= 1 for row in scores)
    scores_by_id = {row.doc_id: row for row in scores}
    is_correct = [
        scores_by_id[doc_id].keep == bool(quality) for doc_id, quality in labels[1::2]
    ]
    assert sum(is_correct) / len(is_correct) > 0.96
    assert [scores_by_id[5_000 + n].score for n in range(4)] == [0] * 4


def test_sparse_site_rates_shrink_toward_parent_rates(spark):
    rng = random.Random(0)
    host_rates = {f"host{n}": 0.2 + 0.07 * n for n in range(10)}
    rows = [
        (host, path, float(rng.random() < rate + offset))
        for host, rate in host_rates.items()
        for path, offset in (("a", -0.1), ("b", 0.1))
        for _ in range(150)
    ]
    sites = collect_site_rates(
        spark, [*rows, ("new", "a", 1.0), ("host0", "rare", 1.0)]
    )
    global_rate = sum(row[2] for row in rows) / len(rows)

    assert sites["host0", "a"].host_rate == pytest.approx(0.2, abs=0.06)
    assert sites["host9", "b"].path_rate == pytest.approx(0.93, abs=0.07)
    assert global_rate < sites["new", "a"].host_rate < global_rate + 0.15
    assert sites["host0", "rare"].path_rate < 0.35
    assert sites["new", "a"].prior == pytest.approx(global_rate, abs=0.01)


def test_sites_with_identical_scores_have_equal_rates(spark):
    rows = [(host, "a", score) for host in "xyz" for score in (0.0, 1.0, 1.0, 1.0)]
    assert [
        row.path_rate for row in collect_site_rates(spark, rows).values()
    ] == pytest.approx([0.75] * 3)


def test_site_rate_determines_label_of_borderline_document(spark):
    def make_text(seed, num_corrupted):
        words = prose(seed, 100).split()
        return " ".join(
            word + "###" * (i < num_corrupted) for i, word in enumerate(words)
        )

    good = [
        (n, make_text(n, n % 60), f"https://Good{n % 3}.example.com/a/{n}")
        for n in range(150)
    ]
    bad = [
        (n, make_text(n, 40 + n % 60), f"http://bad{n % 3}.example.com/{n}")
        for n in range(150, 300)
    ]
    borderline = [
        (900, make_text(0, 50), good[0][2]),
        (901, make_text(0, 50), bad[0][2]),
    ]
    docs_df = documents(
        spark,
        [*good, *bad, *borderline, (902, make_text(0, 0), "no url")],
        "url string",
    )
    labels_df = make_df(spark, LABELS_SCHEMA, *((n, int(n < 150)) for n in range(300)))
    filtered_df = drop_low_quality(docs_df, labels_df, *extract_host_and_path("url"))
    assert filtered_df.columns == docs_df.columns
    assert {
        row.doc_id for row in filtered_df.filter(F.col("doc_id") >= 900).collect()
    } == {900, 902}


def test_keeps_all_non_empty_documents_without_labels(spark):
    docs_df = documents(
        spark, [(1, "some text", "a", None), (2, None, "a", None)], SITE_SCHEMA
    )
    scores_df = score_quality(docs_df, make_df(spark, LABELS_SCHEMA), "host", "path")
    assert_rows(
        scores_df.select("doc_id", "score", "keep"), [(1, 0.5, True), (2, 0, False)]
    )


def test_empty_input_returns_no_rows(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, (1, 1))
    assert (
        score_quality(
            documents(spark, [], SITE_SCHEMA), labels_df, "host", "path"
        ).collect()
        == []
    )
