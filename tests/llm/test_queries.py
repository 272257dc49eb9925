"""Integration tests that run the production jobs and the pipeline on the sample tables."""

from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from batchload.llm import queries, queries_sql
from tests.llm import test_lines
from tests.llm.corpus import digest, documents, prose, sample
from tests.llm.test_bpe import pack_token_ids
from tests.llm.test_pii import REFERENCE_PATTERNS, find_expected_spans
from tests.llm.test_simhash import UINT64_MASK, expected_groups
from tests.support import assert_rows, make_df, get_sample_data_dir


@pytest.fixture(scope="module")
def folder():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="module")
def rows():
    return sample("documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP_SQL),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP_SQL),
        (queries.vector_search, queries_sql.NEAREST_NEIGHBOURS_SQL),
    ],
    ids=["lines", "substrings", "neighbours"],
)
def test_job_output_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        actual_df = query(spark, folder)
        assert actual_df.columns == expected.columns
        assert_rows(actual_df, expected.fetchall())


def test_fingerprints_are_reported_as_sixteen_hex_digits(spark, folder, rows):
    expected = [
        (n, f"{code & UINT64_MASK:016x}", group_id)
        for n, code, group_id in expected_groups(rows)
    ]
    assert_rows(queries.simhash_dedup(spark, folder), expected)


def test_personal_data_reports_counts_and_spans(spark, folder, rows):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, folder).collect()
    }
    for doc_id, text in rows:
        spans, row = find_expected_spans(text), results_by_id.pop(doc_id)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == digest(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not results_by_id


def test_source_mixing_weights_sources_in_5_2_1_ratio(spark, folder):
    plan = queries.source_mixing(spark, folder).collect()
    sources = sorted({(row.source, row.source_size, row.target) for row in plan})
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    scale = max(target / weight for (_, _, target), weight in zip(sources, weights))
    targets = [
        min(2 * size, scale * weight) for (_, size, _), weight in zip(sources, weights)
    ]
    assert [target for _, _, target in sources] == pytest.approx(targets)
    assert sum(targets) == pytest.approx(1.5 * sum(row.size for row in plan))


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, folder, rows, tmp_path
):
    result_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    columns = pq.read_schema(f"{folder}/documents.parquet").names
    assert [table.column_names for table in tables] == [columns] * 4
    filtered, line_deduped, doc_deduped, mixed = (
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
        for table in tables
    )

    labels = sample("labels", "doc_id", "quality")
    assert set(filtered) < set(rows)
    assert sum(
        (n in dict(filtered)) == bool(quality) for n, quality in labels
    ) > 0.95 * len(labels)
    assert_rows(
        line_deduped,
        [(row[0], row[3]) for row in test_lines.brute_force_dedup_lines(filtered)],
    )
    canonical_ids = {group_id for _, _, group_id in expected_groups(line_deduped)}
    assert_rows(doc_deduped, [row for row in line_deduped if row[0] in canonical_ids])
    assert set(mixed) <= set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}

    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    encoded = [
        (n, tokenizer.encode(text, add_special_tokens=False).ids) for n, text in mixed
    ]
    expected = [
        (n, len(ids), pack_token_ids(ids), position, digest(tokenizer.decode(ids)))
        for position, (n, ids) in enumerate(encoded)
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [1, 1, 2, 5]),
        ("line_dedup", [1, 1, 2, 3, 4, 5]),
        ("simhash_dedup", [1, 3, 5]),
        ("source_mixing", [1, 1, 2, 2, 5]),
        ("bpe_encoding", [1, 1, 2, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, kept):
    text = prose(1, 200)
    edge_case_rows = [
        (1, text, "a"),
        (1, text, "a"),
        (2, text, "b"),
        (3, None, None),
        (4, "", None),
    ]
    edge_case_rows += [(5, prose(2, 100_000), None), (None, text, "a")]
    docs_df = documents(
        spark, edge_case_rows, "source string, lang string, n_chars bigint"
    )
    labels_df = make_df(
        spark, "doc_id bigint, quality int", (1, 1), (2, None), (None, 0)
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, str(tmp_path))
    assert_rows(result_df.select("doc_id"), zip(kept))
    assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes
    docs_df.limit(0).write.parquet(str(tmp_path / "none"))
    assert (
        stage(
            spark, spark.read.parquet(str(tmp_path / "none")), str(tmp_path)
        ).collect()
        == []
    )


def test_bpe_round_trip_reports_digests_of_token_ids_and_text(spark, folder, rows):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    encoded = [
        (n, tokenizer.encode(text, add_special_tokens=False).ids) for n, text in rows
    ]
    expected = [
        (
            n,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            digest(tokenizer.decode(ids, False)),
        )
        for n, ids in encoded
    ]
    assert_rows(queries.bpe_round_trip(spark, folder), expected)
