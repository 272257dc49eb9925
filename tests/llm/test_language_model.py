import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchload.llm.language_model import (
    score_documents,
    compute_transition_probabilities,
)
from batchload.llm.word_classes import (
    END,
    END_CLASS,
    RARE_CLASS,
    run_exchange_clustering,
    induce_word_classes,
)
from tests.llm.corpus import (
    documents,
    drop_null_ids,
    lower_ascii,
    with_edge_case_rows,
    split_words,
)
from tests.support import make_df, settings

PARTS_OF_SPEECH = {"det": 3, "noun": 30, "verb": 20}
MODEL_PARAMS = {"classes": 7, "anchors": 40, "min_count": 5}


def sentences(seed):
    rng = random.Random(seed)
    return " ".join(
        f"{tag}{rng.randrange(size)}" for tag, size in [*PARTS_OF_SPEECH.items()] * 12
    )


def tokens(text):
    return [*split_words(lower_ascii(text)), END]


@pytest.fixture(scope="module")
def rows():
    scrambled = " ".join(random.Random(0).sample(sentences(500).split(), 36))
    held_out_rows = [(1_000, sentences(500)), (1_005, scrambled), (1_010, "never seen")]
    return with_edge_case_rows(list(map(sentences, range(100)))) + held_out_rows


@pytest.fixture(scope="module")
def training(rows):
    return [text or "" for doc_id, text in drop_null_ids(rows) if doc_id % 5]


@pytest.fixture(scope="module")
def lexicon(spark, training):
    training_df = make_df(
        spark, "text string", *((text,) for text in training)
    ).repartition(4)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        return induce_word_classes(training_df, **MODEL_PARAMS).collect()


@pytest.fixture(scope="module")
def scores(spark, rows):
    held_out = F.when(F.col("doc_id") % 5 == 0, True)
    return score_documents(
        documents(spark, rows), held_out, broadcast_words=10, **MODEL_PARAMS
    ).collect()


def test_lexicon_counts_all_words_and_separates_parts_of_speech(lexicon, training):
    counts = Counter(token for text in training for token in tokens(text))
    assert sorted((row.word, row["count"]) for row in lexicon) == sorted(counts.items())
    classes = [
        {row.word_class for row in lexicon if row.word.startswith(tag)}
        for tag in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))


def test_scores_match_per_token_reference(rows, training, lexicon, scores):
    counts = Counter(token for text in training for token in tokens(text))
    class_by_word = {row.word: row.word_class for row in lexicon}

    def get_class_trigrams(text):
        sequence = [END_CLASS] * 2 + [
            class_by_word.get(token, RARE_CLASS) for token in tokens(text)
        ]
        return list(zip(sequence, sequence[1:], sequence[2:]))

    trigram_counts = np.zeros((MODEL_PARAMS["classes"],) * 3)
    for trigram in (
        trigram for text in training for trigram in get_class_trigrams(text)
    ):
        trigram_counts[trigram] += 1
    transitions = compute_transition_probabilities(trigram_counts)
    class_counts = trigram_counts.sum(axis=(0, 1))
    oov_count = list(counts.values()).count(1) + 1
    class_counts[RARE_CLASS] += oov_count
    assert transitions.sum(axis=2) == pytest.approx(1)

    expected = []
    for doc_id, text in drop_null_ids(rows):
        frequencies = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in frequencies
        )
        score = sum(
            math.log10(
                transitions[trigram] * (c or oov_count) / class_counts[trigram[2]]
            )
            for trigram, c in zip(get_class_trigrams(text), frequencies)
        )
        doc_stats = (
            doc_id,
            doc_id % 5 == 0,
            len(frequencies),
            np.count_nonzero(frequencies),
            counts.total(),
        )
        expected.append(
            (*doc_stats, base_score, score, 10 ** (-score / len(frequencies)))
        )
    assert sorted(map(tuple, scores)) == [
        pytest.approx(row, rel=1e-9) for row in sorted(expected)
    ]


def test_fluent_held_out_text_scores_higher_than_scrambled_text(scores):
    fluent, scrambled = (
        next(row for row in scores if row.doc_id == n) for n in (1_000, 1_005)
    )
    assert fluent.base_score == pytest.approx(scrambled.base_score)
    assert scrambled.score < fluent.base_score < fluent.score - 10


def test_exchange_clustering_converges_to_local_optimum():
    sequence = np.random.default_rng(0).integers(12, size=400)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)

    def log_likelihood(classes):
        pairs = np.eye(5)[classes].T @ bigrams @ np.eye(5)[classes]
        joint = pairs[pairs > 0]
        marginal = pairs.sum(axis=1)[pairs.any(axis=1)]
        return joint @ np.log(joint) - 2 * marginal @ np.log(marginal)

    assignments, _ = run_exchange_clustering(bigrams, 5)
    candidates = [
        np.where(np.arange(12) == n, target, assignments)
        for n in range(1, 11)
        for target in (2, 3, 4)
    ]
    assert max(map(log_likelihood, candidates)) <= log_likelihood(assignments) + 1e-9


def test_all_tokens_are_unknown_without_training_documents(spark):
    [row] = score_documents(documents(spark, [(1, "two words")]), F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.perplexity == pytest.approx(48)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
