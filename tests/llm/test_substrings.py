import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from batchload.llm.passages import choose_anchor_length, find_candidate_segments
from batchload.llm.substrings import remove_repeated_spans
from batchload.llm.suffix_automaton import RepeatAutomaton
from batchload.llm.words import Words
from tests.llm.corpus import (
    documents,
    drop_null_ids,
    prose,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows, make_df


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_remove_spans(rows, length):
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(split_words(text), length)
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            n
            for n, window in enumerate(sliding_windows(words, length))
            if counts[window] > 1
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), [
            (span[0], span[-1] + 1) for span in spans
        ], cleaned_text


@pytest.fixture(scope="module")
def rows():
    at_threshold = prose(1, 35)
    below_threshold = prose(2, 34)
    long_passage = prose(3, 120)
    phrase = prose(4, 20)
    return with_edge_case_rows(
        [
            prose(5, 70),
            prose(6, 20),
            f"start {at_threshold} middle {below_threshold} end",
            f"{below_threshold} other\n{at_threshold.replace(' ', '  ')}",
            at_threshold.upper(),
            f"{prose(7, 40)} between {prose(7, 40)}",
            prose(8, 400, vocabulary=2),
            "a b " * 18,
            "a b c " * 13,
            *(
                f"{prose(100 + n, n % 40)} {long_passage} {prose(200 + n, 30)}"
                for n in range(60)
            ),
            *(
                f"{prose(300 + n, 25)} {phrase} {prose(400 + n // 2, 25)}"
                for n in range(60)
            ),
            *(f"{prose(500 + n // 2, 25)} {phrase}" for n in range(6)),
        ]
    )


@pytest.mark.parametrize(
    ("length", "shard_words", "broadcast_words"),
    [(35, 100_000, 500_000), (35, 3_000, 600), (3, 3_000, 0)],
    ids=["all broadcast", "hot, crowded and ordinary anchors", "nothing broadcast"],
)
def test_removed_spans_match_brute_force(
    spark, rows, length, shard_words, broadcast_words
):
    actual_df = remove_repeated_spans(
        documents(spark, rows), length, shard_words, broadcast_words
    )
    assert_rows(actual_df, brute_force_remove_spans(drop_null_ids(rows), length))


def test_overfull_filter_does_not_change_spans(spark, rows, overfull_filters):
    actual_df = remove_repeated_spans(documents(spark, rows), 35, 3_000, 600)
    assert_rows(actual_df, brute_force_remove_spans(drop_null_ids(rows), 35))


def test_candidate_segments_exclude_unique_text(spark, overfull_filters):
    shared = prose(0, 3_000)
    texts = [shared, shared, *(prose(n, 300) for n in range(1, 20))]
    texts_df = make_df(spark, "id int, text string", *enumerate(texts)).selectExpr(
        "*", "1L AS copies"
    )
    segments_df = find_candidate_segments(texts_df, 35, choose_anchor_length(35))
    assert_rows(segments_df.select("id").distinct(), [(0,), (1,)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_return_longest_repeat_lengths(seed):
    rng = random.Random(seed)
    passages = [rng.choices("abc", k=rng.randrange(25)) for _ in range(6)]
    copy_counts = rng.choices([1, 1, 1, 2], k=6)
    queries = [*passages, rng.choices("abcd", k=40), sum(passages * 3, [])]
    counts = Counter()
    for words, num_copies in zip(passages, copy_counts):
        counts.update(
            [window for n in range(1, 25) for window in sliding_windows(words, n)]
            * num_copies
        )

    def as_words(texts):
        return Words.of(pa.array(map(" ".join, texts)))

    automaton = RepeatAutomaton.build(as_words(passages), np.array(copy_counts))
    expected_lengths = [
        sum(counts[tuple(words[start : end + 1])] > 1 for start in range(end + 1))
        for words in queries
        for end in range(len(words))
    ]
    for max_length in (4, 1_000):
        actual = automaton.matching_statistics(as_words(queries), max_length)
        assert actual.tolist() == [
            min(length, max_length) for length in expected_lengths
        ]
