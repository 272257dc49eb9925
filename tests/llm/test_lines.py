from collections import defaultdict

import pytest

from batchload.llm.lines import dedup_lines, drop_repeated_lines
from tests.llm.corpus import (
    documents,
    drop_null_ids,
    lower_ascii,
    prose,
    with_edge_case_rows,
)
from tests.support import assert_rows, settings

FOOTER = "All rights reserved by nobody."


def brute_force_dedup_lines(rows):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        k: max(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_line_dedup_matches_brute_force(spark, broadcast_limit):
    infrequent_line = "This line is in two documents only"
    rows = with_edge_case_rows(
        [
            f"{FOOTER}\n{infrequent_line}\n{infrequent_line}\n",
            f"\v {FOOTER.upper()}\r\nown line\n\n{FOOTER}",
            f"{infrequent_line}\n {FOOTER}",
            FOOTER,
            "\n".join([FOOTER, prose(1, 8)] * 20_000),
            *[
                f"{'😀' * 19}\n{'😀' * 20}\n{letter} is not lower-cased at all"
                for letter in "ÉÉé"
            ],
        ]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_rows(
            dedup_lines(documents(spark, rows)),
            brute_force_dedup_lines(drop_null_ids(rows)),
        )


def test_preserves_other_columns_and_unaffected_texts(spark):
    docs_df = documents(
        spark, [(1, f"a\n{FOOTER}"), (2, FOOTER), (3, FOOTER), (4, None)]
    )
    cleaned_df = drop_repeated_lines(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert_rows(
        cleaned_df, documents(spark, [(1, "a"), (2, ""), (3, FOOTER), (4, None)])
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
