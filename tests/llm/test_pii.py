"""PII detection tests. All addresses and numbers are synthetic."""

import random
import re

from batchload.llm.pii import find_personal_data
from tests.llm.corpus import documents, drop_null_ids, prose, with_edge_case_rows
from tests.support import assert_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"..--  @@+()_😀",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "0",
        "4111 1111 ",
        "1.2.3",
        "007",
    ]
    rows = with_edge_case_rows(
        [
            "😀 mail a@b.c_d@e.f or x@y, at 10.0.0.1.2.3.4.5 and 1.2.3.256, 0000000000001.2.3.4",
            "4111 1111-1111 1111, 4111111111111112; +1 (555) 010-9999 +1 23 +000000000000@a.bc",
            "000000000000@example.com 1.1.1.1@example.com",
            "1 " * 20_000 + "a@" + "b." * 20_000,
            "ab@example.com, " * 3_000,
            *("".join(rng.choices(fragments, k=80)) for _ in range(300)),
        ]
    )
    actual = [
        (
            row.doc_id,
            [
                (span.kind, span.start, span.end)
                for span in row.spans
                if not span.learned
            ],
        )
        for row in find_personal_data(documents(spark, rows), iterations=1).collect()
    ]
    assert_rows(
        actual,
        [(doc_id, find_expected_spans(text)) for doc_id, text in drop_null_ids(rows)],
    )


def test_learned_patterns_detect_identifiers_missed_by_rules(spark):
    local_numbers = [f"555 010 {n:04}" for n in range(5)]
    texts = [
        *(f"please call +1 555 020 {n:04} {prose(n, 5)}" for n in range(30)),
        *(
            f"please call {number} {prose(n, 5)}"
            for n, number in enumerate(local_numbers, start=30)
        ),
        *(
            f"{prose(n, 5)} fax: {number}"
            for n, number in enumerate([*local_numbers, "555-030-0001"])
        ),
        *(f"order no {700_000 + n} {prose(n, 5)}" for n in range(40, 70)),
        *(f"order no +1 555 020 {n:04}" for n in range(3)),
        "please call 911 or please call tomorrow",
    ]
    docs_df = documents(spark, list(enumerate(texts)))

    def collect_learned_pii(iterations):
        rows = find_personal_data(docs_df, 0.55, iterations=iterations).collect()
        spans = [
            (texts[row.doc_id], span)
            for row in rows
            for span in row.spans
            if span.learned
        ]
        return {(span.kind, text[span.start : span.end]) for text, span in spans}

    assert collect_learned_pii(1) == {("phone", number) for number in local_numbers}
    assert collect_learned_pii(3) == {
        ("phone", number) for number in [*local_numbers, "555-030-0001"]
    }


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
