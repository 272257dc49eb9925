import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchload.batch import identity_of, label_of
from batchload.errors import BatchError
from batchload.functions.batches import batch_json, batch_label, parse_batch
from batchload.operators.requests import (
    parse_batch_text,
    label_requests,
    require_valid,
    validate_requests,
)
from tests.support import assert_evaluates_to, assert_rows, at, evaluate, make_df

REQUEST_SCHEMA = "request_id bigint, job_id string, batch_text string"


def test_single_batch_label_and_identity():
    batch = {"day": date(2024, 3, 10), "city": "Port Quennick", "shard": 7}
    assert label_of(batch) == "portquennick_20240310_7"
    assert identity_of(batch) == '{"city":"Port Quennick","day":"2024-03-10","shard":7}'
    tz_aware_batch = {"time": at("2024-03-10 01:00+01:00")}
    assert identity_of(tz_aware_batch) == '{"time":"2024-03-10 00:00:00 UTC"}'
    assert (label_of({}), identity_of({})) == (None, "{}")


def test_parses_single_batch_from_text(spark):
    assert parse_batch_text(spark, '{"shard": 1, "time": "soon"}') == {
        "shard": 1,
        "time": "soon",
    }
    assert parse_batch_text(spark, "time=2024-03-09T16:00:00-08:00") == {
        "time": at("2024-03-10")
    }
    with pytest.raises(BatchError):
        parse_batch_text(spark, "a=1;")


def test_key_value_pairs_and_json_normalize_to_canonical_json(spark):
    cases = {
        "": "{}",
        " { } ": "{}",
        "b=2024-03-01T10:11:12Z;a=1;b=x": '{"a":"1","b":"x"}',
        '{"b": 1.5, "a": "1", "B": [1, {"c": null}]}': '{"B":[1,{"c":null}],"a":"1","b":1.5}',
        '{"a": "x", "a": null, "": ""}': '{"":"","a":null}',
        r'{"a": ["🌧\\uD83C\\🌧\""]}': r'{"a":["🌧\\uD83C\\🌧\""]}',
        r'{"é": "é\"}"}': r'{"é":"é\"}"}',
    }
    assert_evaluates_to(spark, batch_json(parse_batch("x")), cases)


def test_invalid_batch_text_returns_null_or_raises_in_strict_mode(spark):
    invalid_pairs = [
        None,
        " ",
        "a b",
        "a=1;",
        "a=1;;b=2",
        "a=x y",
        "a=",
        "a-b=1",
        "a=é",
        "a=1\n",
    ]
    lenient_json = [
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
    ]
    not_single_object = [
        "[]",
        '[{"a": 1}]',
        "null",
        "1",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}]",
    ]
    cases = dict.fromkeys(
        invalid_pairs + lenient_json + not_single_object + ['{},{"end":0}]']
    )
    assert_evaluates_to(spark, parse_batch("x"), cases)
    with pytest.raises(Exception, match="not a batch"):
        evaluate(spark, parse_batch("x", strict=True), ["a=1;"])


_TEXT_STRATEGY = st.text(st.sampled_from('aZ09 -"\\/{}[],:\né霧🌧'), max_size=6)
_VALUE_STRATEGY = (
    st.none()
    | st.booleans()
    | st.integers()
    | _TEXT_STRATEGY
    | st.lists(st.integers() | _TEXT_STRATEGY)
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(_TEXT_STRATEGY, _VALUE_STRATEGY, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_column_expressions_match_python_implementation(spark, batches):
    texts = [json.dumps(batch, indent=1) for batch in batches]
    assert evaluate(spark, batch_json(parse_batch("x")), texts) == list(
        map(identity_of, batches)
    )
    assert evaluate(spark, batch_label(parse_batch("x")), texts) == list(
        map(label_of, batches)
    )


def test_flags_label_collisions_only_for_distinct_batches(spark):
    texts = ["k=a-b", "k=ab", "a=1;b=2", "b=2;a=1", "", "{}", "bad"]
    requests = make_df(
        spark, REQUEST_SCHEMA, *((n, "job", text) for n, text in enumerate(texts))
    )
    assert_rows(
        label_requests(requests).select("batch_id", "collides"),
        [("ab", True), ("1_2", False), (None, False)] * 2,
    )


def test_request_validation_reports_rejection_reasons(spark):
    jobs = make_df(
        spark,
        "job_id string, grain string",
        ("q", "quarter"),
        ("plain", None),
        ("w", "week"),
    )
    cases = [
        ("q", "time=2024-04-01", None),
        ("q", "time=2024-03-31T17:00:00-07:00", None),
        ("q", "time=2024-05-01", "not_rounded"),
        ("q", "time=2024-04-01T00:00:01", "not_rounded"),
        ("q", "Time=2024-04-01", "not_a_time"),
        ("q", '{"time": 20240401}', "not_a_time"),
        ("q", "", "key_count"),
        ("q", "time=2024-04-01;shard=1", "key_count"),
        ("q", None, "unparseable"),
        ("plain", "{}", None),
        ("w", "time=2024-04-01", "expected_empty"),
        ("Q", "?", "unknown_job"),
        (None, "", "unknown_job"),
    ]
    requests = make_df(
        spark,
        REQUEST_SCHEMA,
        *((n, job, text) for n, (job, text, _) in enumerate(cases)),
    )
    assert_rows(
        validate_requests(requests, jobs).select("job_id", "batch_text", "reason"),
        cases,
    )
    assert require_valid(requests.filter("request_id < 2"), jobs).count() == 2
    with pytest.raises(BatchError, match="not_rounded"):
        require_valid(requests.filter("request_id < 3"), jobs)


def test_preserves_numeric_literals(spark):
    numbers = [
        "1e999",
        "0.10000000000000000001",
        "0.1",
        "0.0001",
        '[-0,"7",{"8":2.50E-3}]',
    ]
    texts = [f'{{"a":{number}}}' for number in numbers]
    batches = [parse_batch_text(spark, text) for text in texts]
    assert evaluate(spark, batch_json(parse_batch("x")), texts) == texts
    assert list(map(identity_of, batches)) == texts
    assert evaluate(spark, batch_label(parse_batch("x")), texts) == list(
        map(label_of, batches)
    )
    assert label_of(batches[3]) == label_of({"a": 0.0001}) == "00001"
