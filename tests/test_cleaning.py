from decimal import Decimal

from batchload.functions.json_documents import extract_json_strings, mask_json
from batchload.operators.cleaning import replace_sentinels_with_null, redact_secrets
from tests.support import assert_evaluates_to, assert_rows, evaluate, make_df

# All passwords in this file are fake test values.


def test_sentinel_matching_is_case_and_type_sensitive(spark):
    df = make_df(
        spark,
        "text string, whole bigint, exact decimal(3, 1)",
        ("", -1, Decimal("-1.0")),
        ("[NULL]", 1, None),
        ("[null]", None, None),
        ("-1", 0, None),
    )
    assert_rows(
        replace_sentinels_with_null(df, ["", "[NULL]", -1]),
        [
            (None, None, Decimal("-1.0")),
            (None, 1, None),
            ("[null]", None, None),
            ("-1", 0, None),
        ],
    )


def test_redacts_nested_secrets_except_in_arrays(spark):
    schema = """
        password string,
        link struct<Password: string, passwd: int, proxy: struct<passwd: string>>,
        options map<string, map<string, string>>,
        spares array<struct<password: string>>
    """
    populated_row = (
        "fake-1",
        ("fake-2", 3, (None,)),
        {"db": {"passwd": "fake-4", "user": "u"}},
        [("fake-5",)],
    )
    df = make_df(spark, schema, populated_row, (None, (None, None, None), None, None))
    redacted_df = redact_secrets(df, "X")
    assert redacted_df.dtypes == df.dtypes
    assert [tuple(row) for row in redacted_df.collect()] == [
        (
            "X",
            ("fake-2", None, ("X",)),
            {"db": {"passwd": "X", "user": "u"}},
            [("fake-5",)],
        ),
        ("X", (None, None, None), None, None),
    ]
    assert redact_secrets(df).first().password == ""


def test_mask_json_preserves_non_secret_values(spark):
    non_secret_json = '{"n":[1.50,1e400,-0,123456789012345678901234567890],"t":true,"e":{},"s":"é\\ud800"}'
    cases = {
        '{"password": {"a": 1}, "db": {"passwd": null, "pool": 8}}': (
            '{"password":"X","db":{"passwd":"X","pool":8}}'
        ),
        '{"hosts": [{"password": "fake"}, []]}': '{"hosts":[{"password":"fake"},[]]}',
        '{"a": {"password": "fake"}, "a": 1, "pass\\u0077d": "fake"}': '{"a":1,"passwd":"X"}',
        non_secret_json: non_secret_json,
    }
    unparseable = [
        None,
        "",
        '{"password": "fake',
        '["fake"]',
        '{"a": NaN}',
        '{"a": 1} x',
    ]
    assert_evaluates_to(spark, mask_json("x", "X"), cases | dict.fromkeys(unparseable))


def test_extracts_strings_from_deeply_nested_json(spark):
    depth = 2000
    document = '{"a":' * depth + '{"password":"fake"}' + "}" * depth
    (extracted,) = evaluate(
        spark, extract_json_strings(mask_json("x", "X")), [document]
    )
    assert extracted == [("a/" * depth + "password", "X")]


def test_extracts_json_strings_with_paths(spark):
    (extracted,) = evaluate(
        spark, extract_json_strings("x"), ['{"a": ["x", 1, {"b/c": "y"}], "": "2"}']
    )
    assert extracted == [("a/0", "x"), ("a/2/b/c", "y"), ("", "2")]


def test_mask_json_handles_arbitrary_nesting_depth(spark):
    def build_nested_json(secret):
        return (
            '{"a":' * 20_000 + f'{{"b":[[],{{}}],"password":"{secret}"}}' + "}" * 20_000
        )

    malformed = [
        build_nested_json("x")[:-1],
        build_nested_json("x") + "}",
        '{"a":[1,]}',
        '{"a":1,}',
        '{"a":[1}]',
        "{1:2}",
    ]
    masked = evaluate(spark, mask_json("x"), [build_nested_json("made up"), *malformed])
    assert masked == [build_nested_json(""), *[None] * len(malformed)]
