from decimal import Decimal

import pytest

from batchload import FLOAT, INTEGER, TIME, numeric
from batchload.functions import text
from batchload.functions.casts import is_numeric, try_cast_text, to_number
from tests.support import assert_evaluates_to, at, evaluate


def test_zip5(spark):
    valid = dict.fromkeys(
        ["48211", " \t48211\n", "48211-0042", "48211-", "482110042"], "48211"
    )
    invalid = dict.fromkeys(
        [None, "", "none", "48211x", "48211 0042", "-731", "x\n48211", "٤٨٢"]
    )
    assert_evaluates_to(
        spark, text.zip5("x"), {**valid, **invalid, "731": "00731", "7-1": "00007"}
    )


def test_zip5_zero_pads_numeric_input(spark):
    assert_evaluates_to(spark, text.zip5("x"), {731: "00731", None: None}, "bigint")


def test_tag_key_normalizes_values_and_column_names_consistently(spark):
    cases = {
        "Wind @@speed!!": "wind_speed",
        "Keeper's 2nd mark": "keepers_2nd_mark",
        "__in/out \t\n flow_": "in_out_flow",
        "Température": "temp_rature",
        "雨": "",
    }
    assert_evaluates_to(spark, text.tag_key("x"), cases | {None: ""})
    assert {name: text.column_name_to_tag_key(name) for name in cases} == cases


def test_tag_value(spark):
    cases = {
        "  Wind \t\r\n @@Speed!! ": "wind @@speed!!",
        "ÜBER All": "über all",
        " \x0b\f": "",
        None: "",
    }
    assert_evaluates_to(spark, text.tag_value("x"), cases)


def test_identifier_conversions(spark):
    assert_evaluates_to(
        spark,
        text.base_name("x"),
        {"::A::Rain::Gauge": "Gauge", "A:::B": "B", "A::": ""},
    )
    cases = {
        "USBWind2Probe": "usb_wind2_probe",
        "Rain-Gauge": "rain_gauge",
        "": "",
        None: None,
    }
    assert_evaluates_to(
        spark, text.snake_case("x"), cases | {"Net::TipBBucket": "net::tip_b_bucket"}
    )
    assert_evaluates_to(
        spark,
        text.feed_name("x"),
        {"Net::RainGauge": "net_rain_gauge", "A:::B": "a_:b"},
    )


def test_numeric_string_parsing(spark):
    valid = {"34": 34.0, " +2.5\n": 2.5, ".5": 0.5, "0.2e2": 20.0, "-1E-2": -0.01}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "4d",
        "4,5",
        "5.",
        "1e",
        "0x1A",
        "١٢",
        "1\n2",
    ]
    assert_evaluates_to(spark, to_number("x"), valid | dict.fromkeys(invalid))
    assert_evaluates_to(
        spark,
        is_numeric("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_is_numeric_accepts_doubles_and_rejects_timestamps(spark):
    assert evaluate(spark, is_numeric("x"), [1e300, -2.5], "double") == [True, True]
    assert evaluate(spark, is_numeric("x"), [at("2024-01-01")], "timestamp_ntz") == [
        False
    ]


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            INTEGER,
            {"+7": 7, "007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", " 1", "1L"],
        ),
        (FLOAT, {"-1.25": -1.25, "3": 3.0}, ["1e3", "NaN", ".5", "9" * 400]),
        (
            numeric(10, 1),
            {"2.55": Decimal("2.6"), "-0.05": Decimal("-0.1")},
            ["999999999.95", "1.", "n/a"],
        ),
        (
            TIME,
            {
                "2024-02-29": at("2024-02-29"),
                "2024-03-10 02:30:00": at("2024-03-10 02:30"),
            },
            [
                "2023-02-29",
                "2024",
                "2024-1-1",
                "2024-01-01T00:00:00",
                "2024-01-01 24:00:00",
            ],
        ),
    ],
    ids=["integer", "float", "numeric", "time"],
)
def test_strict_casts(spark, kind, accepted, refused):
    assert_evaluates_to(
        spark, try_cast_text("x", kind), accepted | dict.fromkeys([*refused, "", None])
    )
