from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from batchload.functions.dates import parse_instant, parse_form_timestamp
from batchload.functions.free_dates import parse_freeform_timestamp, truncate_date
from batchload.functions.periods import (
    RESOLUTIONS,
    lagged_local_time,
    floor_time,
    valid_zone_or_null,
)
from batchload.jobs.cleaning import date_parse_free_form
from batchload.operators.batching import current_batch, generate_time_batches
from tests.support import assert_evaluates_to, at, evaluate, get_sample_data_dir


def test_truncates_to_every_resolution(spark):
    all_resolutions = F.array(*(truncate_date("x", name) for name in RESOLUTIONS))
    valid_result, invalid_result = evaluate(
        spark, all_resolutions, ["2024-05-03 11:34:31.23+09:00", "abcd"]
    )
    assert valid_result == [
        "2024-05-03 11:34:00",
        "2024-05-03 11:00:00",
        "2024-05-03 00:00:00",
        "2024-04-28 00:00:00",
        "2024-05-01 00:00:00",
        "2024-04-01 00:00:00",
        "2024-01-01 00:00:00",
    ]
    assert invalid_result == [None] * 7


def test_weeks_start_on_sunday_across_year_boundary(spark):
    cases = {
        at("2023-12-30 23:59:59.999999"): "2023-12-24 00:00:00",
        at("2023-12-31"): "2023-12-31 00:00:00",
        at("2024-01-06 23:59:59"): "2023-12-31 00:00:00",
        at("2024-01-07"): "2024-01-07 00:00:00",
    }
    assert_evaluates_to(spark, truncate_date("x", "week"), cases, "timestamp_ntz")


def test_floor_time_ignores_session_time_zone_dst(spark):
    cases = {
        at("2024-03-10 02:30"): at("2024-03-10 02:00"),
        at("1969-12-31 23:59:59"): at("1969-12-31 23:00"),
        None: None,
    }
    assert_evaluates_to(spark, floor_time("x", "hour"), cases, "timestamp_ntz")


def test_rejects_unknown_resolution_and_time_zone(spark):
    with pytest.raises(ValueError, match="resolution"):
        floor_time("x", "fortnight")
    with pytest.raises(ValueError, match="time zone"):
        lagged_local_time("x", "Nowhere/Velmora")


def test_only_iana_time_zones_are_valid(spark):
    zones = {name: name for name in ("UTC", "EST", "Asia/Kolkata", "Etc/GMT+5")}
    assert_evaluates_to(
        spark,
        valid_zone_or_null("x"),
        zones | dict.fromkeys(["utc", "+05:30", "PST", "", None]),
    )


def test_parses_form_timestamps(spark):
    date_cases = dict.fromkeys(
        ["2024-02-03", "2024/02/03", "20240203", " 3rd Feb 2024 "], at("2024-02-03")
    )
    timestamp_cases = {
        "20240203T04:05": at("2024-02-03 04:05"),
        "3rd Feb 2024 04:05:06.5Z": at("2024-02-03 04:05:06.5"),
        "2024-02-03T23:59:59.99999999-08:00": at("2024-02-03 23:59:59.999999"),
    }
    invalid = [
        "",
        None,
        "2023-02-30",
        "31st Feb 2024",
        "2024-02/03",
        "2024-02-03 25:00",
        "2024-02-03Z",
    ]
    assert_evaluates_to(
        spark,
        parse_form_timestamp("x"),
        date_cases | timestamp_cases | dict.fromkeys(invalid),
    )


def test_parse_instant_applies_utc_offset(spark):
    utc_inputs = ["2024-01-01", "2024-01-01 00:00:00 UTC", "2024-01-01T00:00:00Z"]
    offset_inputs = [
        "2023-12-31T16:00:00-08:00",
        "2024-01-01 05:30:00+05:30",
        "2023-12-31T23:30:00-00:30",
    ]
    invalid = ["2024-01-01 UTC", "2024-01-01T00:00", "2024-13-01", "soon", None]
    cases = dict.fromkeys(utc_inputs + offset_inputs, at("2024-01-01")) | dict.fromkeys(
        invalid
    )
    assert_evaluates_to(spark, parse_instant("x"), cases)


def test_parses_freeform_timestamps(spark):
    cases = {
        "signed on the 3rd of February 2024, 4 pm": at("2024-02-03 16:00"),
        "Sept. 3rd, '99": at("1999-09-03"),
        "Dec 1 2023 12:43 am": at("2023-12-01 00:43"),
        "12:05 P.M. on 1 May 2023": at("2023-05-01 12:05"),
        "March 2024": at("2024-03-01"),
        "Mar 13": at("2021-03-13"),
        "2024-07": at("2024-07-01"),
        "24-02-03": at("2024-02-03"),
        "2020-W53": at("2020-12-28"),
    }
    non_dates = [
        None,
        "",
        "illegible",
        "maybe 3 days",
        "decided",
        "12",
        "10:30",
        "v1.2.3",
    ]
    out_of_range = [
        "Feb 30, 2024",
        "Feb 29",
        "2023-366",
        "2023-W53-1",
        "2024-W10-8",
        "1 May 13 pm",
    ]
    assert_evaluates_to(
        spark,
        parse_freeform_timestamp("x", 2021),
        cases | dict.fromkeys(non_dates + out_of_range),
    )


def test_freeform_parser_round_trips_strftime_formats(spark):
    formats = [
        "%B %d, %Y",
        "%a, %d %b %Y %H:%M:%S +0100",
        "%A %d %B %Y at %I:%M %p",
        "%a %b %d %H:%M:%S PST %Y",
        "%d-%b-%Y",
        "%d.%m.%Y %H:%M",
        "%Y-%j",
        "%G-W%V-%u",
        "%Y %b %d",
        "%Y%m%dT%H%M%S",
        "%Y-%m-%dT%H:%M:%S-08:00",
    ]
    timestamps = [
        at("2019-12-25") + timedelta(days=3, hours=7, seconds=61) * n
        for n in range(400)
    ]
    cases = {
        text: datetime.strptime(text, fmt)
        for fmt in formats
        for text in (timestamp.strftime(fmt) for timestamp in timestamps)
    }
    assert_evaluates_to(spark, parse_freeform_timestamp("x"), cases)


def test_parses_all_valid_signature_dates_in_sample_data(spark):
    unparsed_df = date_parse_free_form(spark, get_sample_data_dir("sf0.01")).filter(
        "signed_at IS NULL"
    )
    assert {row.signed_text for row in unparsed_df.collect()} == {None, "illegible"}


@pytest.mark.parametrize(
    ("now", "grain", "zone", "lag_secs", "start"),
    [
        ("2024-05-13 10:09:50", "quarter", "UTC", 0, "2024-04-01"),
        ("2024-01-01 00:59:59", "year", "UTC", 3600, "2023-01-01"),
        ("2024-01-01 01:00:00", "year", "UTC", 3600, "2024-01-01"),
        ("2024-03-10 09:59:59", "hour", "America/Los_Angeles", 0, "2024-03-10 01:00"),
        ("2024-03-10 10:00:00", "hour", "America/Los_Angeles", 0, "2024-03-10 03:00"),
        ("2024-03-10 10:00:30", "hour", "America/Los_Angeles", 60, "2024-03-10 02:00"),
        ("2023-11-05 08:59:59", "hour", "America/Los_Angeles", 0, "2023-11-05 01:00"),
        ("2023-11-05 09:00:00", "hour", "America/Los_Angeles", 0, "2023-11-05 01:00"),
    ],
)
def test_current_batch(spark, now, grain, zone, lag_secs, start):
    assert current_batch(spark, at(now), grain, zone, lag_secs) == {"time": at(start)}


def test_time_batches_cover_range_without_gaps_or_duplicates(spark):
    def get_batch_starts(grain, start, end):
        return sorted(
            t
            for (t,) in generate_time_batches(
                spark, grain, at(start), at(end), "t"
            ).collect()
        )

    hours = get_batch_starts("hour", "2022-12-31 22:30", "2024-01-01 01:00")
    assert hours == [
        at("2022-12-31 22:00") + timedelta(hours=n) for n in range(2 + 8760 + 2)
    ]
    assert get_batch_starts("quarter", "2023-11-30", "2024-04-01") == [
        at("2023-10-01"),
        at("2024-01-01"),
        at("2024-04-01"),
    ]
    assert get_batch_starts("day", "2024-01-02", "2024-01-01") == []


def test_digit_sequences_parse_only_as_plausible_dates(spark):
    cases = {
        "call 5550123": None,
        "call 55501203": None,
        "on 2024070": at("2024-03-10"),
        "1850-070": at("1850-03-11"),
        "20240310T1011": at("2024-03-10 10:11"),
        "sent 202403101011": at("2024-03-10 10:11"),
    }
    assert_evaluates_to(spark, parse_freeform_timestamp("x"), cases)
