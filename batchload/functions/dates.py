"""Timestamp parsers for fixed formats.

Every parser returns a ``timestamp_ntz``, or null if the input is not a valid date or time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchload.functions.columns import ColumnOrName, bind, column, full_match
from batchload.functions.periods import floor_time

MONTHS = (
    "January February March April May June July August September October November December"
).split()

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"{_HOUR_MINUTE_PATTERN}:[0-5]\d"
_OFFSET_PATTERN = rf"[+-]{_HOUR_MINUTE_PATTERN}"

_SHORT_MONTH_PATTERN = "|".join(month[:3] for month in MONTHS)
_FORM_TIMESTAMP_PATTERN = (
    r"\A *+((?!0000)(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{8})"
    rf"|\d\d?(?:st|nd|rd|th) (?:{_SHORT_MONTH_PATTERN}) (?!0000)\d{{4}})"
    rf"(?:[T ]({_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d++)?)?)(?:Z|{_OFFSET_PATTERN})?)? *+\z"
)


def parse_plain_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM:SS]``, the format used in input files."""
    return F.when(
        full_match(text, f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?"),
        parse_iso_ignoring_zone(text),
    )


def parse_series_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ``, the format used in time-series results."""
    return F.when(
        full_match(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"),
        parse_iso_ignoring_zone(text),
    )


def parse_instant(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD[(T| )HH:MM:SS[Z| UTC|+HH:MM]]`` and convert it to UTC."""
    return F.when(
        full_match(
            text,
            f"{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:Z| UTC|{_OFFSET_PATTERN})?)?",
        ),
        parse_iso_to_utc(text),
    )


def parse_form_timestamp(text: ColumnOrName) -> Column:
    """Parse a date entered in a form, with an optional time of day.

    Accepts ``YYYY-MM-DD``, ``YYYY/MM/DD``, ``YYYYMMDD`` and dates like ``3rd Feb 2024``. The time
    follows a ``T`` or a space. Any UTC offset is ignored, so the result is the user's local time.
    """
    date_str, time_str = (
        F.regexp_extract(text, _FORM_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )

    def normalize_date(date_str: Column) -> Column:
        parts = F.split(date_str, "[a-z]{2} (?=[A-Z])| ")
        from_textual = F.concat_ws(
            "-", parts[2], month_number(parts[1]).cast("string"), parts[0]
        )
        from_numeric = F.regexp_replace(
            date_str, r"(\d{4})\D?(\d\d)\D?(\d\d)", "$1-$2-$3"
        )
        return F.when(date_str.contains(" "), from_textual).otherwise(from_numeric)

    return parse_iso_ignoring_zone(
        F.concat_ws(" ", bind(date_str, normalize_date), time_str)
    )


def format_period_start(time: ColumnOrName, resolution: str) -> Column:
    """Format the start of a timestamp's period as ``YYYY-MM-DD HH:MM:SS``. Weeks start on Sunday."""
    return floor_time(time, resolution).cast("string")


def parse_iso_ignoring_zone(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, ignoring any time zone."""
    return column(text).try_cast("timestamp_ntz")


def parse_iso_to_utc(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp and convert it to UTC. Input without an offset is assumed to be UTC."""
    suffix_pattern = F.lit(rf"{_OFFSET_PATTERN}\z")
    offset = F.coalesce(F.regexp_substr(text, suffix_pattern), F.lit("+00:00"))
    return parse_iso_ignoring_zone(
        F.regexp_replace(text, suffix_pattern, "")
    ) - offset.cast("interval hour to minute")


def month_number(name: Column) -> Column:
    """Convert a full or abbreviated English month name to 1-12, ignoring case."""
    short_names = ",".join(month[:3].lower() for month in MONTHS)
    return F.find_in_set(F.lower(F.substring(name, 1, 3)), F.lit(short_names))
