"""Reading dates in free wording, such as ``signed on the 3rd of February 2024, 4 pm``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchload.batch import to_naive_utc
from batchload.functions.columns import ColumnOrName, bind, column
from batchload.functions.dates import (
    MONTHS,
    month_number,
    format_period_start,
    parse_iso_ignoring_zone,
)

_MONTH_ALTERNATION = "|".join(
    [*MONTHS, "Sept", *(month[:3] for month in MONTHS)]
).lower()
_MONTH_NAME_PATTERN = rf"(?<![a-z])({_MONTH_ALTERNATION})(?![a-z])"
_ORDINAL_DAY_PATTERN = r"(?<![\d'])(\d\d?)(?:st|nd|rd|th)?(?!\d)"
_YEAR_PATTERN = r"(\d{4}|'?\d\d)(?!\d)"
_SEPARATOR_PATTERN = r"[\s,./-]*+(?:of\s++)?"
_ZONE_NAME_PATTERN = r"(?!oct|sept)(?:z|utc|msk|[a-z]{1,4}t)\b"
_ZONE_OFFSET_PATTERN = r"[+-]\d\d?(?::?\d\d)?(?![\d-])"

# Time of day with an optional zone suffix. Capture groups: hour, minute, second and am/pm.
_TIME_OF_DAY_PATTERN = (
    r"(?<![\d:])(\d\d?)(?=:\d|\s*+[ap]\.?m\b)(?::(\d\d?)(?::(\d\d?(?:\.\d++)?))?)?"
    rf"(?:\s*+([ap])\.?m\b\.?)?(?:\s*+{_ZONE_NAME_PATTERN})?(?:\s*+{_ZONE_OFFSET_PATTERN})?"
)
_COMPACT_TIMESTAMP_PATTERN = r"(?<!\d)(\d{8})t?(\d\d)(\d\d)(\d\d)(?!\d)"
_COMPACT_MINUTES_PATTERN = r"(?<!\d)\d{8}t?\d{4}(?!\d)"
# Undelimited digits are usually not dates, so require a 19xx or 20xx year to limit false positives.
_CENTURY_LOOKAHEAD = "(?=19|20)"

# Date patterns in order of precedence, each with the fields its groups capture: year, month, month
# name, day of the month, ISO week, day of the week and day of the year.
_FREEFORM_DATE_PATTERNS = (
    (
        rf"(?<!\d)(\d{{4}}){_SEPARATOR_PATTERN}{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}{_ORDINAL_DAY_PATTERN}",
        ("year", "name", "day"),
    ),
    (
        rf"{_ORDINAL_DAY_PATTERN}{_SEPARATOR_PATTERN}{_MONTH_NAME_PATTERN}(?:{_SEPARATOR_PATTERN}{_YEAR_PATTERN})?",
        ("day", "name", "year"),
    ),
    (
        rf"{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}(?:the\s++)?{_ORDINAL_DAY_PATTERN}(?:{_SEPARATOR_PATTERN}{_YEAR_PATTERN})?",
        ("name", "day", "year"),
    ),
    (rf"{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}{_YEAR_PATTERN}", ("name", "year")),
    (r"(?<!\d)(\d{4})[-/.](\d\d?)[-/.](\d\d?)(?!\d)", ("year", "month", "day")),
    (r"(?<!\d)(\d\d?)[-/.](\d\d?)[-/.](\d{4})(?!\d)", ("day", "month", "year")),
    (r"(?<![\d.])(\d\d)[-/.](\d\d)[-/.](\d\d)(?!\.?\d)", ("year", "month", "day")),
    (r"(?<!\d)(\d{4})-?w(\d\d)(?:-?(\d))?(?!\d)", ("year", "week", "weekday")),
    (
        rf"(?<!\d)(?:\A|{_CENTURY_LOOKAHEAD})(\d{{4}})(\d\d)(\d\d)(?!\d)",
        ("year", "month", "day"),
    ),
    (
        rf"(?<![\d-])(?:(?=\d+-)|{_CENTURY_LOOKAHEAD})(\d{{4}})-?(\d{{3}})(?![\d-])",
        ("year", "yearday"),
    ),
    (r"\A\s*+(\d{4})[-/](\d\d?)\s*+\z", ("year", "month")),
)


def parse_freeform_timestamp(
    text: ColumnOrName, default_year: int | None = None
) -> Column:
    """Parse the first date matched in free-form text, including its time of day if present.

    Supports the formats of ``parse_form_timestamp``, plus month names in any position, weekdays,
    ``D.M.YYYY``, ISO week dates (``2024-W10-7``), ordinal dates (``2024-070``) and am/pm. Time zone
    names and offsets are ignored. A missing day defaults to 1 and a missing year to
    ``default_year``, or the current year if unset. Two-digit years map to 1969-2068.
    """
    year = default_year or to_naive_utc().year
    with_seconds = F.regexp_replace(
        F.lower(text), f"(?<time>{_COMPACT_MINUTES_PATTERN})", "${time}00"
    )
    normalized = F.regexp_replace(
        with_seconds, _COMPACT_TIMESTAMP_PATTERN, "$1 $2:$3:$4"
    )

    def parse(value: Column) -> Column:
        date = bind(
            F.regexp_replace(value, _TIME_OF_DAY_PATTERN, " "),
            lambda date_str: _extract_date(date_str, year),
        )
        return parse_iso_ignoring_zone(
            F.concat(date.cast("string"), F.lit(" "), _extract_time_of_day(value))
        )

    return bind(normalized, parse)


def truncate_date(
    value: ColumnOrName, resolution: str, default_year: int | None = None
) -> Column:
    """Apply ``format_period_start`` to a timestamp, date or free-form text; null if unparseable."""
    timestamp = parse_freeform_timestamp(column(value).cast("string"), default_year)
    return bind(timestamp, lambda parsed: format_period_start(parsed, resolution))


def _extract_time_of_day(text: Column) -> Column:
    """Extract the time of day as a 24-hour string: empty if missing, null if invalid."""
    hour, minute, second, am_pm = (
        F.regexp_extract(text, _TIME_OF_DAY_PATTERN, n) for n in (1, 2, 3, 4)
    )
    hour = hour.try_cast("int")
    pm_offset = F.when(am_pm == "p", 12).otherwise(0)
    hour = F.when(am_pm == "", hour).when(hour <= 12, hour % 12 + pm_offset)
    minute, second = (F.regexp_replace(part, r"\A\z", "0") for part in (minute, second))
    time_str = F.concat(hour.cast("string"), F.lit(":"), minute, F.lit(":"), second)
    return F.when(text.rlike(_TIME_OF_DAY_PATTERN), time_str).otherwise("")


def _extract_date(text: Column, default_year: int) -> Column:
    """Extract a date using the first matching pattern; null if that date is invalid."""
    date = F.lit(None)
    for pattern, fields in reversed(_FREEFORM_DATE_PATTERNS):
        parts = {
            field: F.regexp_extract(text, pattern, group)
            for group, field in enumerate(fields, start=1)
        }
        date = F.when(
            text.rlike(pattern), _date_from_parts(parts, default_year)
        ).otherwise(date)
    return date


def _date_from_parts(parts: dict[str, Column], default_year: int) -> Column:
    year = parts["year"]
    for pattern, full_year in (
        (r"'?(69|[7-9]\d)", "19$1"),
        (r"'?(\d\d)", "20$1"),
        ("", default_year),
    ):
        year = F.regexp_replace(year, rf"\A{pattern}\z", str(full_year))

    def make_date(month: Column, day: Column) -> Column:
        return F.concat_ws("-", year, month, day).try_cast("date")

    if "week" in parts:
        week = parts["week"].try_cast("int")
        weekday = F.coalesce(parts["weekday"].try_cast("int"), F.lit(1))
        # ISO week 1 is the week that contains 4 January.
        first_monday = F.next_day(
            F.date_sub(make_date(F.lit("1"), F.lit("4")), 7), "Monday"
        )
        date = F.date_add(first_monday, (week - 1) * 7 + weekday - 1)
        return F.when(F.weekofyear(date) == week, date)
    if "yearday" in parts:
        day_of_year = parts["yearday"].try_cast("int")
        date = F.date_add(make_date(F.lit("1"), F.lit("1")), day_of_year - 1)
        return F.when(F.dayofyear(date) == day_of_year, date)
    month = (
        month_number(parts["name"]).cast("string")
        if "name" in parts
        else parts["month"]
    )
    return make_date(month, parts.get("day", F.lit("1")))
