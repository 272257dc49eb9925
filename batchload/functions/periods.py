"""Calendar arithmetic on timestamps without a time zone (``timestamp_ntz``).

This module avoids ``date_trunc``, ``date_format`` and ``timestampdiff`` because they convert via
the session time zone, which shifts local times that fall in a daylight saving time (DST) gap.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from batchload.batch import to_naive_utc
from batchload.functions.columns import ColumnOrName, column

EPOCH = datetime(1970, 1, 1)
GRAINS = ("hour", "day", "month", "quarter", "year")
RESOLUTIONS = ("minute", "hour", "day", "week", "month", "quarter", "year")

_PERIOD_LENGTHS = {
    "hour": "make_interval(0, 0, 0, 0, 1)",
    "day": "make_interval(0, 0, 0, 1)",
    "month": "make_interval(0, 1)",
    "quarter": "make_interval(0, 3)",
    "year": "make_interval(1)",
}
# IANA names that Spark accepts but that are missing from Java's available zone IDs.
_EXTRA_TIME_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def moment(time: date | datetime | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal from a date, datetime or ISO string; UTC now for ``None``.

    Strings can also represent years before 1 and after 9999, which Python's date types cannot.
    """
    if time is None or isinstance(time, datetime):
        time = to_naive_utc(time)
    return F.lit(str(time)).cast("timestamp_ntz")


def floor_time(time: ColumnOrName, resolution: str) -> Column:
    """Truncate ``time`` to the start of its period. Weeks start on Sunday."""
    if resolution not in RESOLUTIONS:
        raise ValueError(
            f"unknown resolution {resolution!r}; use one of {', '.join(RESOLUTIONS)}"
        )
    day = F.to_date(time)
    if resolution == "week":
        day = F.next_day(F.date_sub(day, 7), "Sunday")
    elif resolution in ("month", "quarter", "year"):
        day = F.trunc(day, resolution)
    start = day.cast("timestamp_ntz")
    if resolution in ("hour", "minute"):
        start = F.timestamp_add("HOUR", F.hour(time), start)
    if resolution == "minute":
        start = F.timestamp_add("MINUTE", F.minute(time), start)
    return start


def floor_to_grain(time: ColumnOrName, grain: ColumnOrName) -> Column:
    """Apply ``floor_time`` with a per-row grain; null if the grain is not in ``GRAINS``."""
    return _select_by_grain(grain, {name: floor_time(time, name) for name in GRAINS})


def period_length(grain: ColumnOrName) -> Column:
    """Return the length of one period of each row's grain as a calendar interval."""
    return _select_by_grain(
        grain, {name: F.expr(length) for name, length in _PERIOD_LENGTHS.items()}
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(20, 6)")


@cache
def zone_names() -> frozenset[str]:
    """Return the IANA time zones supported by this Spark installation."""
    jvm = SparkSession.active()._jvm
    zone_ids = jvm.String.join(",", jvm.java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return frozenset(
        name for name in [*zone_ids, *_EXTRA_TIME_ZONES] if "SystemV" not in name
    )


def valid_zone_or_null(zone: ColumnOrName) -> Column:
    """Return ``zone`` if it is an IANA name, otherwise null, so invalid zones cannot fail a job."""
    valid_zones = F.split(F.lit(",".join(sorted(zone_names()))), ",")
    return F.when(F.array_contains(valid_zones, column(zone)), column(zone))


def lagged_local_time(
    utc_time: ColumnOrName, zone: str | Column = "UTC", lag_secs: int | Column = 0
) -> Column:
    """Convert a UTC timestamp to local time minus the lag. Truncate the result to get its batch.

    The lag is subtracted after the time zone conversion. The repeated hour at the end of DST
    therefore maps to one batch, and just after DST starts the batch may be a nonexistent local
    hour. If ``zone`` is a string, it must be an IANA name.
    """
    if isinstance(zone, str) and zone not in zone_names():
        raise ValueError(f"unknown time zone {zone!r}")
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
    return F.timestamp_add("SECOND", -F.lit(lag_secs).cast("bigint"), local_time)


def _select_by_grain(grain: ColumnOrName, exprs_by_grain: dict[str, Column]) -> Column:
    grain = column(grain)
    return F.coalesce(
        *(F.when(grain == name, expr) for name, expr in exprs_by_grain.items())
    )
