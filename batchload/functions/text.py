"""Normalization of postal codes, time-series tags and identifiers.

Only ASCII whitespace counts as whitespace; a non-breaking space is treated as a regular character.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchload.functions.columns import ColumnOrName, column

_INVALID_TAG_KEY_PATTERN = "[^a-z0-9]+"
# A word starts at an uppercase letter that follows a lowercase letter or digit, or at the last
# letter of an uppercase run that is followed by a lowercase letter.
_WORD_BOUNDARY_PATTERN = "(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"


def zip5(code: ColumnOrName) -> Column:
    """Normalize a ZIP code to five digits; null unless it is digits with an optional hyphen suffix.

    Short codes are padded to restore leading zeros dropped by spreadsheets; long ones are truncated.
    """
    digits = F.regexp_extract(
        column(code).cast("string"), r"\A\s*+(\d++)(?:-\d*+)?\s*+\z", 1
    )
    return F.lpad(F.nullif(digits, F.lit("")), 5, "0")


def tag_key(text: ColumnOrName) -> Column:
    """Normalize a tag or field name (``Keeper's Mark!`` -> ``keepers_mark``). Null becomes empty."""
    sanitized = F.regexp_replace(
        F.replace(_lower_or_empty(text), F.lit("'")), _INVALID_TAG_KEY_PATTERN, "_"
    )
    return F.btrim(sanitized, F.lit("_"))


def column_name_to_tag_key(name: str) -> str:
    """Apply ``tag_key`` normalization to a column name on the driver."""
    return re.sub(_INVALID_TAG_KEY_PATTERN, "_", name.lower().replace("'", "")).strip(
        "_"
    )


def tag_value(text: ColumnOrName) -> Column:
    """Lowercase and trim a tag value, collapsing whitespace. Null becomes empty."""
    return F.trim(F.regexp_replace(_lower_or_empty(text), r"\s+", " "))


def base_name(identifier: ColumnOrName) -> Column:
    """Strip the ``::`` namespaces from an identifier."""
    return F.substring_index(identifier, "::", -1)


def snake_case(identifier: ColumnOrName) -> Column:
    """Convert CamelCase and hyphens to snake_case (``USBWind2Probe`` -> ``usb_wind2_probe``)."""
    return F.lower(F.regexp_replace(identifier, f"-|{_WORD_BOUNDARY_PATTERN}", "_"))


def feed_name(identifier: ColumnOrName) -> Column:
    """Convert a fully qualified identifier to a single snake_case name."""
    return F.replace(snake_case(identifier), F.lit("::"), F.lit("_"))


def _lower_or_empty(text: ColumnOrName) -> Column:
    return F.lower(F.coalesce(column(text).cast("string"), F.lit("")))
