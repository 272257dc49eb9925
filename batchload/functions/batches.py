"""Batches as a column, so that a whole manifest of requests is parsed and checked in one job.

A parsed batch is a key-sorted ``map<string, struct<text, json>>``: each value as plain text, and
as JSON of the type it was given in. Text that is no batch parses to null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchload.functions.columns import (
    ColumnOrName,
    bind,
    column,
    to_json_value,
    last_wins_map,
    full_match,
)
from batchload.functions.dates import parse_instant
from batchload.functions.periods import GRAINS, floor_to_grain

TIME_KEY = "time"

_PAIR_PATTERN = r"\w++=\w[-:\w]*+"
_PAIR_LIST_PATTERN = rf"(?:{_PAIR_PATTERN}(?:;{_PAIR_PATTERN})*+)?"
_JSON_STRING_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN_PATTERN = rf'{_JSON_STRING_PATTERN}|-?\d[-+.\deE]*+|[^"\d-]++|.'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_batch(text: ColumnOrName, *, strict: bool = False) -> Column:
    """Parse empty text, ``key=value;key=value`` or a JSON object. The last repeated key wins.

    Anything else, null included, gives null, or fails the job if ``strict``.
    """
    text = column(text)
    entries = F.when(
        full_match(text, _PAIR_LIST_PATTERN), _parse_pair_entries(text)
    ).otherwise(_parse_json_entries(text))
    batch = last_wins_map(entries)
    if strict:
        return F.coalesce(
            batch, F.raise_error(F.concat(F.lit("not a batch: "), to_json_value(text)))
        )
    return batch


def batch_value(batch: ColumnOrName, key: str) -> Column:
    """The value under ``key`` if it is a string; null if it is absent or of another type."""
    value = F.try_element_at(batch, F.lit(key))
    return F.when(value["json"].startswith('"'), value["text"])


def batch_start(batch: ColumnOrName) -> Column:
    """The UTC instant under the key ``time``, or null if there is none."""
    return bind(batch_value(batch, TIME_KEY), parse_instant)


def batch_json(batch: ColumnOrName) -> Column:
    """Key-sorted compact JSON: equal exactly for equal batches."""
    members = F.transform(
        F.map_entries(batch),
        lambda entry: F.concat(
            to_json_value(entry["key"]), F.lit(":"), entry["value"]["json"]
        ),
    )
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def time_batch_json(start: ColumnOrName) -> Column:
    """``batch_json`` of the time batch that starts at ``start``, or of the empty batch for null."""
    clock = column(start).cast("string")
    return F.coalesce(
        F.concat(F.lit(f'{{"{TIME_KEY}":"'), clock, F.lit(' UTC"}')), F.lit("{}")
    )


def values_to_label(values: Column) -> Column:
    """An array of batch values as one label of letters and digits; null for no values."""
    reduced = F.transform(
        values, lambda text: F.regexp_replace(F.lower(text), "[^a-z0-9]+", "")
    )
    return F.when(F.size(values) > 0, F.array_join(reduced, "_", ""))


def batch_label(batch: ColumnOrName) -> Column:
    """A name for files: the values in key order. Different batches can share one."""
    return values_to_label(F.map_values(batch)["text"])


def batch_validation_error(batch: ColumnOrName, grain: ColumnOrName) -> Column:
    """Why a parsed batch does not suit a job of ``grain``, or null if it does.

    A job with a time grain needs the single key ``time``, holding the start of one of its periods.
    Any other job takes no keys.
    """
    batch, grain = column(batch), column(grain)
    keys = F.size(batch)

    def time_fault(start: Column) -> Column:
        on_boundary = start == floor_to_grain(start, grain)
        return F.when(start.isNull(), "not_a_time").when(~on_boundary, "not_rounded")

    of_time_job = F.when(keys != 1, "key_count").otherwise(
        bind(batch_start(batch), time_fault)
    )
    return (
        F.when(batch.isNull(), "unparseable")
        .when(grain.isin(*GRAINS), of_time_job)
        .when(keys > 0, "expected_empty")
    )


def _build_entry(key: Column, text: Column, json: Column) -> Column:
    value = F.struct(text.alias("text"), json.alias("json"))
    return F.struct(key.alias("key"), value.alias("value"))


def _parse_pair_entries(text: Column) -> Column:
    def entry(pair: Column) -> Column:
        value = F.substring_index(pair, "=", -1)
        as_json = F.concat(F.lit('"'), value, F.lit('"'))
        return _build_entry(F.substring_index(pair, "=", 1), value, as_json)

    return F.transform(F.regexp_extract_all(text, F.lit(_PAIR_PATTERN), 0), entry)


def _parse_json_entries(text: Column) -> Column:
    """The members of a strict JSON object, in order and with repeats; null for other text.

    ``from_json`` gives every value as text and ignores whatever follows the object. A second parse
    of the outline, the document with all its strings emptied, makes up for both: there a value is
    empty exactly if it was a string, and the marker put after the object, which the outline cannot
    contain, is reached only if nothing else follows.

    It would also pass numbers through doubles. So each travels as its place among the text's
    tokens, and comes back exactly as it was written.
    """
    marked = F.concat(
        F.lit("["),
        F.regexp_replace(text, _JSON_STRING_PATTERN, '""'),
        F.lit(',{"end":0}]'),
    )

    def entries(parsed: Column) -> Column:
        outlines = parsed["outlines"]
        tokens = parsed["tokens"]
        placed = _replace_numbers(tokens, lambda number, place: place.cast("string"))
        members = F.map_entries(
            F.from_json(placed, "map<string,string>", _STRICT_JSON_OPTIONS)
        )

        def entry(member: Column, outline: Column) -> Column:
            key, value = member["key"], member["value"]
            other = _replace_numbers(
                _tokenize_json(_unescape_surrogates(value)),
                lambda place, _: F.get(tokens, place.cast("int")),
            )
            return F.when(
                outline == "", _build_entry(key, value, to_json_value(value))
            ).otherwise(
                bind(
                    other,
                    lambda json: _build_entry(
                        key, json, F.coalesce(json, F.lit("null"))
                    ),
                )
            )

        ends_there = F.map_contains_key(F.get(outlines, 1), "end")
        return F.when(
            ends_there, F.zip_with(members, F.map_values(F.get(outlines, 0)), entry)
        )

    outlines = F.from_json(marked, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return bind(
        F.struct(outlines.alias("outlines"), _tokenize_json(text).alias("tokens")),
        entries,
    )


def _tokenize_json(json: Column) -> Column:
    return F.regexp_extract_all(json, F.lit(_JSON_TOKEN_PATTERN), 0)


def _replace_numbers(
    tokens: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """The text of ``tokens``, each number replaced by a function of it and of its place."""

    def replaced(token: Column, place: Column) -> Column:
        return F.when(token.rlike(r"\A-?\d"), replacement(token, place)).otherwise(
            token
        )

    return F.array_join(F.transform(tokens, replaced), "")


def _unescape_surrogates(json: Column) -> Column:
    """Restore the emoji and other astral characters that ``from_json`` escapes in a nested value.

    The JSON is quoted as a string in all but those escapes, and that string is then decoded.
    """
    quoted = F.regexp_replace(
        F.to_json(F.array(json)), r"(\\{4})|\\(\\uD[89A-F])", "$1$2"
    )
    return F.when(json.contains("\\uD"), F.get_json_object(quoted, "$[0]")).otherwise(
        json
    )
