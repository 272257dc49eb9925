"""One batch: the parameters that name a unit of load, such as ``{"day": "2024-03-10"}``.

Wherever many batches are loaded together they are a DataFrame with one column per key; see
``batchload.functions.batches`` for the same labels as column expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from datetime import datetime, timezone
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame

Batch = Mapping[str, Any]
Batches = Batch | DataFrame

EMPTY_BATCH: Batch = MappingProxyType({})


class NumberLiteral(float):
    """A parsed number that preserves its original text for batch identities and labels."""

    def __init__(self, text: str):
        self.text = text


def to_naive_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` (default: now) to a naive UTC datetime. Naive input is returned unchanged."""
    dt = dt or datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def identity_of(batch: Batch) -> str:
    """Return the key-sorted JSON that uniquely identifies a batch in the run history."""
    return _compact_json(dict(sorted(batch.items())))


def parse_batch_identity(identity: str) -> Batch:
    """Parse the output of ``identity_of`` back into a batch. Timestamps remain strings."""

    def parse_int(text: str) -> int | float:
        return NumberLiteral(text) if text == "-0" else int(text)

    return json.loads(identity, parse_int=parse_int, parse_float=NumberLiteral)


def label_of(batch: Batch) -> str | None:
    """Build a filename-safe label from the values in key order, or ``None`` for an empty batch."""
    if not batch:
        return None
    return "_".join(
        re.sub("[^a-z0-9]", "", _text(batch[key]).lower()) for key in sorted(batch)
    )


def _text(value: Any) -> str:
    if value is None:
        return ""
    if isinstance(value, datetime):
        return f"{to_naive_utc(value).isoformat(' ')} UTC"
    return (
        _compact_json(value)
        if isinstance(value, (list, dict, NumberLiteral))
        else str(value)
    )


def _compact_json(value: Any) -> str:
    if isinstance(value, NumberLiteral):
        return value.text
    if isinstance(value, (list, tuple)):
        return f"[{','.join(map(_compact_json, value))}]"
    if isinstance(value, dict):
        members = (
            f"{_compact_json(str(key))}:{_compact_json(value[key])}" for key in value
        )
        return f"{{{','.join(members)}}}"
    return json.dumps(value, default=_text, ensure_ascii=False)
