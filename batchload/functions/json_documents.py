"""Functions for JSON documents with an unknown schema and arbitrary nesting.

Spark expressions require a fixed type, so these functions traverse documents in Python Arrow UDFs.
Documents must be strict JSON objects; the last duplicate key wins.
"""

from __future__ import annotations

import json
import re
import sys
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

SECRET_KEYS = ("password", "passwd")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_encode_json = json.JSONEncoder(ensure_ascii=False).encode
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {dict: "}", list: "]"}


class _RawJson(str):
    """JSON text that is serialized verbatim: punctuation or a full-precision number."""


def mask_json(document: Column | str, replacement: str = "") -> Column:
    """Mask the value of every secret key in a document, except inside arrays.

    Returns null for an unparseable document to avoid leaking any secrets it contains.
    """

    @F.arrow_udf("string")
    def mask_documents(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_secrets(text, replacement) for text in texts.to_pylist()],
            pa.string(),
        )

    return mask_documents(document)


def extract_json_strings(document: Column | str) -> Column:
    """Extract all string values as an array of ``struct(path, content)``; empty if unparseable.

    Each path consists of the keys and zero-based array indexes leading to the value, joined by ``/``.
    """

    @F.arrow_udf("array<struct<path: string, content: string>>")
    def extract_strings(texts: pa.Array) -> pa.Array:
        result_type = pa.list_(
            pa.struct([("path", pa.string()), ("content", pa.string())])
        )
        return pa.array(
            [_collect_strings(text) for text in texts.to_pylist()], result_type
        )

    return extract_strings(document)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_json_object(text: str | None) -> dict[str, Any] | None:
    try:
        document = _parse_json_iteratively(text or "")
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def _parse_json_iteratively(text: str) -> Any:
    """Parse JSON like ``json.loads``, using an explicit stack to avoid the recursion limit."""
    read_scalar = json.JSONDecoder(
        parse_int=_RawJson, parse_float=_RawJson, parse_constant=_reject_constant
    ).raw_decode
    pos, stack = 0, [[]]

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE_PATTERN.match(text, pos).end()
        matched = text.startswith(token, pos)
        pos += len(token) * matched
        return matched

    def expect(token: str) -> None:
        if not consume(token):
            raise ValueError(f"expected {token} at {pos}")

    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            expect('"')
            key, pos = read_scalar(text, pos - 1)
            expect(":")
        value = {} if consume("{") else [] if consume("[") else None
        is_container = value is not None
        if not is_container:
            value, pos = read_scalar(text, pos)
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        if is_container and not consume(_CLOSING_BRACKETS[type(value)]):
            stack.append(value)
            continue
        while len(stack) > 1 and not consume(","):
            expect(_CLOSING_BRACKETS[type(stack.pop())])
        if len(stack) == 1:
            if not _WHITESPACE_PATTERN.fullmatch(text, pos):
                raise ValueError(f"surplus text at {pos}")
            return stack[0][0]


def _mask_secrets(text: str | None, replacement: str) -> bytes | None:
    document = _parse_json_object(text)
    if document is None:
        return None
    stack = [document]
    while stack:
        obj = stack.pop()
        obj.update({key: replacement for key in SECRET_KEYS if key in obj})
        stack.extend(value for value in obj.values() if isinstance(value, dict))
    # Unpaired surrogates cannot be encoded as UTF-8, so restore their escape sequences.
    return _serialize(document).encode(errors="backslashreplace")


def _serialize(document: dict[str, Any]) -> str:
    """Serialize to compact JSON. Unlike ``json.dumps``, this preserves number literals exactly."""
    chunks, stack = [], [("", document)]
    while stack:
        prefix, value = stack.pop()
        if isinstance(value, dict):
            brackets, children = "{}", [
                (_encode_json(key) + ":", item) for key, item in value.items()
            ]
        elif isinstance(value, list):
            brackets, children = "[]", [("", item) for item in value]
        else:
            chunks.append(
                prefix + (value if isinstance(value, _RawJson) else _encode_json(value))
            )
            continue
        chunks.append(prefix + brackets[0])
        stack.append(("", _RawJson(brackets[1])))
        stack.extend(
            ("," + child_prefix, item) for child_prefix, item in reversed(children[1:])
        )
        stack.extend(children[:1])
    return "".join(chunks)


def _collect_strings(text: str | None) -> list[tuple[bytes, bytes]]:
    results = []
    stack = list((_parse_json_object(text) or {}).items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, (dict, list)):
            children = value.items() if isinstance(value, dict) else enumerate(value)
            stack.extend((f"{path}/{segment}", child) for segment, child in children)
        elif isinstance(value, str) and not isinstance(value, _RawJson):
            results.append(
                (path.encode(errors="replace"), value.encode(errors="replace"))
            )
    return results[::-1]
