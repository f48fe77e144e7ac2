"""Strict JSON parsing of event file bodies, the only per-row Python needed for change logs.

Spark's built-in parsers lose details that schemaless processing depends on: ``from_json`` treats
``"7"`` and ``7`` alike, variants reformat numbers and reorder keys, and both ignore trailing text
after the first value.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELD_MAP_TYPE = pa.map_(
    pa.string(), pa.struct({"type": pa.string(), "text": pa.string()})
)
ENVELOPE_TYPE = pa.struct(
    {
        "id": pa.string(),
        "op": pa.string(),
        "ts": pa.int64(),
        "data": _FIELD_MAP_TYPE,
        "set": _FIELD_MAP_TYPE,
        "too_deep": pa.bool_(),
    }
)

# Sentinel envelope for a body that exceeds the parser's nesting limit (thousands of levels).
_TOO_DEEP_ENVELOPE = (None, None, None, None, None, True)


class _RawJson(str):
    """A JSON fragment that is serialized verbatim, without quoting."""


class _JsonNumber(_RawJson):
    """A JSON number that preserves its source text."""


class _JsonInteger(_JsonNumber):
    """A JSON number with no fraction or exponent that fits in a signed 64-bit integer."""


_TYPE_NAMES = {
    type(None): "null",
    str: "string",
    _JsonInteger: "integer",
    _JsonNumber: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}

# Unpaired surrogates are legal in JSON but cannot be encoded as UTF-8. Group 1 captures the
# escapes to preserve: valid surrogate pairs and escaped backslashes.
_SURROGATE_ESCAPE_PATTERN = re.compile(
    r"(\\ud[89ab]..\\ud[c-f]..|\\\\)|\\ud[89a-f][0-9a-f]{2}", re.IGNORECASE
)
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")


def _parse_integer(text: str) -> _JsonNumber:
    fits_int64 = len(text) < 19 or len(text) < 21 and -(2**63) <= int(text) < 2**63
    return _JsonInteger(text) if fits_int64 else _JsonNumber(text)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _to_compact_json(value: object, tidy: bool) -> str:
    """Serialize a parsed value as compact JSON, preserving the original number formatting.

    Key order is preserved unless ``tidy`` is set, which sorts keys and drops null-valued fields.
    """
    comma = _RawJson(",")
    colon = _RawJson(":")
    parts = []
    stack = [value]
    while stack:
        value = stack.pop()
        if isinstance(value, _RawJson):
            parts.append(value)
        elif isinstance(value, dict):
            keys = (
                sorted(key for key in value if value[key] is not None)
                if tidy
                else value
            )
            tokens = [
                token for key in keys for token in (comma, key, colon, value[key])
            ]
            stack += reversed([_RawJson("{"), *tokens[1:], _RawJson("}")])
        elif isinstance(value, list):
            tokens = [token for item in value for token in (comma, item)]
            stack += reversed([_RawJson("["), *tokens[1:], _RawJson("]")])
        else:
            parts.append(json.dumps(value, ensure_ascii=False))
    return "".join(parts)


def _encode_field(value: object, tidy: bool) -> tuple[str, str | None]:
    text = (
        value
        if value is None or isinstance(value, str)
        else _to_compact_json(value, tidy)
    )
    return _TYPE_NAMES[type(value)], text


def _encode_payload(payload: object, tidy: bool) -> list[tuple] | None:
    if not isinstance(payload, dict):
        return None
    return [(name, _encode_field(value, tidy)) for name, value in payload.items()]


def _extract_envelope(event: dict, tidy: bool) -> tuple:
    record_id = event.get("id")
    op = event.get("op")
    ts = event.get("ts")
    return (
        record_id if type(record_id) is str else None,
        op if type(op) is str else None,
        int(ts) if type(ts) is _JsonInteger else None,
        _encode_payload(event.get("data"), tidy),
        _encode_payload(event.get("set"), tidy),
        None,
    )


def _parse_concatenated_json(bodies: pa.Array) -> Iterator[list | None]:
    """Yield a list of the concatenated JSON values in each body.

    Invalid JSON yields an empty list, and a body that exceeds the nesting limit yields ``None``.
    """
    decoder = json.JSONDecoder(
        parse_int=_parse_integer,
        parse_float=_JsonNumber,
        parse_constant=_reject_constant,
    )
    for body in bodies.fill_null("").to_pylist():
        if "\\u" in body:
            body = _SURROGATE_ESCAPE_PATTERN.sub(lambda escape: escape[1] or "�", body)
        values, end = [], 0
        try:
            while (start := _WHITESPACE_PATTERN.match(body, end).end()) < len(body):
                value, end = decoder.raw_decode(body, start)
                values.append(value)
        except ValueError:
            values = []
        except RecursionError:
            values = None
        yield values


def parse_bodies(bodies: pa.Array, tidy: bool = False) -> pa.Array:
    """Parse each body as ``ENVELOPE_TYPE``, or null if it is not exactly one JSON object."""

    def to_envelope(values: list | None) -> tuple | None:
        match values:
            case None:
                return _TOO_DEEP_ENVELOPE
            case [dict() as event]:
                return _extract_envelope(event, tidy)
        return None

    return pa.array(
        map(to_envelope, _parse_concatenated_json(bodies)),
        ENVELOPE_TYPE,
        size=len(bodies),
    )


def read_event_lists(bodies: pa.Array) -> pa.Array:
    """Parse each body into a list of envelopes.

    The list is empty unless the body contains only JSON objects or a single array of objects.
    """

    def to_envelopes(values: list | None) -> list[tuple]:
        match values:
            case [list() as events] | (list() as events) if all(
                type(e) is dict for e in events
            ):
                return [_extract_envelope(event, tidy=False) for event in events]
        return []

    return pa.array(
        map(to_envelopes, _parse_concatenated_json(bodies)),
        pa.list_(ENVELOPE_TYPE),
        size=len(bodies),
    )
