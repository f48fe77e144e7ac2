"""Test that JSON bodies parse exactly and no input raises. Malformed bodies are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chronoledger.raw.bodies import parse_bodies, read_event_lists

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


def read(body):
    return parse_bodies(pa.array([body], pa.string())).to_pylist()[0]


def parse_field(raw_json):
    ((_, field),) = read(f'{{"set": {{"x": {raw_json}}}}}')["set"]
    return field["type"], field["text"]


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ("7", ("integer", "7")),
        ('"7"', ("string", "7")),
        ("7.0", ("number", "7.0")),
        ("1E3", ("number", "1E3")),
        ("-9223372036854775808", ("integer", "-9223372036854775808")),
        ("9223372036854775808", ("number", "9223372036854775808")),
        ("false", ("boolean", "false")),
        ("null", ("null", None)),
        (
            r'{"z": 1.50, "a": [ "é\/\n", null ]}',
            ("object", r'{"z":1.50,"a":["é/\n",null]}'),
        ),
        (r'"𠮷 \ud800 \\ud800"', ("string", "𠮷 � \\ud800")),
    ],
)
def test_parsing_preserves_json_type_and_literal_text(written, expected):
    assert parse_field(written) == expected


@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        "null",
        "[{}]",
        "{} {}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1',
    ],
)
def test_envelope_is_null_unless_body_is_single_json_object(body):
    assert read(body) is None


def test_deep_nesting_parses_and_excessive_nesting_is_flagged():
    deep_json, too_deep_json = ("[" * depth + "]" * depth for depth in (900, 1_000_000))
    assert parse_field(deep_json) == ("array", deep_json)
    assert read(f'{{"set": {{"x": {too_deep_json}}}}}')["too_deep"]


@pytest.mark.parametrize(
    ("body", "events"),
    [("{}", 1), (' {}{"id": "}{"}\r\n{}\n', 3), ("[{}, {}]", 2)]
    + [
        (body, 0)
        for body in (None, " ", "[]", "[{}] [{}]", "{} 1", "[{}, 1]", "{}, {}", "{} {")
    ],
)
def test_file_parsing_returns_all_events_or_none(body, events):
    assert len(read_event_lists(pa.array([body], pa.string()))[0]) == events


def test_envelope_fields_with_wrong_type_are_null():
    assert set(
        read('{"id": 1, "op": true, "ts": "5", "data": [], "set": 0}').values()
    ) == {None}


@given(JSON_VALUES, st.booleans())
def test_json_values_round_trip(value, ascii_only):
    json_type, text = parse_field(json.dumps(value, indent=1, ensure_ascii=ascii_only))
    assert (text if json_type in ("string", "null") else json.loads(text)) == value
