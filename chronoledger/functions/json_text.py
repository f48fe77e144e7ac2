"""SQL expressions that serialize values as compact JSON with sorted keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from chronoledger.functions.expressions import literal, struct_of

# Enough optional decimal places for the shortest representation of any double.
_PLAIN_DECIMAL = "'0.0' || repeat('#', 340)"


def compact_json(fields: Mapping[str, str], double_fields: Iterable[str] = ()) -> str:
    """Serialize the given expressions as a JSON object, omitting null fields.

    Fields in ``double_fields`` are written without scientific notation: 0.0005 rather than 5.0E-4.
    """
    json_expr = f"to_json({struct_of(dict(sorted(fields.items())))}, map('ignoreNullFields', 'true'))"
    for name in sorted(fields.keys() & double_fields):
        key, value = f"{_json_string(literal(name))} || ':'", fields[name]
        has_exponent = f"{value} <> 0 AND (abs({value}) < 1e-3 OR abs({value}) >= 1e7)"
        scientific_expr, decimal_expr = (
            f"IF({has_exponent}, {key} || {number}, '')"
            for number in (
                f"string({value})",
                f"format_number({value}, {_PLAIN_DECIMAL})",
            )
        )
        json_expr = f"replace({json_expr}, {scientific_expr}, {decimal_expr})"
    return json_expr


def json_member(name: str, field: str) -> str:
    """Serialize one parsed field, a ``struct<type, text>``, as ``"name":value``."""
    value = (
        f"IF({field}.type = 'string', {_json_string(f'{field}.text')}, {field}.text)"
    )
    return f"concat({_json_string(name)}, ':', coalesce({value}, 'null'))"


def json_object(field_map: str) -> str:
    """Serialize a map of names to parsed fields as a JSON object."""
    entries = f"sort_array(map_entries({field_map}))"
    members = (
        f"transform({entries}, entry -> {json_member('entry.key', 'entry.value')})"
    )
    return f"concat('{{', array_join({members}, ','), '}}')"


def _json_string(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"
