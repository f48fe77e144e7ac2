"""Helpers for writing Spark SQL expressions safely."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape characters that would terminate a string literal or trigger variable substitution.
_LITERAL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote an identifier that may contain dots, spaces or keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.translate(_LITERAL_ESCAPES) + "'"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for DataFrame methods that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def struct_of(fields: Mapping[str, str] | Iterable[str]) -> str:
    """Build a ``named_struct`` from column names or a mapping of field names to expressions."""
    if not isinstance(fields, Mapping):
        fields = {name: quoted(name) for name in fields}
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def only_if(condition: str, value: str) -> str:
    """Build an expression that returns ``value`` if the condition is true and null otherwise."""
    return f"IF({condition}, {value}, NULL)"


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Build an array with one element per condition: its name if true, otherwise null."""
    name_exprs = (
        only_if(condition, literal(name)) for name, condition in conditions.items()
    )
    return f"array({', '.join(name_exprs)})"


def floor_div(value: str, divisor: int) -> str:
    """Build an integer division that rounds toward negative infinity."""
    return f"(({value} - pmod({value}, {divisor})) DIV {divisor})"
