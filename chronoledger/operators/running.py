"""Window functions that can be computed per slice and then merged.

Each defines a window expression within one slice of a key's rows, a partial aggregate for the whole
slice, and an expression that merges a row's local result with the other slices' aggregates.
``Slices.scan`` applies all three.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, NamedTuple


class WindowAggregate(NamedTuple):
    """SQL expression templates for an associative window aggregate.

    Attributes:
        window: The window function, applied both to a slice's rows and to the per-slice aggregates.
        summary: The partial aggregate for a whole slice.
        merge: Combines a row's local result (``own``) with that of the other slices (``rest``).
        counts_rows: Whether duplicate rows affect the partial aggregate.
    """

    window: str
    summary: str
    merge: str
    counts_rows: bool = False


class WindowFrame(NamedTuple):
    """Window frame bounds over the rows within a slice and over the slices of a key.

    ``side`` is set when the frame lies strictly before or strictly after the current row.
    """

    rows: str
    slices: str
    side: Literal["before", "after"] | None = None
    backwards: bool = False


_LAST_NON_NULL = "max_by({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)"
_FIRST_NON_NULL = "min_by({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)"

_LAST = WindowAggregate(
    "last({value}, true)", _LAST_NON_NULL, "coalesce({own}, {rest})"
)
_LAST_BACKWARDS = _LAST._replace(summary=_FIRST_NON_NULL)
_FIRST = WindowAggregate(
    "first({value}, true)", _FIRST_NON_NULL, "coalesce({rest}, {own})"
)
_LEAD = WindowAggregate("lead({value})", _FIRST_NON_NULL, "coalesce({own}, {rest})")
_SUM = WindowAggregate(
    "sum({value})",
    "sum({value})",
    "coalesce({own} + {rest}, {own}, {rest})",
    counts_rows=True,
)
_TOTAL = _SUM._replace(merge="coalesce({rest}, {own})")
_MAX = WindowAggregate("max({value})", "max({value})", "greatest({own}, {rest})")
_MIN = WindowAggregate("min({value})", "min({value})", "least({own}, {rest})")

_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_CUMULATIVE_FRAME = WindowFrame(
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW", _PRECEDING_ROWS
)
_PRECEDING_FRAME = WindowFrame(_PRECEDING_ROWS, _PRECEDING_ROWS, "before")
_FOLLOWING_FRAME = WindowFrame(
    _PRECEDING_ROWS, _PRECEDING_ROWS, "after", backwards=True
)
_UNBOUNDED_FRAME = WindowFrame(_ALL_ROWS, _ALL_ROWS)
_LEAD_FRAME = WindowFrame("", "", "after")


@dataclass(frozen=True)
class Running:
    """An expression aggregated over a window frame of rows that share the current row's key."""

    value: str
    fold: WindowAggregate
    frame: WindowFrame


def latest(value: str) -> Running:
    """Return the last non-null value up to and including the current row."""
    return Running(value, _LAST, _CUMULATIVE_FRAME)


def previous(value: str) -> Running:
    """Return the last non-null value before the current row."""
    return Running(value, _LAST, _PRECEDING_FRAME)


def earliest(value: str) -> Running:
    """Return the first non-null value up to and including the current row."""
    return Running(value, _FIRST, _CUMULATIVE_FRAME)


def following(value: str) -> Running:
    """Return the next row's value. The expression must never be null."""
    return Running(value, _LEAD, _LEAD_FRAME)


def upcoming(value: str) -> Running:
    """Return the first non-null value after the current row.

    Unlike ``following``, this requires a second sort.
    """
    return Running(value, _LAST_BACKWARDS, _FOLLOWING_FRAME)


def running_sum(value: str) -> Running:
    """Return the sum up to and including the current row."""
    return Running(value, _SUM, _CUMULATIVE_FRAME)


def running_max(value: str) -> Running:
    """Return the maximum up to and including the current row."""
    return Running(value, _MAX, _CUMULATIVE_FRAME)


def running_min(value: str) -> Running:
    """Return the minimum up to and including the current row."""
    return Running(value, _MIN, _CUMULATIVE_FRAME)


def max_before(value: str) -> Running:
    """Return the maximum over all preceding rows."""
    return Running(value, _MAX, _PRECEDING_FRAME)


def min_before(value: str) -> Running:
    """Return the minimum over all preceding rows."""
    return Running(value, _MIN, _PRECEDING_FRAME)


def min_after(value: str) -> Running:
    """Return the minimum over all following rows. This requires a second sort."""
    return Running(value, _MIN, _FOLLOWING_FRAME)


def total(value: str) -> Running:
    """Return the sum over all rows with the same key."""
    return Running(value, _TOTAL, _UNBOUNDED_FRAME)
