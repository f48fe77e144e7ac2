"""Helpers for event times in epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from chronoledger.functions.expressions import floor_div

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel end date for a record's current version.
OPEN_END = date(2999, 12, 31)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_ms(dt: date | datetime) -> int:
    """Convert to epoch milliseconds, treating dates as UTC midnight and naive datetimes as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime(dt.year, dt.month, dt.day)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return (dt - _EPOCH) // timedelta(milliseconds=1)


def timestamp_literal(dt: date | datetime) -> str:
    """Build a constant SQL timestamp expression."""
    return f"timestamp_millis({epoch_ms(dt)})"


def epoch_second(ms: str) -> str:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(ms, SECOND)


def truncate_to_timestamp(ms: str, unit: int = SECOND) -> str:
    """Convert epoch milliseconds to a timestamp truncated to ``unit``."""
    return f"timestamp_millis({ms} - pmod({ms}, {unit}))"


def day_of(ms: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(CAST({floor_div(ms, DAY)} AS INT))"


def month_of(ms: str) -> str:
    """Convert epoch milliseconds to the first day of the UTC month."""
    return f"trunc({day_of(ms)}, 'month')"


def month_number(ms: str) -> str:
    """Convert epoch milliseconds to a UTC ``yyyyMM`` integer, such as 202403."""
    return f"(year({day_of(ms)}) * 100 + month({day_of(ms)}))"


def midnight_ms(day: str) -> str:
    """Convert a date to epoch milliseconds at UTC midnight."""
    return f"(unix_date({day}) * {DAY}L)"


def months_apart(start: str, end: str) -> str:
    """Compute the difference in calendar months from ``start`` to ``end``."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def month_range(start: str, end: str) -> str:
    """Build an array of months from ``start`` through ``end``, all given as month start dates."""
    return f"transform(sequence(0, {months_apart(start, end)}), n -> add_months({start}, n))"


def utc_text(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return f"CAST(timestampadd(SECOND, unix_seconds({timestamp}), {epoch}) AS STRING)"
