"""Incrementally load the events that landed since a store's last committed batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from chronoledger.changelog import ChangeLog
from chronoledger.functions.expressions import struct_of
from chronoledger.functions.times import epoch_ms
from chronoledger.operators.frames import union_by_name
from chronoledger.sources.scratch import scratch_scope
from chronoledger.sources.store import TableStore, StoreTransaction

_LAST_MICROSECOND = epoch_ms(date.max) * 1000


class BackdatedRowsError(RuntimeError):
    """Raised when the logs have changed within an already processed landing window."""


@dataclass(frozen=True)
class LandingWindow:
    """A batch's landing-time range, in epoch microseconds. The first batch has no ``start``."""

    start: int | None
    end: int

    @property
    def so_far(self) -> str:
        """The SQL predicate for rows in this batch or any earlier batch."""
        return f"landed_at < timestamp_micros({self.end})"

    @property
    def earlier(self) -> str:
        """The SQL predicate for rows in earlier batches."""
        return (
            "false"
            if self.start is None
            else f"landed_at < timestamp_micros({self.start})"
        )

    @property
    def new(self) -> str:
        """The SQL predicate for rows in this batch only."""
        return f"{self.so_far} AND NOT {self.earlier}"


def merge_pending_rows(
    store: TableStore,
    logs: Iterable[ChangeLog],
    merge_batch: Callable[[StoreTransaction, LandingWindow], None],
    landed_before: date | datetime | None = None,
) -> None:
    """Merge the rows that landed since the store's last batch, up to ``landed_before`` if given.

    The window ends just after its latest row, and this high-water mark is committed with the tables
    as the batch id. Reruns are therefore idempotent, and a retry after a failure resumes from the
    last committed batch. The cumulative row count is also committed, and ``BackdatedRowsError`` is
    raised if it shows that rows were added to or removed from an already processed window.
    """
    cutoff = (
        _LAST_MICROSECOND if landed_before is None else epoch_ms(landed_before) * 1000
    )
    window = LandingWindow(store.last_batch, cutoff)
    landing_times_df = union_by_name(log.rows.selectExpr("landed_at") for log in logs)
    prior_count, total_count, max_landed_at = landing_times_df.selectExpr(
        f"count_if({window.earlier})",
        f"count_if({window.so_far})",
        f"max(unix_micros(landed_at)) FILTER (WHERE {window.so_far})",
    ).first()
    high_water_mark = min(cutoff, 0) if max_landed_at is None else max_landed_at + 1
    if store.rows_loaded not in (None, prior_count):
        raise BackdatedRowsError(
            f"{store.root} was built from {store.rows_loaded} rows, but the logs now have {prior_count}"
            " that landed by then; load them into a new output"
        )
    if not store.has_applied(high_water_mark):
        with scratch_scope(), store.update(high_water_mark, total_count) as update:
            merge_batch(update, LandingWindow(store.last_batch, high_water_mark))


def with_change_type(
    current_df: DataFrame, baseline_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add a ``change_type`` column: inserted, updated or unchanged relative to ``baseline_df``."""
    value_struct = struct_of(
        name for name in current_df.columns if name not in join_keys
    )
    return current_df.join(
        baseline_df.selectExpr(*join_keys, f"{value_struct} AS _first"),
        list(join_keys),
        "left",
    ).selectExpr(
        *current_df.columns,
        f"""CASE WHEN _first IS NULL THEN 'inserted'
                 WHEN _first = {value_struct} THEN 'unchanged'
                 ELSE 'updated' END AS change_type""",
    )
