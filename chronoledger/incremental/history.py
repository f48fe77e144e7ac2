"""Merge events, including late arrivals, into SCD Type 2 history and ledger tables.

Each stored version retains its source event's ``set`` payload, so it can be replayed as an event
with its full state in ``data``. For each affected record, a merge replays only the version
effective at the earliest new event, all later versions, and the new events. Cost scales with event
lateness rather than history length.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import EVENT_KEY, RESERVED_NAMES, ChangeLog
from chronoledger.domains import SAVINGS
from chronoledger.functions.expressions import quoted, struct_of
from chronoledger.incremental.landing import (
    LandingWindow,
    merge_pending_rows,
    with_change_type,
)
from chronoledger.incremental.merging import merge_rows, read_merged
from chronoledger.incremental.tails import Tail, end_month_layout
from chronoledger.operators.frames import union_by_name, with_text_bounds
from chronoledger.operators.replay import replay, validity
from chronoledger.plans.money.transactions import transactions
from chronoledger.sources.store import TableStore, StoreTransaction
from chronoledger.sources.tables import read_log


def _rebuild_history_tail(
    update: StoreTransaction, tail: Tail, new: ChangeLog
) -> ChangeLog:
    """Rebuild the affected versions of the domain's history and return the replayed log."""
    table_name, log = new.domain.name, new
    existing_df = tail.of(table_name, "next_ts")
    if existing_df is not None:
        fields = [field for field in existing_df.columns if field not in RESERVED_NAMES]
        stored_events_df = existing_df.selectExpr(
            *EVENT_KEY, f"{struct_of(fields)} AS data", "`set`"
        )
        new_events_df = new.events.selectExpr(*EVENT_KEY, "data", "`set`")
        log = ChangeLog(new.domain, union_by_name([stored_events_df, new_events_df]))
    versions_df = replay(log, keep=["set"]).selectExpr(
        "id", "seq", "ts", *validity(), *map(quoted, log.fields), "next_ts", "`set`"
    )
    merge_rows(
        update,
        table_name,
        versions_df,
        existing_df,
        [*EVENT_KEY, "next_ts"],
        end_month_layout("next_ts"),
    )
    return log


def merge_history(update: StoreTransaction, new: ChangeLog) -> None:
    """Merge new events into the domain's history table. The merge is idempotent."""
    _rebuild_history_tail(update, Tail(update.store, new.events, "id"), new)


def merge_ledger(update: StoreTransaction, new: ChangeLog) -> None:
    """Merge new events into a product's history and its ``ledger`` transaction table.

    A late-arriving event can insert a transaction, and can change the amount of the next
    transaction or delete it.
    """
    tail = Tail(update.store, new.events, "id")
    entries_df = transactions(_rebuild_history_tail(update, tail, new)).selectExpr(
        "seq", "id", "ts", "amount", f"new_value AS {new.domain.measure}"
    )
    merge_rows(
        update,
        "ledger",
        entries_df,
        tail.of("ledger", "ts"),
        EVENT_KEY,
        end_month_layout("ts"),
    )


def read_history_table(store: TableStore, table_name: str) -> DataFrame:
    """Read a history table without metadata columns, matching ``history`` output."""
    return read_merged(store, table_name).drop("next_ts", "set")


def scd2_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 11, 1), date(2024, 12, 1)),
) -> DataFrame:
    """Merge all savings events into an SCD Type 2 table, in batches split at landing-time cutoffs.

    Return the stored history with each version's change type relative to the initial load.
    """
    log = read_log(spark, data_dir, SAVINGS)
    store = TableStore(spark, output_dir)

    def merge_batch(update: StoreTransaction, window: LandingWindow) -> None:
        merge_history(update, log.where(window.new))

    for cutoff in (*cutoffs, None):
        merge_pending_rows(store, [log], merge_batch, cutoff)
    initial_df = read_history_table(
        TableStore(spark, store.root, version=1), SAVINGS.name
    )
    return with_text_bounds(
        with_change_type(read_history_table(store, SAVINGS.name), initial_df, EVENT_KEY)
    )
