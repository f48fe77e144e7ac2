"""Incrementally refresh the denormalised history of the accounts affected by new events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import EVENT_KEY, EVENT_ORDER, BankLogs, ChangeLog
from chronoledger.concurrency import in_parallel
from chronoledger.domains import PRODUCTS, Domain
from chronoledger.functions.expressions import exprs, only_if, struct_of
from chronoledger.functions.times import SECOND, epoch_second
from chronoledger.incremental.landing import LandingWindow, merge_pending_rows
from chronoledger.incremental.merging import merge_rows, list_merged_tables, read_merged
from chronoledger.incremental.tails import Tail, end_month_layout
from chronoledger.operators.frames import union_by_name
from chronoledger.operators.joins import skew_join
from chronoledger.operators.replay import last_change
from chronoledger.plans.customers.timeline import timeline_spans
from chronoledger.sources.scratch import materialize
from chronoledger.sources.store import TableStore, StoreTransaction
from chronoledger.sources.tables import read_logs

_KEY = ["id", "from_second"]
_RECORD_KEY = ["domain", "id"]
_END_MS = f"to_second * {SECOND}"
_LAYOUT = end_month_layout(_END_MS)
_MONEY_FIELDS = [product.measure for product in PRODUCTS]


def money_spans(logs: BankLogs) -> DataFrame:
    """Build a narrow timeline with only each account's used credit and balance."""
    return timeline_spans(logs, _MONEY_FIELDS).selectExpr(
        *_KEY, "to_second", *_MONEY_FIELDS
    )


def _get_product_key_references(logs: BankLogs, is_new: str) -> DataFrame:
    """Return every product ``key`` a record referenced, with its first and first new event times.

    Keys that appear only in a product's later create events are included, because a late event
    can change which create comes first. Events that reference no product have a null key.
    """

    def select_references(log: ChangeLog, payload: str, product: Domain) -> DataFrame:
        key = f"'{product.name}:' || nullif({log.given(payload, product.key)}, '')"
        return log.events.selectExpr(
            f"'{log.domain.name}' AS domain",
            "id",
            f"{key} AS key",
            "ts AS first_ts",
            f"{only_if(is_new, 'ts')} AS new_ts",
        )

    account_refs = [
        select_references(logs.accounts, "set", product) for product in PRODUCTS
    ]
    product_refs = [select_references(log, "data", log.domain) for log in logs.products]
    min_ts_aggs = exprs("min(first_ts) AS first_ts", "min(new_ts) AS new_ts")
    refs = materialize(
        union_by_name(account_refs + product_refs)
        .groupBy(*_RECORD_KEY, "key")
        .agg(*min_ts_aggs)
    )
    records = refs.groupBy(*_RECORD_KEY).agg(*min_ts_aggs)
    return materialize(
        skew_join(refs.selectExpr(*_RECORD_KEY, "key"), records, _RECORD_KEY)
    )


def _min_ts_by_key(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*exprs("min(ts) AS ts"))


def _find_affected_records(logs: BankLogs, is_new: str) -> DataFrame:
    """Return ``domain, id, ts``: the replay start of each affected account and linked product.

    A new first event for a product may change which record a key resolves to, invalidating the
    key's entire history. Any other event changes nothing before the second in which it occurs.
    """
    refs = _get_product_key_references(logs, is_new)
    is_account = f"domain = '{logs.accounts.domain.name}'"
    account_refs = refs.where(is_account)
    product_refs = refs.where(f"NOT {is_account}")
    changed_from = "IF(bool_or(new_ts = first_ts), min(first_ts), min(new_ts)) AS ts"
    changed_keys = product_refs.groupBy("key").agg(*exprs(changed_from))
    linked_changes = skew_join(account_refs, changed_keys, ["key"])
    account_changes = union_by_name(
        [account_refs.selectExpr("*", "new_ts AS ts"), linked_changes]
    )
    accounts = materialize(
        _min_ts_by_key(
            account_changes.where("ts IS NOT NULL"), *_RECORD_KEY
        ).selectExpr(*_RECORD_KEY, f"{epoch_second('ts')} * {SECOND} AS ts")
    )
    required_keys = _min_ts_by_key(
        skew_join(account_refs, accounts, _RECORD_KEY), "key"
    )
    products = _min_ts_by_key(
        skew_join(product_refs, required_keys, ["key"]), *_RECORD_KEY
    )
    return materialize(union_by_name([accounts, products]))


def _get_log_tail(log: ChangeLog, start_times: DataFrame) -> ChangeLog:
    """Return each record's events from its start ``ts`` on, plus a snapshot of the earlier ones."""
    events = skew_join(log.events, start_times.selectExpr("id", "ts AS _start"), ["id"])
    latest_values = {name: last_change(log, name) for name in log.payloads["set"]}
    snapshots = (
        events.where("ts < _start")
        .groupBy("id")
        .agg(
            *exprs("max(ts) AS ts", f"max({EVENT_ORDER}).seq AS seq"),
            *exprs(
                f"min_by(data, {EVENT_ORDER}) AS data",
                f"{struct_of(latest_values)} AS `set`",
            ),
        )
    )
    recent_events = events.where("ts >= _start").selectExpr(*EVENT_KEY, "data", "`set`")
    return ChangeLog(log.domain, materialize(union_by_name([recent_events, snapshots])))


def _diff_spans(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changed spans with their values before (``old``) and after (``new``)."""
    values = struct_of(name for name in new.columns if name not in _KEY)
    joined = old.selectExpr(*_KEY, f"{values} AS old").join(
        new.selectExpr(*_KEY, f"{values} AS new"), _KEY, "full"
    )
    return joined.where("old IS DISTINCT FROM new")


def refresh_timeline(
    logs: BankLogs,
    update: StoreTransaction,
    window: LandingWindow,
    build: Callable[[BankLogs], DataFrame] = timeline_spans,
) -> None:
    """Apply a batch to the merged table ``timeline`` and write the diff to ``changes``.

    ``build`` creates the spans, with all fields by default. Each account is rebuilt only from the
    span containing its earliest new event, so older events are aggregated but never sorted.
    """
    logs, store = logs.where(window.so_far), update.store
    if "timeline" not in list_merged_tables(store):
        merge_rows(update, "timeline", build(logs), layout=_LAYOUT)
        empty_df = read_merged(update, "timeline", partitions=())
        update.replace("changes", _diff_spans(empty_df, empty_df))
        return
    affected = _find_affected_records(logs, window.new)
    start_times = {log: affected.where(f"domain = '{log.domain.name}'") for log in logs}
    log_tails = in_parallel(
        store.spark, lambda log: _get_log_tail(log, start_times[log]), logs
    )
    tail = Tail(store, start_times[logs.accounts], "id")
    rebuilt = tail.within(build(BankLogs(*log_tails)), _END_MS)
    update.replace("changes", _diff_spans(tail.of("timeline", _END_MS), rebuilt))
    new_spans, old_spans = (
        update.read("changes")
        .where(f"{side} IS NOT NULL")
        .selectExpr(*_KEY, f"{side}.*")
        for side in ("new", "old")
    )
    merge_rows(update, "timeline", new_spans, old_spans, [*_KEY, "to_second"], _LAYOUT)


def timeline_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 12, 1),
) -> DataFrame:
    """Store the timeline of events landed before ``cutoff``, refresh it and return changed spans.

    Deleted spans show their old values; inserted and updated spans show their new values.
    """
    logs = read_logs(spark, data_dir)
    store = TableStore(spark, output_dir)
    for landed_before in (cutoff, None):
        merge_pending_rows(
            store,
            logs,
            partial(refresh_timeline, logs, build=money_spans),
            landed_before,
        )
    return store.read("changes").selectExpr(
        *_KEY,
        *(
            f"coalesce(new, old).{name} AS {name}"
            for name in ("to_second", *_MONEY_FIELDS)
        ),
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_type""",
    )
