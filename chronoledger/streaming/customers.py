"""Incrementally maintained views that combine the account, card and savings streams."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from chronoledger.changelog import EVENT_KEY, BankLogs, ChangeLog
from chronoledger.concurrency import in_parallel
from chronoledger.domains import CARDS, PRODUCTS, SAVINGS
from chronoledger.functions.expressions import literal, quoted
from chronoledger.functions.times import MINUTE
from chronoledger.incremental.current import (
    as_partial_states,
    id_bucket_layout,
    read_current_table,
    read_rows_by_id,
    upsert_current,
)
from chronoledger.incremental.merging import merge_rows, list_merged_tables
from chronoledger.incremental.tails import Tail, end_month_layout
from chronoledger.operators.frames import union_domains, union_by_name
from chronoledger.operators.joins import filter_by_keys, band_join, skew_join
from chronoledger.operators.sessions import sessionize
from chronoledger.plans.customers.current import join_current
from chronoledger.plans.customers.links import (
    get_events_with_owner,
    resolve_record_owners,
)
from chronoledger.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from chronoledger.sources.store import TableStore, StoreTransaction
from chronoledger.streaming.deliveries import RECEIVED_TABLE, deduplicate_deliveries

_OWNER_TABLES = {product: f"{product.prefix}_owners" for product in PRODUCTS}


def _get_affected_keys(replaced: DataFrame, new: ChangeLog) -> DataFrame:
    """Return the previous and candidate new business keys of the records with new events."""
    key = new.domain.key
    return union_by_name(
        [replaced.selectExpr(key), as_partial_states(new).selectExpr(key)]
    ).distinct()


def _filter_matching_any(
    df: DataFrame, keys_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep rows where any of the given columns matches one of its keys. Keys must be distinct."""
    flagged = df
    for column, keys in keys_by_column.items():
        match_flags = keys.selectExpr(column, f"true AS _has_{column}")
        flagged = skew_join(flagged, match_flags, [column], "left")
    any_match = " OR ".join(f"_has_{column}" for column in keys_by_column)
    return flagged.where(any_match).selectExpr(*map(quoted, df.columns))


def merge_joined_view(update: StoreTransaction, *batch: ChangeLog) -> None:
    """Upsert the three current tables and recompute the affected rows of the ``joined`` view."""
    new_logs = BankLogs(*batch)
    store = update.store
    outdated = None
    _, *replaced = in_parallel(store.spark, partial(upsert_current, update), new_logs)
    accounts, cards, savings = (
        read_current_table(update, log.domain.name) for log in new_logs
    )
    if "joined" in list_merged_tables(store):
        key_dfs = [
            new_logs.accounts.ids,
            *map(_get_affected_keys, replaced, new_logs.products),
        ]
        affected_keys = {
            df.columns[0]: df for df in in_parallel(store.spark, materialize, key_dfs)
        }
        accounts = materialize(_filter_matching_any(accounts, affected_keys))
        cards = filter_by_keys(cards, accounts, [CARDS.key])
        savings = filter_by_keys(savings, accounts, [SAVINGS.key])
        outdated = read_rows_by_id(store, "joined", accounts.select("id"))
    merge_key = ["id", "card_record_id", "savings_record_id"]
    joined = join_current(accounts, cards, savings)
    merge_rows(
        update, "joined", joined, outdated, merge_key, id_bucket_layout(store, "joined")
    )


def publish_owners(store: TableStore, logs: BankLogs) -> None:
    """Publish the product-to-owner lookups for ``merge_activities``, unless any already exist."""
    if not any(name in store.tables for name in _OWNER_TABLES.values()):
        store.publish(
            {
                _OWNER_TABLES[product]: owners
                for product, owners in resolve_record_owners(logs).items()
            }
        )


def merge_activities(
    update: StoreTransaction, *batch: ChangeLog, gap_ms: int = MINUTE
) -> None:
    """Sessionize new events into ``activities``, merging sessions bridged by a late event.

    Each new event is treated as a single-event session and merged with its owner's stored sessions
    using the same gap rule. The events within stored sessions are never reread.
    """
    owners = {
        product: update.store.read(name) for product, name in _OWNER_TABLES.items()
    }
    events_by_domain = {
        log.domain.name: log.events.selectExpr(*EVENT_KEY) for log in batch
    }
    new_events = deduplicate_deliveries(update, union_domains(events_by_domain))
    logs = (
        ChangeLog(log.domain, new_events.where(f"domain = {literal(log.domain.name)}"))
        for log in batch
    )
    events_with_owner = (
        df.selectExpr("owner", "ts", f"{source} AS source", "seq")
        for source, df in enumerate(
            get_events_with_owner(BankLogs(*logs), owners).values(), 1
        )
    )
    events = materialize(union_by_name(events_with_owner), HIGH_COMPRESSION_CODEC)
    outdated = Tail(update.store, events, "owner", gap_ms).of("activities", "end_ts")
    event_sessions = events.selectExpr(
        "* EXCEPT (ts)", "ts AS start_ts", "1L AS records"
    )
    partial_sessions = union_by_name([event_sessions, outdated]).fillna(
        0, ["source", "seq"]
    )
    end_expr = None if outdated is None else "coalesce(end_ts, start_ts)"
    merged = (
        sessionize(
            partial_sessions,
            "owner",
            ["start_ts", "source", "seq"],
            gap_ms,
            end_expr,
            "records",
        )
        .where("session IS NOT NULL")
        .selectExpr(
            "owner",
            "session_start AS start_ts",
            "session.end AS end_ts",
            "session.weight AS records",
        )
    )
    merge_key = ["owner", "end_ts"]
    layout = end_month_layout("end_ts")
    merge_rows(
        update, "activities", merged, outdated, merge_key, layout, rebalance=False
    )


def merge_link_matches(
    update: StoreTransaction,
    accounts: ChangeLog,
    cards: ChangeLog,
    reach_ms: int = MINUTE,
) -> None:
    """Upsert ``matches``, joining card creations to linking account updates within ``reach_ms``.

    An unmatched creation gets one row with a null account, retracted if a match arrives later.
    """
    events_by_domain = {
        "accounts": accounts.events.selectExpr(*EVENT_KEY, "`set`.card_id"),
        "cards": cards.events.where("op = 'c'").selectExpr(*EVENT_KEY, "data.card_id"),
    }
    new_events = deduplicate_deliveries(
        update, union_domains(events_by_domain).where("card_id <> ''")
    )

    def get_received_events(tail: Tail, domain: str) -> DataFrame:
        return union_by_name([new_events, tail.of(RECEIVED_TABLE, "ts")]).where(
            f"domain = '{domain}'"
        )

    # A new event affects creations within reach_ms, whose links can be up to 2 * reach_ms from it.
    tail = Tail(update.store, new_events, "card_id", reach_ms)
    creations = get_received_events(tail, "cards").selectExpr(
        "seq AS card_seq", "card_id", "ts AS created_ts"
    )
    links = get_received_events(
        Tail(update.store, new_events, "card_id", 2 * reach_ms), "accounts"
    )
    matches = band_join(
        creations, links, "card_id", "created_ts", "ts", reach_ms
    ).selectExpr(
        "card_seq",
        "seq AS account_seq",
        "id AS account_record_id",
        "ts - created_ts AS offset_ms",
    )
    merge_rows(
        update,
        "matches",
        fresh=creations.join(matches, "card_seq", "left"),
        outdated=tail.of("matches", "created_ts"),
        key=["card_seq", "account_seq", "created_ts"],
        layout=end_month_layout("created_ts"),
    )
