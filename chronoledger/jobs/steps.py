"""Job steps. Each builds tables from the loaded logs and writes them within a store transaction.

A table that depends on another reads back the written output to avoid recomputing it.
"""

from __future__ import annotations

from chronoledger.changelog import BankLogs
from chronoledger.domains import CARDS, SAVINGS
from chronoledger.operators.frames import union_domains
from chronoledger.operators.joins import prefilter_by_keys
from chronoledger.operators.replay import current_state, history
from chronoledger.plans.customers.activities import (
    SESSION_GAPS_MS,
    sessionize_activities,
    count_activities_by_kind,
    build_customer_events,
)
from chronoledger.plans.customers.current import join_current
from chronoledger.plans.customers.timeline import build_timeline
from chronoledger.plans.customers.versions import same_instant_join
from chronoledger.plans.money.transactions import (
    get_account_transactions,
    get_all_transactions,
)
from chronoledger.plans.upkeep.discovery import flatten_log
from chronoledger.sources.scratch import materialize
from chronoledger.sources.store import StoreTransaction

PAIR_TABLES = {CARDS: "account_cards", SAVINGS: "account_savings"}


def write_quarantine(update: StoreTransaction, logs: BankLogs) -> None:
    """Write rows that cannot be replayed (missing id or timestamp) to ``quarantine`` as JSON."""
    reason = "IF(id IS NULL, 'bad_id', 'bad_ts') AS reason"
    rejects = {
        log.domain.name: log.rejects.selectExpr(
            "seq", reason, "to_json(struct(*)) AS event"
        )
        for log in logs
    }
    update.replace("quarantine", union_domains(rejects))


def write_discovery(update: StoreTransaction, logs: BankLogs) -> None:
    """Write all rows of each log to ``discovery_DOMAIN``, flattened and sorted by id and time."""
    for log in logs:
        update.replace(f"discovery_{log.domain.name}", flatten_log(log))


def write_type1(update: StoreTransaction, logs: BankLogs) -> None:
    """Write the three current-state tables (``DOMAIN``) and their inner join (``joined``)."""
    for log in logs:
        update.replace(log.domain.name, current_state(log))
    update.replace(
        "joined", join_current(*(update.read(log.domain.name) for log in logs))
    )


def write_type2(update: StoreTransaction, logs: BankLogs) -> None:
    """Write the three history tables (``DOMAIN``) and the ``PAIR_TABLES``.

    Each pair table joins account and product versions that start in the same second.
    """
    for log in logs:
        update.replace(log.domain.name, history(log))
    accounts = update.read(logs.accounts.domain.name)
    for product, table in PAIR_TABLES.items():
        join_keys = [product.key, "eff_from"]
        products = prefilter_by_keys(update.read(product.name), accounts, join_keys)
        linked_accounts = prefilter_by_keys(accounts, products, join_keys)
        update.replace(table, same_instant_join(linked_accounts, products, product))


def write_timeline(update: StoreTransaction, logs: BankLogs) -> None:
    """Write the complete denormalised history to ``timeline``."""
    update.replace("timeline", build_timeline(logs))


def write_transactions(update: StoreTransaction, logs: BankLogs) -> None:
    """Write account transactions to ``transactions`` and the rest to ``unlinked_transactions``."""
    all_transactions = materialize(get_all_transactions(logs))
    update.replace(
        "transactions", get_account_transactions(logs.accounts, all_transactions)
    )
    linked = update.read("transactions").selectExpr(
        "domain", "child_id AS id", "ts", "seq"
    )
    update.replace(
        "unlinked_transactions",
        all_transactions.join(linked, linked.columns, "left_anti"),
    )


def write_activities(update: StoreTransaction, logs: BankLogs) -> None:
    """Write ``activities_GAP`` for each session gap, and the counts to ``activity_report``."""
    events = build_customer_events(logs)
    for gap in SESSION_GAPS_MS:
        update.replace(f"activities_{gap}", sessionize_activities(events, gap))
    activities_by_gap = {
        gap: update.read(f"activities_{gap}") for gap in SESSION_GAPS_MS
    }
    update.replace("activity_report", count_activities_by_kind(activities_by_gap))
