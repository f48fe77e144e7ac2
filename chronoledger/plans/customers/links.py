"""Resolve links between accounts and products, and product ownership.

An account *links* a product by setting the product's business key in its own record, and unlinks
it by setting an empty string. A product record's business key comes from its first event's data.
Its *owner* is the first account ever to link that key, or the record itself if none did.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import EVENT_ORDER, BankLogs, ChangeLog
from chronoledger.domains import ACCOUNTS, PRODUCTS, Domain
from chronoledger.functions.expressions import exprs
from chronoledger.operators.frames import union_domains
from chronoledger.operators.joins import skew_join
from chronoledger.operators.running import following, previous
from chronoledger.sources.tables import read_log


def _get_link_events(accounts: ChangeLog, product: Domain) -> DataFrame:
    link_key_expr = accounts.given("set", product.key)
    events = accounts.events.where(f"{link_key_expr} IS NOT NULL")
    return events.selectExpr("seq", "id", f"{link_key_expr} AS link_key", "ts")


def build_link_intervals(accounts: ChangeLog, product: Domain) -> DataFrame:
    """Return each interval ``[from_ts, to_ts)`` in which account ``id`` had the same ``link_key``.

    ``to_ts`` and ``ended_by`` are null for active links. Setting the same key again is a no-op.
    """
    link_events = accounts.slices.scan(
        _get_link_events(accounts, product),
        {"old_key": previous("link_key")},
        drop_copies=True,
    )
    changes = link_events.where("link_key IS DISTINCT FROM old_key")
    intervals = accounts.slices.scan(
        changes, {"to_ts": following("ts"), "new_key": following("link_key")}
    )
    return intervals.where("link_key <> ''").selectExpr(
        "seq",
        "id",
        "link_key",
        "ts AS from_ts",
        "to_ts",
        "CASE WHEN new_key = '' THEN 'unlinked' WHEN new_key <> '' THEN 'replaced' END AS ended_by",
    )


def get_business_keys(log: ChangeLog) -> DataFrame:
    """Return ``id, link_key, first_ts`` for each record with a non-empty business key."""
    key_expr = log.given("data", log.domain.key)
    records = log.events.groupBy("id").agg(
        *exprs(f"min_by({key_expr}, {EVENT_ORDER}) AS link_key", "min(ts) AS first_ts")
    )
    return records.where("link_key <> ''")


def summarize_key_holders(log: ChangeLog) -> DataFrame:
    """Return each ``link_key`` with its record count (``holders``) and earliest ``first_ts``.

    ``record_id`` is the record the key resolves to: the smallest id if several share the key.
    """
    return (
        get_business_keys(log)
        .groupBy("link_key")
        .agg(
            *exprs(
                "min(id) AS record_id",
                "min(first_ts) AS first_ts",
                "count(*) AS holders",
            )
        )
    )


def resolve_key_owners(accounts: ChangeLog, product: Domain) -> DataFrame:
    """Return each ``link_key`` with its first account (``owner``) and account count (``linkers``)."""
    return (
        _get_link_events(accounts, product)
        .where("link_key <> ''")
        .groupBy("link_key")
        .agg(
            *exprs(
                f"min_by(id, {EVENT_ORDER}) AS owner", "count(DISTINCT id) AS linkers"
            )
        )
    )


def with_owner(df: DataFrame, accounts: ChangeLog, product: Domain) -> DataFrame:
    """Add ``owner`` to rows that have a product record's ``id`` and ``link_key``."""
    owners = resolve_key_owners(accounts, product).selectExpr(
        "link_key", "owner AS linker"
    )
    return skew_join(df, owners, ["link_key"], "left").selectExpr(
        "* EXCEPT (linker)", "coalesce(linker, id) AS owner"
    )


def resolve_record_owners(logs: BankLogs) -> dict[Domain, DataFrame]:
    """Return, for each product, the ``id, owner`` of the records that have a business key."""
    return {
        log.domain: with_owner(
            get_business_keys(log), logs.accounts, log.domain
        ).selectExpr("id", "owner")
        for log in logs.products
    }


def get_events_with_owner(
    logs: BankLogs, owners: Mapping[Domain, DataFrame]
) -> dict[str, DataFrame]:
    """Add ``owner`` to each domain's events, without deduplicating. An account is its own owner."""
    events = {
        logs.accounts.domain.name: logs.accounts.events.selectExpr("*", "id AS owner")
    }
    for log in logs.products:
        joined = skew_join(log.events, owners[log.domain], ["id"], "left")
        events[log.domain.name] = joined.selectExpr(
            "* EXCEPT (owner)", "coalesce(owner, id) AS owner"
        )
    return events


def link_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table from accounts to cards and savings accounts, with validity intervals."""
    accounts = read_log(spark, data_dir, ACCOUNTS)
    return union_domains(
        {product.name: build_link_intervals(accounts, product) for product in PRODUCTS}
    )
