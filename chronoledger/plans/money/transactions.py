"""Transactions: the events that change a savings balance or a card's used credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import BankLogs, ChangeLog
from chronoledger.domains import PRODUCTS
from chronoledger.functions.expressions import exprs, literal
from chronoledger.operators.frames import union_domains
from chronoledger.operators.joins import overlap_join, skew_join
from chronoledger.operators.replay import current_state, replay
from chronoledger.operators.running import running_sum, total
from chronoledger.operators.slices import scan
from chronoledger.plans.customers.links import build_link_intervals, with_owner
from chronoledger.sources.tables import read_logs

# Aggregates over an ``amount`` column, which must be null or zero for non-transaction rows.
TRANSACTION_AGGREGATES = (
    "count_if(amount <> 0) AS transactions",
    "sum(greatest(amount, 0)) AS increases",
    "sum(greatest(-amount, 0)) AS decreases",
)


def transactions(log: ChangeLog) -> DataFrame:
    """Return each change to a product's measure column, with its signed amount and product key.

    A record's first known value is an opening value rather than a transaction. Changes are
    computed per record, so replacing a card is never mistaken for a payment.
    """
    key, measure = log.domain.key, log.domain.measure
    return (
        replay(log, [key], compare=[measure], ends=False)
        .where(f"{measure} <> old.{measure}")
        .selectExpr(
            "seq",
            "id",
            "ts",
            f"old.{measure} AS old_value",
            f"{measure} AS new_value",
            f"{measure} - old.{measure} AS amount",
            f"{key} AS link_key",
        )
    )


def get_all_transactions(logs: BankLogs) -> DataFrame:
    """Return the union of card and savings transactions, tagged with their ``domain``."""
    return union_domains({log.domain.name: transactions(log) for log in logs.products})


def get_account_transactions(
    account_log: ChangeLog, transactions_df: DataFrame
) -> DataFrame:
    """Join ``get_all_transactions`` rows to the accounts linked to the product at transaction time.

    Transactions are numbered per account in time order. Joint holders each get a row, and
    transactions with no linked account are dropped.
    """
    join_key_expr = "struct(domain, link_key) AS product"
    links = union_domains(
        {p.name: build_link_intervals(account_log, p) for p in PRODUCTS}
    )
    account_links = skew_join(
        links, current_state(account_log).selectExpr("id", "account_id"), ["id"]
    )
    linked_transactions = overlap_join(
        account_links.selectExpr(
            "id", "account_id", join_key_expr, "from_ts AS since", "to_ts AS until"
        ),
        transactions_df.selectExpr(
            "id AS child_id",
            "seq",
            "ts",
            "amount",
            join_key_expr,
            "ts AS since",
            "ts + 1 AS until",
        ),
        "product",
    )
    domain_literals = ", ".join(
        literal(name) for name in sorted(p.name for p in PRODUCTS)
    )
    numbered_transactions = scan(
        linked_transactions.selectExpr(
            "id",
            "account_id",
            "product.*",
            "child_id",
            "seq",
            "ts",
            "amount",
            f"array_position(array({domain_literals}), product.domain) AS source",
        ),
        ["id"],
        ["ts", "source", "seq"],
        {"transaction_no": running_sum("1"), "transaction_count": total("1")},
    )
    return numbered_transactions.selectExpr(
        "id",
        "account_id",
        "transaction_no",
        "transaction_count",
        "domain",
        "link_key",
        "child_id",
        "seq",
        "ts",
        "amount",
    )


def compute_owner_totals(account_log: ChangeLog, product_log: ChangeLog) -> DataFrame:
    """Compute each owner's transaction count, time range and totals for one product domain."""
    record_totals = (
        transactions(product_log)
        .groupBy("id", "link_key")
        .agg(
            *exprs(*TRANSACTION_AGGREGATES, "min(ts) AS first_ts", "max(ts) AS last_ts")
        )
    )
    return (
        with_owner(record_totals, account_log, product_log.domain)
        .groupBy("owner")
        .agg(
            *exprs(
                "sum(transactions) AS transactions",
                "min(first_ts) AS first_ts",
                "max(last_ts) AS last_ts",
                "sum(increases) AS increases",
                "sum(decreases) AS decreases",
                "sum(increases) - sum(decreases) AS net",
            )
        )
    )


def value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and amount of every change to a savings balance or a card's used credit."""
    return get_all_transactions(read_logs(spark, data_dir)).drop("link_key")


def customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's transactions with their timestamps, amounts and total count."""
    logs = read_logs(spark, data_dir)
    return get_account_transactions(logs.accounts, get_all_transactions(logs))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts, time ranges and totals per customer and product domain."""
    logs = read_logs(spark, data_dir)
    totals = union_domains(
        {
            log.domain.name: compute_owner_totals(logs.accounts, log)
            for log in logs.products
        }
    )
    return totals.selectExpr("owner", "* EXCEPT (owner)")
