"""Temporal joins of account and product versions, on equal start times or overlapping validity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import ChangeLog
from chronoledger.domains import PRODUCTS, Domain
from chronoledger.functions.expressions import quoted
from chronoledger.functions.times import SECOND, epoch_second
from chronoledger.operators.frames import union_domains, with_text_bounds
from chronoledger.operators.joins import overlap_join, skew_join
from chronoledger.operators.replay import history, replay, validity
from chronoledger.sources.tables import read_logs


def same_instant_join(
    accounts: DataFrame, products: DataFrame, product: Domain
) -> DataFrame:
    """Join the versions of two histories that have the same key and start in the same second.

    Non-key product columns whose names collide with account columns are prefixed with ``child_``.
    """
    join_keys = [product.key, "eff_from"]
    account_columns = set(accounts.columns) - set(join_keys)
    renamed = products.toDF(
        *(
            f"child_{name}" if name in account_columns else name
            for name in products.columns
        )
    )
    return skew_join(accounts, renamed, join_keys)


def build_pairs_report(pairs: Mapping[Domain, DataFrame]) -> DataFrame:
    """Union the same-instant pairs of both products into one table."""
    combined = union_domains(
        {
            product.name: df.withColumnRenamed(product.key, "link_key")
            for product, df in pairs.items()
        }
    )
    return with_text_bounds(
        combined.selectExpr(
            "domain",
            "link_key",
            "eff_from",
            "id",
            "seq",
            "eff_to",
            "is_current",
            "account_id",
            "name",
            "address",
            "email",
            "phone_number",
            "child_id",
            "child_seq",
            "child_eff_to",
            "child_is_current",
            "status",
            "card_number",
            "credit_used",
            "monthly_limit",
            "balance",
            "interest_rate_percent",
        )
    )


def join_overlapping_versions(
    accounts: ChangeLog,
    products: ChangeLog,
    account_fields: Sequence[str],
    product_fields: Sequence[str],
) -> DataFrame:
    """Join account versions to the linked product's versions with overlapping validity.

    ``eff_from`` and ``eff_to`` bound the intersection of the two intervals.
    """
    join_key = products.domain.key

    def build_versions(log: ChangeLog, fields: Sequence[str], prefix: str) -> DataFrame:
        keyed_states = replay(log, [join_key, *fields]).where(f"{join_key} <> ''")
        return keyed_states.selectExpr(
            f"id AS {prefix}id",
            f"seq AS {prefix}seq",
            join_key,
            *map(quoted, fields),
            f"{epoch_second('ts')} AS since",
            f"{epoch_second('next_ts')} AS until",
        )

    pairs = overlap_join(
        build_versions(accounts, account_fields, ""),
        build_versions(products, product_fields, "child_"),
        join_key,
    )
    return pairs.selectExpr(
        "id",
        "seq",
        *map(quoted, account_fields),
        join_key,
        "child_id",
        "child_seq",
        *map(quoted, product_fields),
        *validity(f"since * {SECOND}", f"until * {SECOND}"),
    ).drop("is_current")


def same_instant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join account versions to the card and savings versions that start in the same second."""
    logs = read_logs(spark, data_dir)
    accounts = history(logs.accounts)
    return build_pairs_report(
        {
            product: same_instant_join(accounts, history(log), product)
            for product, log in zip(PRODUCTS, logs.products)
        }
    )


def overlap_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join account versions to the overlapping versions of their card."""
    logs = read_logs(spark, data_dir)
    fields = logs.cards.domain.updated
    return with_text_bounds(
        join_overlapping_versions(logs.accounts, logs.cards, ["address"], fields)
    )


def overlap_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join account versions to the overlapping versions of their savings account."""
    logs = read_logs(spark, data_dir)
    fields = logs.savings.domain.updated
    return with_text_bounds(
        join_overlapping_versions(logs.accounts, logs.savings, ["address"], fields)
    )
