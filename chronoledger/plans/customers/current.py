"""Current-state customer views that join accounts to their products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.domains import CARDS, SAVINGS, Domain
from chronoledger.functions.expressions import exprs, quoted
from chronoledger.operators.joins import skew_join
from chronoledger.operators.replay import current_state
from chronoledger.sources.tables import read_logs


def product_column_name(product: Domain, name: str) -> str:
    """Return the alias of a product column when joined to accounts.

    Fields unique to this product keep their names; all other columns get the product's prefix.
    """
    if name in product.fields and name != "status":
        return name
    return f"{product.prefix}_{'record_id' if name == 'id' else name}"


def join_product(
    accounts_df: DataFrame, products_df: DataFrame, product: Domain, how: str = "inner"
) -> DataFrame:
    """Join account states to product states on the business key, returning one row per match."""
    renamed_df = products_df.toDF(
        *(product_column_name(product, name) for name in products_df.columns)
    )
    columns = dict.fromkeys([*accounts_df.columns, *renamed_df.columns])
    return skew_join(accounts_df, renamed_df, [product.key], how).selectExpr(
        *map(quoted, columns)
    )


def join_current(
    accounts_df: DataFrame, cards_df: DataFrame, savings_df: DataFrame
) -> DataFrame:
    """Inner-join the three current-state tables, excluding accounts that lack either product."""
    return join_product(join_product(accounts_df, cards_df, CARDS), savings_df, SAVINGS)


def _deduplicate_by_key(products_df: DataFrame, product: Domain) -> DataFrame:
    """Keep the record with the smallest id for each non-empty business key."""
    keyed_df = products_df.where(f"{product.key} <> ''").selectExpr(
        product.key, "struct(*) AS state"
    )
    deduped_df = keyed_df.groupBy(product.key).agg(
        *exprs("min_by(state, state.id) AS state")
    )
    return deduped_df.selectExpr("state.*")


def current_account_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current account to its current card, excluding accounts without one."""
    logs = read_logs(spark, data_dir)
    joined_df = join_product(
        current_state(logs.accounts), current_state(logs.cards), CARDS
    )
    return joined_df.withColumnRenamed("card_status", "status")


def current_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current account to both its current card and its current savings account."""
    return join_current(*map(current_state, read_logs(spark, data_dir)))


def current_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with any products and its net position (savings minus card debt)."""
    logs = read_logs(spark, data_dir)
    customers_df = current_state(logs.accounts)
    for log in logs.products:
        customers_df = join_product(
            customers_df,
            _deduplicate_by_key(current_state(log), log.domain),
            log.domain,
            "left",
        )
    return customers_df.selectExpr(
        "id",
        "account_id",
        "name",
        "card_id",
        "savings_account_id",
        "card_record_id",
        "credit_used",
        "monthly_limit",
        "card_status",
        "savings_record_id",
        "balance",
        "savings_status",
        "coalesce(balance, 0) - coalesce(credit_used, 0) AS net_position",
    )
