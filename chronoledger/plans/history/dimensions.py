"""Accounts, cards and savings accounts as slowly changing dimensions (SCD) of type 1 and 2."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import ChangeLog
from chronoledger.domains import ACCOUNTS, CARDS, PRODUCTS, SAVINGS
from chronoledger.functions.expressions import quoted
from chronoledger.functions.json_text import compact_json
from chronoledger.operators.frames import union_domains, with_text_bounds
from chronoledger.operators.replay import current_state, history
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_log, read_logs


def with_json_state(states: DataFrame, log: ChangeLog) -> DataFrame:
    """Convert a log's current-state or history table to the schema shared by all domains.

    The fields are serialised to one JSON string, ``data``. Only the link keys remain as columns.
    """
    link_key_exprs = (
        f"{product.key if product.key in log.fields else 'CAST(NULL AS STRING)'} AS {product.key}"
        for product in PRODUCTS
    )
    return states.selectExpr(
        f"* EXCEPT ({', '.join(map(quoted, log.fields))})",
        f"{compact_json({name: quoted(name) for name in log.fields}, log.doubles)} AS data",
        *link_key_exprs,
    )


def scd1_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every account, with its card and savings links."""
    return current_state(read_log(spark, data_dir, ACCOUNTS))


def scd1_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every card, including closed cards."""
    return current_state(read_log(spark, data_dir, CARDS))


def scd1_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current balance, rate and status of every savings account."""
    return current_state(read_log(spark, data_dir, SAVINGS))


def current_state_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current records of all domains in one schema, with their state as JSON."""
    logs = read_logs(spark, data_dir)
    return union_domains(
        {log.domain.name: with_json_state(current_state(log), log) for log in logs}
    )


def scd2_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every account with its validity interval."""
    return with_text_bounds(history(read_log(spark, data_dir, ACCOUNTS)))


def scd2_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every card with its validity interval."""
    return with_text_bounds(history(read_log(spark, data_dir, CARDS)))


def scd2_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every savings account with its validity interval."""
    return with_text_bounds(history(read_log(spark, data_dir, SAVINGS)))


def history_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three histories with their state as JSON, then read them back and union them."""
    store = TableStore(spark, output_dir)
    tables = {
        log.domain.name: with_json_state(history(log), log).selectExpr(
            "id",
            "seq",
            "data",
            "eff_from",
            "eff_to",
            "is_current",
            *(p.key for p in PRODUCTS),
        )
        for log in read_logs(spark, data_dir)
    }
    store.publish(tables)
    return with_text_bounds(union_domains({name: store.read(name) for name in tables}))
