"""Data quality checks for the links between accounts and their products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import ChangeLog
from chronoledger.concurrency import in_parallel
from chronoledger.functions.expressions import exprs, matching_condition_names
from chronoledger.operators.frames import union_domains
from chronoledger.operators.joins import as_of_join, skew_join
from chronoledger.operators.replay import replay
from chronoledger.operators.running import following, latest, running_sum
from chronoledger.operators.slices import scan
from chronoledger.plans.customers.links import (
    summarize_key_holders,
    resolve_key_owners,
    build_link_intervals,
    with_owner,
)
from chronoledger.sources.scratch import materialize
from chronoledger.sources.tables import read_logs


def compute_link_delays(account_log: ChangeLog, product_log: ChangeLog) -> DataFrame:
    """Compute the delay between a product's creation and each new link to it."""
    links_df = skew_join(
        build_link_intervals(account_log, product_log.domain),
        summarize_key_holders(product_log),
        ["link_key"],
        "left",
    )
    return links_df.selectExpr(
        "seq",
        "id",
        "link_key",
        "from_ts AS ts",
        "first_ts AS child_ts",
        "from_ts - first_ts AS offset_ms",
        """CASE WHEN from_ts = first_ts THEN 'same_instant'
                WHEN from_ts > first_ts THEN 'late'
                WHEN from_ts < first_ts THEN 'early'
                ELSE 'missing_child' END AS verdict""",
    )


def compute_unlink_delays(account_log: ChangeLog, product_log: ChangeLog) -> DataFrame:
    """Compute the delay from each product closure to the end of its latest link as of that time."""
    key_col = product_log.domain.key
    closures_df = (
        replay(product_log, [key_col], compare=["status"], ends=False)
        .where("status = 'CLOSED' AND NOT old.status <=> 'CLOSED'")
        .selectExpr("seq", "id", f"{key_col} AS link_key", "ts")
    )
    links_df = build_link_intervals(account_log, product_log.domain).selectExpr(
        "link_key", "from_ts AS ts", "seq", "struct(id, to_ts) AS made"
    )
    closures_df, links_df = in_parallel(
        links_df.sparkSession, materialize, [closures_df, links_df]
    )
    joined_df = as_of_join(
        closures_df, links_df, ["link_key"], {"link": latest("made")}
    )
    return joined_df.selectExpr(
        "seq",
        "id",
        f"link_key AS {key_col}",
        "ts AS closed_ts",
        "link.id AS account_record_id",
        "link.to_ts AS unlinked_ts",
        "link.to_ts - ts AS delay_ms",
        """CASE WHEN link IS NULL THEN 'never_linked'
                WHEN link.to_ts IS NULL THEN 'still_linked'
                ELSE 'detached' END AS verdict""",
    )


def find_concurrent_active_periods(
    account_log: ChangeLog, product_log: ChangeLog
) -> DataFrame:
    """Find periods in which an owner's active product count was constant and greater than one.

    Uses a running sum of +1 per activation and -1 per deactivation to avoid an interval self-join.
    """
    status_changes_df = (
        replay(product_log, [product_log.domain.key], compare=["status"], ends=False)
        .selectExpr(
            "id",
            "ts",
            f"{product_log.domain.key} AS link_key",
            "int(status <=> 'ACTIVE') - int(old.status <=> 'ACTIVE') AS step",
        )
        .where("step <> 0")
    )
    deltas_df = (
        with_owner(status_changes_df, account_log, product_log.domain)
        .groupBy("owner", "ts")
        .agg(*exprs("sum(step) AS step"))
        .where("step <> 0")
    )
    active_counts_df = scan(
        deltas_df,
        ["owner"],
        ["ts"],
        {"active_count": running_sum("step"), "to_ts": following("ts")},
    )
    return active_counts_df.where("active_count > 1").selectExpr(
        "owner", "ts AS from_ts", "to_ts", "active_count"
    )


def find_key_violations(account_log: ChangeLog, product_log: ChangeLog) -> DataFrame:
    """Find business keys that do not map to exactly one account and exactly one product record."""
    key_counts_df = (
        resolve_key_owners(account_log, product_log.domain)
        .join(summarize_key_holders(product_log), "link_key", "full")
        .fillna(0, ["linkers", "holders"])
    )
    violations_expr = matching_condition_names(
        {
            "dangling": "holders = 0",
            "never_linked": "linkers = 0",
            "shared": "linkers > 1",
            "duplicate_key": "holders > 1",
        }
    )
    exploded_df = key_counts_df.selectExpr(
        "link_key", f"explode({violations_expr}) AS problem", "linkers", "holders"
    )
    return exploded_df.where("problem IS NOT NULL")


def link_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each account link is created at the same time as its product."""
    logs = read_logs(spark, data_dir)
    return union_domains(
        {
            log.domain.name: compute_link_delays(logs.accounts, log)
            for log in logs.products
        }
    )


def detach_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every closed card is unlinked from its account, and report the delay."""
    logs = read_logs(spark, data_dir)
    return compute_unlink_delays(logs.accounts, logs.cards)


def concurrent_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a customer had more than one active card or active savings account."""
    logs = read_logs(spark, data_dir)
    periods_by_domain = {
        log.domain.name: find_concurrent_active_periods(logs.accounts, log)
        for log in logs.products
    }
    return union_domains(periods_by_domain).selectExpr(
        "owner", "domain", "from_ts", "to_ts", "active_count"
    )


def link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling references, orphaned or shared products, and duplicate business keys."""
    logs = read_logs(spark, data_dir)
    return union_domains(
        {
            log.domain.name: find_key_violations(logs.accounts, log)
            for log in logs.products
        }
    )
