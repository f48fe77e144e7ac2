"""Sessionize each customer's events from all tables into business activities."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import BankLogs
from chronoledger.domains import ACCOUNTS, CARDS, DOMAINS, SAVINGS
from chronoledger.functions.expressions import exprs, matching_condition_names
from chronoledger.functions.times import MINUTE
from chronoledger.operators.frames import union_by_name
from chronoledger.operators.sessions import sessionize
from chronoledger.plans.customers.links import (
    get_events_with_owner,
    resolve_record_owners,
)
from chronoledger.sources.scratch import materialize
from chronoledger.sources.tables import read_logs

# Activities are reported with a zero gap (identical timestamps) and a one-minute gap.
SESSION_GAPS_MS = (0, MINUTE)

# Each domain's activity kind and the predicate for its marker event, in order of precedence.
_ACTIVITY_MARKERS = {
    CARDS: ("card_open", "op = 'c'"),
    SAVINGS: ("savings_open", "op = 'c'"),
    ACCOUNTS: ("card_close", "`set`.card_id = ''"),
}


def build_customer_events(logs: BankLogs) -> DataFrame:
    """Union the events of all logs as ``owner, ts, source, seq, telling``.

    ``source`` is the log's index in ``DOMAINS``, and ``telling`` flags activity marker events.
    """
    events_by_domain = get_events_with_owner(logs, resolve_record_owners(logs))
    return materialize(
        union_by_name(
            events_by_domain[domain.name].selectExpr(
                "owner",
                "ts",
                f"{DOMAINS.index(domain)} AS source",
                "seq",
                f"{is_marker} AS telling",
            )
            for domain, (_, is_marker) in _ACTIVITY_MARKERS.items()
        )
    )


def sessionize_activities(events_df: DataFrame, gap_ms: int) -> DataFrame:
    """Sessionize the output of ``build_customer_events`` and classify each activity by kind."""
    if gap_ms:
        sessionized_df = sessionize(events_df, "owner", ["ts", "source", "seq"], gap_ms)
    else:
        sessionized_df = events_df.distinct().selectExpr("*", "ts AS session_start")
    activities_df = sessionized_df.groupBy(
        *exprs("owner", "session_start AS start_ts")
    ).agg(
        *exprs(
            "max(ts) AS end_ts",
            "count(*) AS records",
            "bit_or(shiftleft(1, source)) AS sources",
            "bit_or(IF(telling, shiftleft(1, source), 0)) AS telling_sources",
        )
    )
    domains_expr = matching_condition_names(
        {
            domain.name: f"getbit(sources, {source}) = 1"
            for source, domain in enumerate(DOMAINS)
        }
    )
    when_clauses = " ".join(
        f"WHEN getbit(telling_sources, {DOMAINS.index(domain)}) = 1 THEN '{kind}'"
        for domain, (kind, _) in _ACTIVITY_MARKERS.items()
    )
    return activities_df.selectExpr(
        "owner",
        "start_ts",
        "end_ts",
        "records",
        f"concat_ws(',', {domains_expr}) AS domains",
        f"""CASE {when_clauses}
                 WHEN bit_count(sources) > 1 THEN 'multi_table'
                 ELSE 'independent' END AS kind""",
    )


def count_activities_by_kind(activities_by_gap: Mapping[int, DataFrame]) -> DataFrame:
    """Count activities, records and distinct owners by session gap and activity kind."""
    tagged_dfs = (
        df.selectExpr(f"{gap}L AS gap_ms", "*") for gap, df in activities_by_gap.items()
    )
    return (
        union_by_name(tagged_dfs)
        .groupBy("gap_ms", "kind")
        .agg(
            *exprs(
                "count(*) AS activities",
                "sum(records) AS records",
                "count(DISTINCT owner) AS owners",
            )
        )
    )


def activities_same_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's events with the same millisecond timestamp into one activity."""
    activities_df = sessionize_activities(
        build_customer_events(read_logs(spark, data_dir)), 0
    )
    return activities_df.selectExpr(
        "owner", "start_ts AS ts", "records", "domains", "kind"
    )


def activities_within_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's consecutive events at most a minute apart into one activity."""
    return sessionize_activities(
        build_customer_events(read_logs(spark, data_dir)), MINUTE
    )


def activity_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities by kind for both the zero and one-minute session gaps."""
    events_df = build_customer_events(read_logs(spark, data_dir))
    return count_activities_by_kind(
        {gap: sessionize_activities(events_df, gap) for gap in SESSION_GAPS_MS}
    )
