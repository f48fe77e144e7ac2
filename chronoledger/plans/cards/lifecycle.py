"""Card status transitions, monthly cohorts and over-limit periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import EVENT_ORDER, ChangeLog
from chronoledger.domains import CARDS
from chronoledger.functions.expressions import exprs, only_if
from chronoledger.functions.times import DAY, month_of
from chronoledger.operators.medians import with_median
from chronoledger.operators.replay import RUN_END, replay
from chronoledger.operators.running import latest, previous
from chronoledger.sources.tables import read_log

# Status transitions in the normal card lifecycle.
EXPECTED_TRANSITIONS = (("PENDING", "ACTIVE"), ("ACTIVE", "CLOSED"))


def summarize_status_transitions(log: ChangeLog) -> DataFrame:
    """Aggregate counts and time spent in the previous status for each status transition."""
    states_df = replay(log, [], compare=["status"], ends=False)
    changes_df = states_df.where("status IS DISTINCT FROM old.status")
    transitions_df = log.slices.scan(changes_df, {"entered_ts": previous("ts")}).where(
        "old.status IS NOT NULL"
    )
    is_expected = " OR ".join(
        f"from_status = '{before}' AND to_status = '{after}'"
        for before, after in EXPECTED_TRANSITIONS
    )
    return (
        transitions_df.groupBy(
            *exprs("old.status AS from_status", "status AS to_status")
        )
        .agg(
            *exprs(
                "count(*) AS transitions",
                "count(DISTINCT id) AS cards",
                "avg(ts - entered_ts) AS mean_wait_ms",
                "max(ts - entered_ts) AS max_wait_ms",
            )
        )
        .selectExpr("*", f"{is_expected} AS expected")
    )


def summarize_cohorts(log: ChangeLog) -> DataFrame:
    """Aggregate card activation and closure counts and timings by opening month."""
    initial_status = f"min_by(coalesce(`set`.status, data.status), {EVENT_ORDER})"

    def time_to_status_expr(status: str) -> str:
        first_set_ts = f"min(ts) FILTER (WHERE `set`.status = '{status}')"
        return f"IF({initial_status} = '{status}', 0, {first_set_ts} - min(ts))"

    cards_df = log.events.groupBy("id").agg(
        *exprs(
            f"{month_of('min(ts)')} AS month",
            "min(seq) AS seq",
            f"{time_to_status_expr('ACTIVE')} IS NOT NULL AS activated",
            f"coalesce({time_to_status_expr('ACTIVE')}, 0) AS activation_ms",
            f"{time_to_status_expr('CLOSED')} AS closing_ms",
        )
    )
    return (
        with_median(
            cards_df.drop("id"),
            ["month", "activated"],
            "activation_ms",
            "seq",
            "median_x2",
        )
        .groupBy("month")
        .agg(
            *exprs(
                "count(*) AS opened",
                "count_if(activated) AS activated",
                "count(closing_ms) AS closed",
                f"count_if(closing_ms <= {90 * DAY}) AS closed_in_90_days",
                "max(median_x2) FILTER (WHERE activated) / 2 AS median_activation_ms",
            )
        )
    )


def find_over_limit_periods(log: ChangeLog) -> DataFrame:
    """Return each continuous period in which a card was over its limit, with the peak excess."""
    over_limit_df = replay(log, [], compare=["credit_used", "monthly_limit"]).where(
        "credit_used > monthly_limit"
    )
    period_start = only_if(
        "(old.credit_used > old.monthly_limit) IS NOT TRUE", EVENT_ORDER
    )
    return (
        log.slices.scan(over_limit_df, {"run": latest(period_start)})
        .groupBy(*exprs("id", "run.seq AS seq", "run.ts AS from_ts"))
        .agg(
            *exprs(
                f"{RUN_END} AS to_ts", "max(credit_used - monthly_limit) AS peak_excess"
            )
        )
    )


def card_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card status transitions and their wait times, flagging unexpected transitions."""
    return summarize_status_transitions(read_log(spark, data_dir, CARDS))


def card_lifecycle_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card activation and closure metrics by opening month."""
    return summarize_cohorts(read_log(spark, data_dir, CARDS))


def card_over_limit_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods in which a card's used credit exceeded the limit in effect at the time."""
    return find_over_limit_periods(read_log(spark, data_dir, CARDS))
