"""Forecast card statuses with a Markov chain fitted to monthly transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import ChangeLog, latest_event_time
from chronoledger.domains import CARDS
from chronoledger.functions.expressions import exprs
from chronoledger.functions.times import month_of, months_apart
from chronoledger.operators.frames import union_by_name
from chronoledger.operators.replay import month_end_values
from chronoledger.sources.scratch import materialize
from chronoledger.sources.tables import read_log


def count_status_transitions(log: ChangeLog) -> DataFrame:
    """Count ``cards`` moving from ``status`` to ``next_status`` between consecutive month ends.

    ``next_status`` is null for the log's last month, so those rows hold the current status counts.
    """
    last_unchanged_month = (
        f"coalesce(add_months(next_month, -1), {month_of('latest_ts')})"
    )
    return (
        month_end_values(log, "status")
        .where("status IS NOT NULL")
        .withColumn("latest_ts", latest_event_time(log))
        .selectExpr(
            "status",
            f"{months_apart('month', last_unchanged_month)} AS stays",
            "lead(status) OVER (PARTITION BY id ORDER BY month) AS successor",
        )
        .selectExpr(
            "status", "stack(2, status, stays, successor, 1) AS (next_status, cards)"
        )
        .groupBy("status", "next_status")
        .agg(*exprs("sum(cards) AS cards"))
    )


def forecast_status_counts(transitions_df: DataFrame, months: int) -> DataFrame:
    """Forecast the expected number of cards per status for each of the next ``months`` months.

    Every status has a self-transition row, even if its count is zero. This keeps empty statuses in
    the result and makes a status with no observed outgoing transitions an absorbing state.
    """
    probability_expr = (
        "coalesce(try_divide(cards, sum(cards) OVER (PARTITION BY status)), 1) AS share"
    )
    # Materialize to avoid replanning the window in every iteration.
    probabilities_df = materialize(
        transitions_df.where("next_status IS NOT NULL").selectExpr(
            "status", "next_status", probability_expr
        )
    )
    current_df = transitions_df.selectExpr(
        "0 AS months_ahead",
        "status",
        "double(IF(next_status IS NULL, cards, 0)) AS expected_cards",
    )
    forecast_df = current_df.limit(0)
    for _ in range(months):
        # Advancing months 0..n by one step yields months 1..n+1, extending the forecast by a month.
        forecast_df = (
            union_by_name([current_df, forecast_df])
            .join(probabilities_df, "status")
            .groupBy(
                *exprs("months_ahead + 1 AS months_ahead", "next_status AS status")
            )
            .agg(*exprs("sum(expected_cards * share) AS expected_cards"))
        )
    return forecast_df


def card_status_outlook(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Forecast the status distribution of existing cards for each of the next ``months`` months."""
    return forecast_status_counts(
        materialize(count_status_transitions(read_log(spark, data_dir, CARDS))), months
    )
