"""Forecast each savings balance one month ahead."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import ChangeLog
from chronoledger.domains import SAVINGS
from chronoledger.functions.expressions import exprs
from chronoledger.functions.times import epoch_ms, midnight_ms, month_range
from chronoledger.models.saving import save_and_reload
from chronoledger.operators.frames import union_by_name
from chronoledger.operators.replay import final_value, month_end_values
from chronoledger.sources.scratch import materialize
from chronoledger.sources.tables import read_log

# Changes are scaled by the account's mean absolute monthly change and clipped to +/- CLIP, so
# accounts of all sizes can share one model and outliers cannot dominate it.
CLIP = 3

# Monthly changes are skewed: most are small and a few are large. Shrinking the predicted change
# by this factor brings the forecast closer to the typical outcome.
DAMPING = 0.7


def _scale_and_clip(amount_expr: str) -> str:
    return f"least(greatest(coalesce({amount_expr}, 0) / scale, -{CLIP}), {CLIP})"


FEATURES = (
    _scale_and_clip("mean_change"),
    _scale_and_clip("median_change"),
    _scale_and_clip("change"),
    _scale_and_clip("least(balance, 0)"),
)


def build_monthly_examples(log: ChangeLog, month: date) -> DataFrame:
    """Build one example per account and month end before ``month``, with point-in-time ``inputs``.

    ``label`` is the scaled change over the following month, and null for the last month.
    """
    balances_df = month_end_values(log.where(f"ts < {epoch_ms(month)}"), "balance")
    forward_fill_months = month_range(
        "month", f"add_months(coalesce(next_month, DATE '{month}'), -1)"
    )
    account_window = "OVER (PARTITION BY id ORDER BY month)"
    rolling_window = "OVER (PARTITION BY id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"
    return (
        balances_df.where("balance IS NOT NULL")
        .selectExpr("id", "balance", f"explode({forward_fill_months}) AS month")
        .selectExpr(
            "*",
            f"double(balance) - lag(balance) {account_window} AS change",
            f"lead(balance) {account_window} - double(balance) AS next_change",
        )
        .selectExpr(
            "*",
            f"avg(change) {rolling_window} AS mean_change",
            f"percentile(change, 0.5D) {rolling_window} AS median_change",
            f"greatest(avg(abs(change)) {rolling_window}, 1) AS scale",
        )
        .selectExpr(
            "id",
            "balance",
            "scale",
            f"array({', '.join(FEATURES)}) AS inputs",
            f"IF(next_change IS NULL, NULL, {_scale_and_clip('next_change')}) AS label",
        )
    )


def train(examples_df: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression on labelled examples, adding an all-zero row to handle empty input."""
    dummy_df = examples_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "0D AS label", f"array_repeat(0D, {len(FEATURES)}) AS inputs"
    )
    train_df = union_by_name([examples_df, dummy_df]).withColumn(
        "features", array_to_vector("inputs")
    )
    return LinearRegression(regParam=0.01, solver="normal").fit(train_df)


def savings_balance_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = date(2024, 12, 1),
) -> DataFrame:
    """Forecast each account's balance at the end of ``month`` from the preceding months.

    The month is held out of training and features; its actual balance is included for comparison.
    """
    log = read_log(spark, data_dir, SAVINGS)
    month = month.replace(day=1)
    examples_df = materialize(build_monthly_examples(log, month))
    model = save_and_reload(
        spark, train(examples_df.where("label IS NOT NULL")), output_dir
    )
    scoring_df = examples_df.where("label IS NULL").withColumn(
        "features", array_to_vector("inputs")
    )
    month_end = midnight_ms(f"add_months(DATE '{month}', 1)")
    actuals_df = (
        log.events.where(f"ts < {month_end}")
        .groupBy("id")
        .agg(*exprs(f"{final_value(log, 'balance')} AS actual_balance"))
    )
    return (
        model.transform(scoring_df)
        .join(actuals_df, "id")
        .selectExpr(
            "id",
            "balance AS last_balance",
            "actual_balance",
            f"balance + {DAMPING}D * prediction * scale AS forecast",
        )
    )
