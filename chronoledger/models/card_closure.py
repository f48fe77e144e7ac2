"""Predict which active cards will close within 90 days."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import ChangeLog
from chronoledger.domains import CARDS
from chronoledger.functions.expressions import exprs
from chronoledger.functions.times import DAY, epoch_ms
from chronoledger.models.saving import save_and_reload
from chronoledger.operators.frames import union_by_name
from chronoledger.operators.replay import final_value
from chronoledger.sources.scratch import materialize
from chronoledger.sources.tables import read_log

HORIZON_MS = 90 * DAY


def _share_of_limit(amount_expr: str) -> str:
    return f"least(greatest(coalesce({amount_expr}, 0) / greatest(monthly_limit, 1), 0), 1.5D)"


FEATURES = (
    _share_of_limit("credit_used"),
    _share_of_limit("peak_used"),
    "double(coalesce(peak_used, 0) <= 0)",
    "log1p(age_days)",
    "log1p(idle_days)",
    "double(was_blocked)",
)


def build_examples_at(log: ChangeLog, cutoff_ms: int) -> DataFrame:
    """Build point-in-time ``inputs`` and the ``closed`` label for cards active at the cutoff."""
    before_cutoff = f"ts < {cutoff_ms}"
    cards_df = (
        log.events.where(f"ts < {cutoff_ms + HORIZON_MS}")
        .groupBy("id")
        .agg(
            *exprs(
                *(
                    f"{final_value(log, name, before_cutoff)} AS {name}"
                    for name in CARDS.updated
                ),
                f"max(`set`.credit_used) FILTER (WHERE {before_cutoff}) AS peak_used",
                f"({cutoff_ms} - min(ts)) / {DAY} AS age_days",
                f"({cutoff_ms} - max(ts) FILTER (WHERE {before_cutoff})) / {DAY} AS idle_days",
                f"bool_or({before_cutoff} AND `set`.status <=> 'BLOCKED') AS was_blocked",
                f"int(bool_or(NOT {before_cutoff} AND `set`.status <=> 'CLOSED')) AS closed",
            )
        )
    )
    active_df = cards_df.where("status = 'ACTIVE'")
    return active_df.selectExpr(
        "id", "closed", f"array({', '.join(FEATURES)}) AS inputs"
    )


def train(examples_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on examples from ``build_examples_at``.

    One all-zero example per class is added as a prior, so fitting succeeds even on empty input.
    """
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS closed", f"array_repeat(0D, {len(FEATURES)}) AS inputs"
    )
    train_df = union_by_name([materialize(examples_df), prior_df]).withColumn(
        "features", array_to_vector("inputs")
    )
    return LogisticRegression(
        labelCol="closed", regParam=0.01, maxIter=25, tol=1e-4
    ).fit(train_df)


def card_closure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_at: date = date(2024, 7, 1),
    score_at: date = date(2024, 10, 1),
) -> DataFrame:
    """Train on the cards active at ``train_at`` and score those active at ``score_at``.

    Returns each card's predicted probability of closing within 90 days and its actual outcome.
    """
    if epoch_ms(train_at) + HORIZON_MS > epoch_ms(score_at):
        raise ValueError(
            "The training outcomes would not be known yet at the scoring date"
        )
    log = read_log(spark, data_dir, CARDS)
    model = save_and_reload(
        spark, train(build_examples_at(log, epoch_ms(train_at))), output_dir
    )
    scoring_df = build_examples_at(log, epoch_ms(score_at)).withColumn(
        "features", array_to_vector("inputs")
    )
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(scoring_df).select("id", "closed", score)
