"""Segment customers by how they use their cards and savings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.changelog import BankLogs
from chronoledger.functions.expressions import exprs
from chronoledger.models.saving import save_and_reload
from chronoledger.operators.frames import union_by_name
from chronoledger.plans.money.transactions import compute_owner_totals
from chronoledger.sources.scratch import materialize
from chronoledger.sources.tables import read_logs

USAGE_METRICS = ("card_transactions", "savings_transactions", "turnover")

# K-means can produce empty clusters, so it is fitted up to this many times with different seeds.
MAX_FIT_ATTEMPTS = 10


def product_usage(logs: BankLogs) -> DataFrame:
    """Compute each account's transaction count per product and its total turnover."""
    product_dfs = (
        compute_owner_totals(logs.accounts, log).selectExpr(
            "owner AS id",
            f"transactions AS {log.domain.prefix}_transactions",
            "increases + decreases AS turnover",
        )
        for log in logs.products
    )
    return (
        union_by_name(
            [logs.accounts.events.selectExpr("id", "true AS is_account"), *product_dfs]
        )
        .groupBy("id")
        .agg(
            *exprs(
                "bool_or(is_account) AS is_account",
                *(
                    f"coalesce(sum({metric}), 0) AS {metric}"
                    for metric in USAGE_METRICS
                ),
            )
        )
        .where("is_account")
        .drop("is_account")
    )


def fit_segments(points_df: DataFrame, segments: int) -> PipelineModel:
    """Standardize the ``point`` vector column and fit k-means, retrying to avoid empty clusters."""
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        points_df
    )
    for seed in range(MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=segments, predictionCol="segment", seed=seed, maxIter=50, tol=0.01
        )
        model = Pipeline(stages=[scaler, kmeans]).fit(points_df)
        num_nonempty = sum(size > 0 for size in model.stages[-1].summary.clusterSizes)
        if (
            num_nonempty == segments
            or num_nonempty == points_df.select("point").distinct().count()
        ):
            break
    return model


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 4
) -> DataFrame:
    """Cluster accounts on log-transformed usage metrics, and save the scaler and k-means model."""
    usage_df = materialize(product_usage(read_logs(spark, data_dir)))
    if usage_df.isEmpty():
        return usage_df.selectExpr("*", "0 AS segment")
    points_df = usage_df.withColumn(
        "point", array_to_vector(F.array(*map(F.log1p, USAGE_METRICS)))
    )
    model = save_and_reload(spark, fit_segments(points_df, segments), output_dir)
    return model.transform(points_df).selectExpr(*usage_df.columns, "segment")
