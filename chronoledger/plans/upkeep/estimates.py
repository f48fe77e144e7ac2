"""Low-cost approximate profiling of the logs using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.changelog import ChangeLog
from chronoledger.functions.expressions import exprs
from chronoledger.functions.times import day_of
from chronoledger.operators.frames import union_domains
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_logs

# Each sketch has 2**SKETCH_PRECISION buckets, giving a standard error of 0.8%.
SKETCH_PRECISION = 14
TRAILING_DAYS = 30


def build_daily_sketches(log: ChangeLog) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the ids that changed on each day."""
    # Hash the ids because sketches ignore empty strings, which are valid ids.
    return log.events.groupBy(*exprs(f"{day_of('ts')} AS day")).agg(
        *exprs(f"hll_sketch_agg(xxhash64(id), {SKETCH_PRECISION}) AS sketch")
    )


def estimate_rolling_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct id counts for each day that has a sketch."""
    day_offset_expr = f"explode(sequence(0, {TRAILING_DAYS - 1})) AS age"
    return (
        sketches.selectExpr("*", day_offset_expr)
        .groupBy(*exprs("domain", "date_add(day, age) AS day"))
        .agg(
            *exprs(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS ids_day",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS ids_30_days",
            )
        )
        .where("ids_day IS NOT NULL")
    )


def find_heavy_hitters(log: ChangeLog, share: float) -> DataFrame:
    """Find the ids that account for at least the fraction ``share`` of a log's rows.

    A Misra-Gries summary yields at most ``2 / share`` candidates with no false negatives. A second
    pass counts only those candidates, so neither pass stores or shuffles state for every id.
    """
    ids = log.rows.where("id IS NOT NULL").selectExpr("id")
    candidates = ids.freqItems(["id"], share / 2).selectExpr(
        "explode(id_freqItems) AS candidate"
    )
    joined_df = ids.join(F.broadcast(candidates), F.expr("id = candidate"), "left")
    return (
        joined_df.groupBy("candidate")
        .count()
        .toDF("id", "estimated_rows")
        .selectExpr("*", "sum(estimated_rows) OVER () AS domain_rows")
        .where(f"id IS NOT NULL AND estimated_rows >= {share} * domain_rows")
    )


def approx_active_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sketches and estimate daily and trailing 30-day counts of changed records."""
    logs = read_logs(spark, data_dir)
    sketches = union_domains(
        {log.domain.name: build_daily_sketches(log) for log in logs}
    )
    store = TableStore(spark, output_dir).publish({"daily_sketches": sketches})
    return estimate_rolling_distinct_counts(store.read("daily_sketches"))


def approx_busiest_entities(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the most frequent ids in each log using bounded memory."""
    logs = read_logs(spark, data_dir)
    return union_domains(
        {log.domain.name: find_heavy_hitters(log, share) for log in logs}
    )
