"""Transaction patterns: top-N, outliers, velocity, repayment matching and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import BankLogs, ChangeLog
from chronoledger.functions.expressions import exprs, only_if
from chronoledger.functions.times import DAY, MINUTE, month_of
from chronoledger.operators.frames import union_domains
from chronoledger.operators.joins import as_of_join
from chronoledger.operators.medians import with_median
from chronoledger.operators.running import running_max, running_sum, upcoming
from chronoledger.plans.customers.links import with_owner
from chronoledger.plans.money.transactions import get_all_transactions, transactions
from chronoledger.sources.scratch import materialize
from chronoledger.sources.tables import read_logs

QUANTILE_PERCENTS = (50, 90, 99)

# A quantile's rank error is at most the number of transactions divided by this value.
QUANTILE_ACCURACY = 2000


def get_largest_transactions(log: ChangeLog, places: int) -> DataFrame:
    """Return each record's top ``places`` transactions by absolute amount, earliest first on ties.

    Spark also applies the rank limit before the shuffle, so skewed keys need no slicing here.
    """
    rank_expr = "row_number() OVER (PARTITION BY id ORDER BY abs(amount) DESC, ts, seq)"
    ranked = transactions(log).selectExpr(
        "id", f"{rank_expr} AS place", "seq", "ts", "amount"
    )
    return ranked.where(f"place <= {places}")


def compute_rolling_24h_totals(log: ChangeLog) -> DataFrame:
    """Return each transaction with its record's trailing 24-hour count, turnover and net amount.

    A sliding window frame would re-aggregate a hot key's whole day for every row. Instead each
    transaction is added to running sums at its timestamp and subtracted a day later. A third,
    zero-weight row reads the sums after all updates at that timestamp.
    """
    deltas = transactions(log).selectExpr(
        "seq",
        "id",
        "ts",
        "amount",
        f"stack(3, ts, 0, 1, ts + {DAY}, 0, -1, ts, 1, 0) AS (moment, reads, weight)",
    )
    running_sums = {
        "count_24h": running_sum("weight"),
        "turnover_24h": running_sum("weight * abs(amount)"),
        "net_24h": running_sum("weight * amount"),
    }
    totals = log.slices.scan_by(deltas, ["moment", "reads", "seq"], running_sums)
    return totals.where("reads = 1").selectExpr(
        "seq", "id", "ts", "amount", *running_sums
    )


def detect_outliers(
    log: ChangeLog, spreads: int, fewest_transactions: int
) -> DataFrame:
    """Return transactions more than ``spreads`` median absolute deviations (MAD) above the median.

    Both statistics are computed per record on absolute amounts. Records with fewer than
    ``fewest_transactions`` transactions, or with a MAD of zero, are skipped.
    """
    amounts = transactions(log).selectExpr(
        "seq", "id", "ts", "amount", "abs(amount) AS size"
    )
    with_medians = with_median(amounts, ["id"], "size", "seq", "median_x2")
    deviations = with_medians.where(f"group_size >= {fewest_transactions}").selectExpr(
        "*", "abs(2 * size - median_x2) AS distance_x2"
    )
    return (
        with_median(deviations, ["id"], "distance_x2", "seq", "spread_x4")
        .where(f"spread_x4 > 0 AND 4 * size > 2 * median_x2 + {spreads} * spread_x4")
        .selectExpr(
            "seq",
            "id",
            "ts",
            "amount",
            "median_x2 / 2 AS median_size",
            "spread_x4 / 4 AS spread",
        )
    )


def match_repayments(logs: BankLogs, tolerance_ms: int) -> DataFrame:
    """Match each card repayment to its owner's nearest savings withdrawal of the same amount.

    The two must be within ``tolerance_ms``, and ties go to the smallest ``seq``. Only the adjacent
    withdrawal on each side is considered, so repeated equal amounts cause no join explosion.
    """

    def get_negative_transactions(log: ChangeLog) -> DataFrame:
        with_owners = with_owner(
            transactions(log).where("amount < 0"), logs.accounts, log.domain
        )
        return materialize(with_owners.selectExpr("owner", "amount", "ts", "seq"))

    # Bitwise NOT reverses the sort order, so the max struct has the smallest seq on a ts tie.
    withdrawals = get_negative_transactions(logs.savings).selectExpr(
        "*", "struct(ts, ~seq AS priority) AS withdrawal"
    )
    neighbours = {"before": running_max("withdrawal"), "after": upcoming("withdrawal")}
    candidates = (
        only_if(
            f"abs({side}.ts - ts) <= {tolerance_ms}",
            f"struct(abs({side}.ts - ts) AS distance, ~{side}.priority AS seq, {side}.ts AS ts)",
        )
        for side in neighbours
    )
    return (
        as_of_join(
            get_negative_transactions(logs.cards),
            withdrawals,
            ["owner", "amount"],
            neighbours,
        )
        .selectExpr("*", f"least({', '.join(candidates)}) AS nearest")
        .where("nearest IS NOT NULL")
        .selectExpr(
            "seq AS card_seq",
            "owner",
            "ts AS card_ts",
            "nearest.seq AS savings_seq",
            "nearest.ts AS savings_ts",
            "-amount AS repaid",
        )
    )


def largest_transactions(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the ``places`` largest transactions of every card and savings account."""
    logs = read_logs(spark, data_dir)
    return union_domains(
        {
            log.domain.name: get_largest_transactions(log, places)
            for log in logs.products
        }
    )


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its record's count and turnover over the trailing 24 hours."""
    logs = read_logs(spark, data_dir)
    return union_domains(
        {log.domain.name: compute_rolling_24h_totals(log) for log in logs.products}
    )


def transaction_outliers(
    spark: SparkSession, data_dir: str, spreads: int = 10, fewest_transactions: int = 10
) -> DataFrame:
    """Return transactions that are unusually large for their card or savings account."""
    logs = read_logs(spark, data_dir)
    return union_domains(
        {
            log.domain.name: detect_outliers(log, spreads, fewest_transactions)
            for log in logs.products
        }
    )


def card_repayments_from_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify transfers by matching card repayments to equal savings withdrawals within a minute."""
    return match_repayments(read_logs(spark, data_dir), MINUTE)


def approx_transaction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of absolute amounts per domain and month, using mergeable sketches."""
    probabilities = ", ".join(f"{percent / 100}D" for percent in QUANTILE_PERCENTS)
    monthly_stats = (
        get_all_transactions(read_logs(spark, data_dir))
        .groupBy(*exprs("domain", f"{month_of('ts')} AS month"))
        .agg(
            *exprs(
                "count(*) AS transactions",
                f"percentile_approx(abs(amount), array({probabilities}), {QUANTILE_ACCURACY}) AS sizes",
            )
        )
    )
    quantiles = (
        f"explode(map_from_arrays(array{QUANTILE_PERCENTS}, sizes)) AS (percent, size)"
    )
    return monthly_stats.selectExpr("*", quantiles).selectExpr(
        "domain", "month", "percent", "transactions", "size"
    )
