"""Daily transaction totals, partitioned by date and backfilled for late-arriving events."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import BankLogs, ChangeLog
from chronoledger.functions.expressions import exprs, literal
from chronoledger.functions.times import day_of
from chronoledger.incremental.landing import LandingWindow, merge_pending_rows
from chronoledger.operators.frames import union_by_name
from chronoledger.plans.money.transactions import TRANSACTION_AGGREGATES, transactions
from chronoledger.sources.store import TableStore, StoreTransaction, collect_partitions
from chronoledger.sources.tables import read_logs

_KEY = ["domain", "day"]
_METRICS = ("transactions", "increases", "decreases")
_LAYOUT = {"date": "day"}


def _compute_daily_totals(log: ChangeLog, sign: int = 1) -> DataFrame:
    daily_df = (
        transactions(log)
        .groupBy(*exprs(f"{day_of('ts')} AS day"))
        .agg(*exprs(*TRANSACTION_AGGREGATES))
    )
    signed_metrics = (f"{sign} * {name} AS {name}" for name in _METRICS)
    return daily_df.selectExpr(
        f"{literal(log.domain.name)} AS domain", "day", *signed_metrics
    )


def _sum_daily_totals(totals_df: DataFrame) -> DataFrame:
    """Sum the metrics by domain and day, dropping rows where every metric is zero."""
    sums_df = totals_df.groupBy(*_KEY).agg(
        *exprs(*(f"sum({name}) AS {name}" for name in _METRICS))
    )
    return sums_df.where(" OR ".join(f"{name} <> 0" for name in _METRICS))


def backfill_totals(
    logs: BankLogs, update: StoreTransaction, window: LandingWindow
) -> None:
    """Apply a batch to ``totals`` and write the daily deltas to ``corrections``.

    A delta is the affected records' new contribution minus their previous one, so no other records
    are replayed. Only partitions with a delta are overwritten, or dropped if they become empty.
    """
    logs, store = logs.where(window.so_far), update.store
    if "totals" not in store.tables:
        totals_df = union_by_name(map(_compute_daily_totals, logs.products))
        update.replace("totals", totals_df, _LAYOUT)
        update.replace("corrections", totals_df.limit(0))
        return
    affected_logs = [log.only(log.events.where(window.new)) for log in logs.products]
    retractions = (
        _compute_daily_totals(log.where(window.earlier), -1) for log in affected_logs
    )
    update.replace(
        "corrections",
        _sum_daily_totals(
            union_by_name([*map(_compute_daily_totals, affected_logs), *retractions])
        ),
    )
    corrections_df = update.read("corrections")
    partitions = collect_partitions(corrections_df, _LAYOUT)
    corrected_df = _sum_daily_totals(
        union_by_name([store.read("totals", partitions), corrections_df])
    )
    update.replace("totals", corrected_df, _LAYOUT, partitions)


def daily_transactions_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 12, 1),
) -> DataFrame:
    """Load daily totals up to a landing-time cutoff, backfill the rest and label change types."""
    logs = read_logs(spark, data_dir)
    store = TableStore(spark, output_dir)
    for landed_before in (cutoff, None):
        merge_pending_rows(
            store, logs.products, partial(backfill_totals, logs), landed_before
        )
    deltas_df = store.read("corrections").selectExpr(*_KEY, "transactions AS added")
    return (
        store.read("totals")
        .join(deltas_df, _KEY, "full")
        .selectExpr(
            *_KEY,
            *(f"coalesce({name}, 0) AS {name}" for name in _METRICS),
            """CASE WHEN added IS NULL THEN 'unchanged'
                    WHEN transactions IS NULL THEN 'deleted'
                    WHEN transactions = added THEN 'inserted'
                    ELSE 'updated' END AS change_type""",
        )
    )
