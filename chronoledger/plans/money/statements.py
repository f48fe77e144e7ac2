"""Periodic balance reports: statements, book totals, interest, restatements and dormancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import EVENT_ORDER, BankLogs, ChangeLog, latest_event_time
from chronoledger.domains import SAVINGS
from chronoledger.functions.expressions import exprs
from chronoledger.functions.times import DAY, day_of, midnight_ms, month_of, month_range
from chronoledger.operators.frames import union_domains, union_by_name
from chronoledger.operators.replay import RUN_END, replay
from chronoledger.plans.money.transactions import TRANSACTION_AGGREGATES
from chronoledger.sources.tables import read_log, read_logs

# Interest rates are annual and assume a 365-day year.
INTEREST_YEAR_MS = 365 * DAY


def build_monthly_statements(log: ChangeLog) -> DataFrame:
    """Return opening values, transaction totals and closing values per record and month.

    Every month from the record's first event onward is included.
    """
    measure = log.domain.measure
    monthly_activity = (
        replay(log, [], compare=[measure])
        .selectExpr("*", f"{measure} - old.{measure} AS amount")
        .groupBy(*exprs("id", f"{month_of('ts')} AS busy_month"))
        .agg(
            *exprs(
                *TRANSACTION_AGGREGATES,
                f"min_by(old.{measure}, {EVENT_ORDER}) AS opening",
                f"max_by({measure}, {EVENT_ORDER}) AS closing",
                f"{RUN_END} AS next_ts",
            )
        )
        .withColumn("latest_ts", latest_event_time(log))
    )
    # Forward-fill the closing value through months without events, up to the record's next event.
    fill_end_month = (
        f"coalesce(add_months({month_of('next_ts')}, -1), {month_of('latest_ts')})"
    )
    months = month_range("busy_month", fill_end_month)
    return monthly_activity.selectExpr("*", f"explode({months}) AS month").selectExpr(
        "id",
        "month",
        "IF(month = busy_month, opening, closing) AS opening",
        *(
            f"IF(month = busy_month, {name}, 0) AS {name}"
            for name in ("increases", "decreases", "transactions")
        ),
        "closing",
    )


def compute_daily_book_totals(logs: BankLogs) -> DataFrame:
    """Compute end-of-day totals of savings balances, used credit and active products.

    Each event contributes only its delta, which avoids expanding every record to one row per day.
    The final window functions process at most one row per calendar day.
    """
    metrics_by_log = {
        logs.savings: ("total_balance", "active_savings"),
        logs.cards: ("total_credit_used", "active_cards"),
    }

    def compute_deltas(
        log: ChangeLog, amount_column: str, active_column: str
    ) -> DataFrame:
        measure = log.domain.measure
        return replay(log, [], compare=[measure, "status"], ends=False).selectExpr(
            f"unix_date({day_of('ts')}) AS day",
            f"coalesce({measure}, 0) - coalesce(old.{measure}, 0) AS {amount_column}",
            f"int(status <=> 'ACTIVE') - int(old.status <=> 'ACTIVE') AS {active_column}",
        )

    metrics = [name for group in zip(*metrics_by_log.values()) for name in group]
    daily_deltas = (
        union_by_name(
            compute_deltas(log, *columns) for log, columns in metrics_by_log.items()
        )
        .groupBy("day")
        .agg(*exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in metrics)))
    )
    running_totals = daily_deltas.selectExpr(
        "sequence(day, coalesce(lead(day) OVER (ORDER BY day) - 1, day)) AS days",
        *(f"sum({name}) OVER (ORDER BY day) AS {name}" for name in metrics),
    )
    return running_totals.selectExpr("explode(days) AS day", *metrics).selectExpr(
        "date_from_unix_date(day) AS day", *metrics
    )


def compute_accrued_interest(log: ChangeLog) -> DataFrame:
    """Compute the time-weighted average balance and simple interest per record and month."""
    accrual_end = midnight_ms(f"add_months({month_of('latest_ts')}, 1)")
    balance_intervals = (
        replay(log, ["balance", "interest_rate_percent"])
        .where("balance IS NOT NULL AND NOT next_ts <=> ts")
        .withColumn("latest_ts", latest_event_time(log))
        .selectExpr("*", f"coalesce(next_ts, {accrual_end}) AS end_ts")
    )
    months = month_range(month_of("ts"), month_of("(end_ts - 1)"))
    month_start = midnight_ms("month")
    month_end = midnight_ms("add_months(month, 1)")
    monthly_intervals = balance_intervals.selectExpr(
        "*", f"explode({months}) AS month"
    ).selectExpr(
        "*", f"least(end_ts, {month_end}) - greatest(ts, {month_start}) AS held_ms"
    )
    annual_interest = "balance * coalesce(interest_rate_percent, 0) / 100"
    return monthly_intervals.groupBy("id", "month").agg(
        *exprs(
            "sum(held_ms) AS covered_ms",
            "sum(double(balance) * held_ms) / sum(held_ms) AS average_balance",
            f"sum({annual_interest} * held_ms / {INTEREST_YEAR_MS}) AS interest",
        )
    )


def find_restatements(log: ChangeLog) -> DataFrame:
    """Find month-end balances that late-arriving events changed from their reported values.

    Events are pre-aggregated by event month and by the month they became known. The window input
    therefore grows with the number of months per record rather than the number of events.
    """
    measure = log.domain.measure
    updated_value = log.given("set", measure)
    dated_events = log.events.selectExpr(
        "id",
        "seq",
        f"{month_of('ts')} AS happened",
        f"greatest({month_of('ts')}, {month_of('unix_millis(landed_at)')}) AS known",
        f"struct(ts, seq, {log.given('data', measure)} AS value) AS opening",
        f"IF({updated_value} IS NULL, NULL, struct(ts, seq, {updated_value} AS value)) AS change",
    )
    summaries = dated_events.groupBy("id", "happened", "known").agg(
        *exprs(
            "min(opening) AS opening",
            "max(change) AS change",
            "count(DISTINCT IF(known > happened, seq, NULL)) AS late",
        )
    )
    window_spec = "OVER (PARTITION BY id ORDER BY month)"

    def build_balance_expr(view_filter: str) -> str:
        last_change = f"max(IF({view_filter}, change, NULL)) {window_spec}"
        first_event = f"min(IF({view_filter}, opening, NULL)) {window_spec}"
        return f"coalesce(({last_change}).value, ({first_event}).value)"

    # A summary applies to the restated view from its event month, and to the reported view from
    # the month it became known.
    month_ends = (
        summaries.selectExpr(
            "*", "stack(2, happened, false, known, true) AS (month, reported)"
        )
        .selectExpr(
            "id",
            "month",
            f"lead(month) {window_spec} AS next_month",
            f"{build_balance_expr('reported')} AS reported_balance",
            f"{build_balance_expr('NOT reported')} AS restated_balance",
            f"sum(IF(reported, -late, late)) {window_spec} AS late_events",
        )
        .where("NOT next_month <=> month AND NOT reported_balance <=> restated_balance")
        .withColumn("latest_ts", latest_event_time(log))
        .where(f"month <= {month_of('latest_ts')}")
    )
    fill_end_month = f"least(add_months(next_month, -1), {month_of('latest_ts')})"
    return month_ends.selectExpr(
        "id",
        f"explode({month_range('month', fill_end_month)}) AS month",
        "reported_balance",
        "restated_balance",
        "late_events",
    )


def get_last_activity(log: ChangeLog) -> DataFrame:
    """Return each record's active flag, current value and last transaction (or creation) time."""
    measure = log.domain.measure
    last_transaction_ts = f"max(ts) FILTER (WHERE {measure} <> old.{measure})"
    return (
        replay(log, ["status"], compare=[measure])
        .groupBy("id")
        .agg(
            *exprs(
                f"coalesce({last_transaction_ts}, min(ts)) AS idle_since_ts",
                "bool_or(next_ts IS NULL AND status = 'ACTIVE') AS active",
                f"max({measure}) FILTER (WHERE next_ts IS NULL) AS current_value",
            )
        )
    )


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly statements for all cards and savings accounts, including inactive months."""
    logs = read_logs(spark, data_dir)
    return union_domains(
        {log.domain.name: build_monthly_statements(log) for log in logs.products}
    )


def daily_book_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day total deposits, total used credit and active product counts."""
    return compute_daily_book_totals(read_logs(spark, data_dir))


def savings_interest_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly interest per savings account, using point-in-time balances and rates."""
    return compute_accrued_interest(read_log(spark, data_dir, SAVINGS))


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end savings balances that need restating because of late-arriving events."""
    return find_restatements(read_log(spark, data_dir, SAVINGS))


def dormant_products(
    spark: SparkSession, data_dir: str, idle_days: int = 90
) -> DataFrame:
    """Return active cards and savings accounts with no transactions for at least ``idle_days``.

    Inactivity is measured as of the latest event in the product logs.
    """
    product_logs = read_logs(spark, data_dir).products
    return (
        union_domains({log.domain.name: get_last_activity(log) for log in product_logs})
        .where("active")
        .withColumn("now", latest_event_time(*product_logs))
        .selectExpr(
            "domain",
            "id",
            "idle_since_ts",
            f"(now - idle_since_ts) DIV {DAY} AS idle_days",
            "current_value",
        )
        .where(f"idle_days >= {idle_days}")
    )
