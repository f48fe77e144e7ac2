"""Data quality audits for change log volume, validity and timeliness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import EVENT_KEY, REPLAYABLE_FILTER, ChangeLog
from chronoledger.functions.expressions import exprs, matching_condition_names
from chronoledger.functions.times import DAY, HOUR, day_of
from chronoledger.operators.frames import union_domains
from chronoledger.operators.running import max_before, previous
from chronoledger.sources.tables import read_logs

_SIZE_METRICS = ("records", "events", "creates", "updates", "entities")


def compute_log_counts(log: ChangeLog) -> DataFrame:
    """Return one row counting a log's rows, distinct events, creates, updates and entities."""
    event_counts = log.rows.groupBy(
        *exprs(f"IF({REPLAYABLE_FILTER}, id, NULL) AS id", "seq", "op")
    ).count()
    counts_by_id = event_counts.groupBy("id").agg(
        *exprs(
            "sum(count) AS records",
            "count(id) AS events",
            "count_if(id IS NOT NULL AND op = 'c') AS creates",
            "count_if(id IS NOT NULL AND op = 'u') AS updates",
            "CAST(id IS NOT NULL AS INT) AS entities",
        )
    )
    return counts_by_id.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _SIZE_METRICS)
    )


def find_envelope_violations(log: ChangeLog) -> DataFrame:
    """Return one row per event and violated validation rule."""
    payload_mismatch = """CASE op WHEN 'c' THEN data IS NULL OR `set` IS NOT NULL
                            WHEN 'u' THEN `set` IS NULL OR data IS NOT NULL END"""
    events = log.rows.groupBy(
        *exprs(*EVENT_KEY, "op", f"{payload_mismatch} AS mismatched")
    ).count()
    issues = matching_condition_names(
        {
            "repeated_row": "count > 1",
            "null_id": "id IS NULL",
            "null_ts": "ts IS NULL",
            "unknown_op": "op IS NULL OR op NOT IN ('c', 'u')",
            "payload_mismatch": "mismatched",
            "no_create_first": f"{REPLAYABLE_FILTER} AND previous_ts IS NULL AND NOT op <=> 'c'",
            "later_create": f"{REPLAYABLE_FILTER} AND previous_ts IS NOT NULL AND op = 'c'",
            "tied_ts": f"{REPLAYABLE_FILTER} AND previous_ts = ts",
        }
    )
    return (
        log.slices.scan(events, {"previous_ts": previous("ts")})
        .selectExpr("seq", f"explode({issues}) AS issue", "id", "ts")
        .where("issue IS NOT NULL")
    )


def compute_daily_lateness(log: ChangeLog) -> DataFrame:
    """Count late and out-of-order events per landing day.

    An event is out of order if it lands after a newer event for the same record.
    """
    arrivals = log.events.selectExpr(
        "id",
        "ts",
        "seq",
        "unix_micros(landed_at) AS landed",
        "unix_millis(landed_at) AS landed_ms",
    )
    # Break landing-time ties by ts so events that land together don't mark each other out of order.
    arrivals_with_max_ts = log.slices.scan_by(
        arrivals,
        ["landed", "ts", "seq"],
        {"newest_ts": max_before("ts")},
        drop_copies=True,
    )
    return arrivals_with_max_ts.groupBy(
        *exprs(f"{day_of('landed_ms')} AS landed_day")
    ).agg(
        *exprs(
            "count(*) AS events",
            f"count_if(landed_ms - ts > {HOUR}) AS over_hour",
            f"count_if(landed_ms - ts > {DAY}) AS over_day",
            "count_if(newest_ts > ts) AS out_of_order",
            "max(landed_ms - ts) AS max_lag_ms",
        )
    )


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, event and entity counts per log, plus a grand total row labeled ``all``."""
    counts = union_domains(
        {log.domain.name: compute_log_counts(log) for log in read_logs(spark, data_dir)}
    )
    totals = counts.rollup("domain").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in _SIZE_METRICS))
    )
    return totals.selectExpr("coalesce(domain, 'all') AS domain", *_SIZE_METRICS)


def envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid envelopes, updates without a create, duplicate creates and timestamp ties."""
    return union_domains(
        {
            log.domain.name: find_envelope_violations(log)
            for log in read_logs(spark, data_dir)
        }
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily late and out-of-order arrivals to help size lookback windows for reloads."""
    return union_domains(
        {
            log.domain.name: compute_daily_lateness(log)
            for log in read_logs(spark, data_dir)
        }
    )
