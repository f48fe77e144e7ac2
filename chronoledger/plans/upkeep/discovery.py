"""Flattened log views: one row per event, with create and update fields as top-level columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import EVENT_KEY, REPLAYABLE_FILTER, ChangeLog
from chronoledger.concurrency import in_parallel
from chronoledger.domains import ACCOUNTS, ALL_FIELDS, PAYLOADS
from chronoledger.functions.expressions import quoted
from chronoledger.functions.times import truncate_to_timestamp
from chronoledger.operators.frames import union_domains
from chronoledger.sources.tables import read_logs

# Payload fields included in the unified view across all domains.
_UNIFIED_VIEW_FIELDS = {
    "data": (
        *ACCOUNTS.created,
        "card_id",
        "card_number",
        "credit_used",
        "monthly_limit",
        "savings_account_id",
        "balance",
        "interest_rate_percent",
        "status",
    ),
    "set": (
        *ACCOUNTS.updated,
        "credit_used",
        "monthly_limit",
        "balance",
        "interest_rate_percent",
        "status",
    ),
}


def flatten_log(log: ChangeLog) -> DataFrame:
    """Flatten payloads into ``data_FIELD`` and ``set_FIELD`` columns, sorted by id and time."""
    payload_exprs = (
        f"{log.given(payload, name)} AS {quoted(f'{payload}_{name}')}"
        for payload in PAYLOADS
        for name in log.payloads[payload]
    )
    envelope_columns = ("seq", "id", "op", "ts")
    flat_df = log.rows.selectExpr(*envelope_columns, *payload_exprs).orderBy(*EVENT_KEY)
    return flat_df.selectExpr(
        *envelope_columns,
        f"{truncate_to_timestamp('ts')} AS dt",
        f"* EXCEPT ({', '.join(envelope_columns)})",
    )


def union_flat_views(
    views: Mapping[str, DataFrame], *leading_columns: str
) -> DataFrame:
    """Union the flattened views of all three domains, casting fields to their declared types."""
    cast_exprs = (
        f"CAST({payload}_{name} AS {ALL_FIELDS[name].simpleString()}) AS {payload}_{name}"
        for payload, names in _UNIFIED_VIEW_FIELDS.items()
        for name in names
    )
    return union_domains(views).selectExpr(
        "domain", *leading_columns, "seq", "id", "op", "dt", *cast_exprs
    )


def preview_log(log: ChangeLog, size: int) -> DataFrame:
    """Return the first ``size`` distinct events of the flattened log, numbered from 1.

    A distributed top-k over-fetches to allow for duplicates, which avoids a shuffle. The full log
    is deduplicated only if that yields too few events, due to heavy duplication or a short log.
    """
    flat_df = flatten_log(log.where(REPLAYABLE_FILTER))
    candidates = flat_df.limit(4 * size)
    if candidates.selectExpr(*EVENT_KEY).distinct().count() < size:
        candidates = flat_df
    first_events = candidates.distinct().orderBy(*EVENT_KEY).limit(size)
    return first_events.selectExpr(
        "*", "row_number() OVER (ORDER BY id, ts, seq) AS row_no"
    )


def discovery_preview(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Preview the first ``size`` events of each domain, ordered by id and time."""
    logs = read_logs(spark, data_dir)
    previews = in_parallel(
        spark, lambda log: (log.domain.name, preview_log(log, size)), logs
    )
    return union_flat_views(dict(previews), "row_no")
