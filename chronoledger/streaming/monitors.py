"""Streaming event counts and credit limit alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronoledger.changelog import ChangeLog
from chronoledger.functions.expressions import exprs, only_if, struct_of
from chronoledger.functions.times import DAY, HOUR, truncate_to_timestamp
from chronoledger.incremental.current import as_partial_states, upsert_current
from chronoledger.incremental.merging import read_merged
from chronoledger.operators.frames import union_domains, union_by_name
from chronoledger.operators.joins import filter_by_keys, not_among, skew_join
from chronoledger.operators.running import (
    max_before,
    min_before,
    running_max,
    running_min,
)
from chronoledger.operators.slices import scan
from chronoledger.sources.scratch import materialize
from chronoledger.sources.store import StoreTransaction
from chronoledger.streaming.deliveries import RECEIVED_TABLE, deduplicate_deliveries

_COUNTER_CONDITIONS = {
    "creates": "late_event IS NULL AND op = 'c'",
    "updates": "late_event IS NULL AND op = 'u'",
    "other_ops": "late_event IS NULL AND (op IS NULL OR op NOT IN ('c', 'u'))",
    "too_late": "late_event IS NOT NULL",
}

_MONITORED_FIELDS = ("credit_used", "monthly_limit")
_MONITORED_FIELD_UPDATES = {name: f"set_at.{name}" for name in _MONITORED_FIELDS}


def merge_hourly_counts(
    update: StoreTransaction, *batch: ChangeLog, allowed_lag_ms: int = DAY
) -> None:
    """Aggregate new events into ``hourly_counts`` by domain and event-time hour.

    Events that arrive more than ``allowed_lag_ms`` (default: one day) after their event time are
    counted separately and appended to ``too_late``.
    """
    late_event_expr = only_if(
        f"unix_millis(landed_at) - ts > {allowed_lag_ms}", "to_json(struct(*))"
    )
    events = deduplicate_deliveries(
        update,
        union_domains(
            {
                log.domain.name: log.events.selectExpr(
                    "seq", "ts", "op", f"{late_event_expr} AS late_event"
                )
                for log in batch
            }
        ),
    )
    update.append("too_late", events.where("late_event IS NOT NULL"))
    counts = events.selectExpr(
        "domain",
        f"{truncate_to_timestamp('ts', HOUR)} AS hour_start",
        *(
            f"IF({condition}, 1L, 0L) AS {name}"
            for name, condition in _COUNTER_CONDITIONS.items()
        ),
    )
    # The table has one row per domain and hour regardless of log size, so a full overwrite is cheap.
    if "hourly_counts" in update.store.tables:
        counts = union_by_name([counts, update.store.read("hourly_counts")])
    sum_exprs = (f"sum({name}) AS {name}" for name in _COUNTER_CONDITIONS)
    update.replace(
        "hourly_counts", counts.groupBy("domain", "hour_start").agg(*exprs(*sum_exprs))
    )


def _with_known_values(partial_states: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each field's known value before (``was``) and after (``now``) each row arrives.

    The known value is the latest one set by event time, falling back to the first event's value.
    """
    first_event_expr = f"struct(first_at, {', '.join(fields)})"
    running_aggs = {
        "was_first": min_before(first_event_expr),
        "now_first": running_min(first_event_expr),
    }
    for name in fields:
        update_expr = only_if(
            f"set_at.{name} IS NOT NULL", f"struct(set_at.{name} AS at, {name})"
        )
        running_aggs |= {
            f"was_{name}": max_before(update_expr),
            f"now_{name}": running_max(update_expr),
        }

    def build_state_expr(prefix: str) -> str:
        field_exprs = {
            f: f"coalesce({prefix}_{f}.{f}, {prefix}_first.{f})" for f in fields
        }
        return f"{struct_of(field_exprs)} AS {prefix}"

    scanned = scan(partial_states, ["id"], ["landed", "seq"], running_aggs)
    return scanned.selectExpr(
        "seq", "id", "landed_at", build_state_expr("was"), build_state_expr("now")
    )


def _detect_over_limit_alerts(partial_states: DataFrame) -> DataFrame:
    """Return the events whose arrival transitions a card into the over-limit state."""
    return (
        _with_known_values(
            partial_states.selectExpr("*", "unix_micros(landed_at) AS landed"),
            _MONITORED_FIELDS,
        )
        .where("landed_at IS NOT NULL AND now.credit_used > now.monthly_limit")
        .where("(was.credit_used > was.monthly_limit) IS NOT TRUE")
        .selectExpr("seq", "id", "landed_at", "now.*")
    )


def raise_limit_alerts(update: StoreTransaction, cards: ChangeLog) -> None:
    """Append to ``alerts`` each event that puts a card over its limit, given the data so far.

    A card's stored state has no arrival time, so it sorts before the batch's events and summarizes
    all earlier ones. If the batch contains an event that arrived before the last processed one,
    the card's events are replayed and any missed alerts are appended. Alerts are never retracted.
    """
    store = update.store
    domain_name = cards.domain.name
    state_exprs = [
        "id",
        "ts",
        *_MONITORED_FIELDS,
        "first_at",
        f"{struct_of(_MONITORED_FIELD_UPDATES)} AS set_at",
    ]
    events = as_partial_states(cards, ["seq", "landed_at"]).selectExpr(
        *state_exprs, "seq", "landed_at"
    )
    new_events = deduplicate_deliveries(update, union_domains({domain_name: events}))
    stored_states = upsert_current(update, cards)
    if stored_states is None:
        update.append("alerts", _detect_over_limit_alerts(new_events))
        return
    joined = skew_join(
        new_events, stored_states.selectExpr("id", "last_arrival"), ["id"]
    )
    out_of_order_ids = joined.where("struct(landed_at, seq) < last_arrival").selectExpr(
        "id"
    )
    if out_of_order_ids.isEmpty():
        update.append(
            "alerts",
            _detect_over_limit_alerts(
                union_by_name([new_events, stored_states.selectExpr(*state_exprs)])
            ),
        )
        return
    in_order_states = stored_states.join(
        out_of_order_ids.distinct(), "id", "left_anti"
    ).selectExpr(*state_exprs)
    replay_events = filter_by_keys(
        read_merged(store, RECEIVED_TABLE), out_of_order_ids, ["id"]
    )
    alerts = materialize(
        _detect_over_limit_alerts(
            union_by_name([new_events, in_order_states, replay_events])
        )
    )
    update.append("alerts", not_among(alerts, store.read("alerts"), ["seq"]))
