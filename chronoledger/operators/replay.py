"""Reconstruct record states by replaying a change log.

A record's events are applied in ``(ts, seq)`` order. Its state is initialised from the ``data`` of
its first event, and every non-null field in a ``set`` overwrites it, regardless of ``op``. As a
result, the ``data`` of a later create is ignored, an update without a create starts from an empty
state, null means unchanged, zero and empty strings are valid values, and nested values are replaced
rather than merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame

from chronoledger.changelog import EVENT_KEY, EVENT_ORDER, ChangeLog
from chronoledger.functions.expressions import exprs, quoted, struct_of
from chronoledger.functions.times import (
    OPEN_END,
    truncate_to_timestamp,
    timestamp_literal,
    month_of,
)
from chronoledger.operators.joins import as_of_join, skew_join
from chronoledger.operators.running import earliest, following, latest, previous
from chronoledger.sources.scratch import materialize

# Aggregate expression for the end time of a run of consecutive states; null if it is still open.
RUN_END = "IF(bool_and(next_ts IS NOT NULL), max(next_ts), NULL)"


def last_change(log: ChangeLog, field: str, condition: str = "true") -> str:
    """Build an aggregate for a field's last non-null update among events matching ``condition``."""
    update_expr = log.given("set", field)
    return f"max_by({update_expr}, {EVENT_ORDER}) FILTER (WHERE {condition} AND {update_expr} IS NOT NULL)"


def final_value(log: ChangeLog, field: str, condition: str = "true") -> str:
    """Build an aggregate for a field's value after replaying the events matching ``condition``.

    It is insensitive to merge order and duplicates, so Spark can do most of the work as a partial
    aggregation before the shuffle.
    """
    candidates = []
    if field in log.payloads["set"]:
        candidates.append(last_change(log, field, condition))
    if field in log.payloads["data"]:
        candidates.append(
            f"min_by({log.given('data', field)}, {EVENT_ORDER}) FILTER (WHERE {condition})"
        )
    return f"coalesce({', '.join(candidates)})"


def current_state(log: ChangeLog) -> DataFrame:
    """Return one row per record with its latest state and last change time (SCD Type 1)."""
    field_exprs = (
        f"{final_value(log, field)} AS {quoted(field)}" for field in log.fields
    )
    return log.events.groupBy("id").agg(*exprs("max(ts) AS ts", *field_exprs))


class _StateScan:
    """Input and window expressions for reconstructing the selected fields at each event.

    Attributes:
        inputs: Columns derived from each event: its ``data`` payload and its update to each field.
        running: Window expressions for the first event's ``data`` and each field's latest update,
            including the current row and, for compared fields, also excluding it.
    """

    def __init__(
        self, log: ChangeLog, fields: Sequence[str], compare: Sequence[str] = ()
    ):
        self._created = [name for name in fields if name in log.payloads["data"]]
        self._updated = [name for name in fields if name in log.payloads["set"]]
        data_struct = struct_of(
            {name: log.given("data", name) for name in self._created}
        )
        # The outer struct is never null, so the first event is used even if its data is null.
        self.inputs = {
            "_data": f"struct(IF(data IS NULL, NULL, {data_struct}) AS fields)"
        }
        self.running = {"_first_data": earliest("_data")}
        if compare:
            self.running["_previous_ts"] = previous("ts")
        for index, name in enumerate(self._updated):
            self.inputs[f"_change_{index}"] = log.given("set", name)
            self.running[f"_after_{index}"] = latest(f"_change_{index}")
            if name in compare:
                self.running[f"_before_{index}"] = previous(f"_change_{index}")

    def events(self, log: ChangeLog, keep: Sequence[str] = ()) -> DataFrame:
        """Select the event key, the ``keep`` columns and the inputs required by the scan."""
        input_exprs = (f"{expr} AS {name}" for name, expr in self.inputs.items())
        return log.events.selectExpr(*EVENT_KEY, *map(quoted, keep), *input_exprs)

    def value(self, field: str, side: Literal["before", "after"] = "after") -> str:
        """Build an expression for a field's value before or after the current event.

        The ``before`` value is not meaningful for a record's first event.
        """
        candidates = []
        if field in self._updated:
            candidates.append(f"_{side}_{self._updated.index(field)}")
        if field in self._created:
            candidates.append(f"_first_data.fields.{quoted(field)}")
        return f"coalesce({', '.join(candidates)})"


def replay(
    log: ChangeLog,
    fields: Sequence[str] | None = None,
    compare: Sequence[str] = (),
    keep: Sequence[str] = (),
    ends: bool = True,
) -> DataFrame:
    """Return one row per event with the record's state after that event.

    Args:
        log: The change log. Duplicate events are dropped.
        fields: Fields to replay. Defaults to all fields.
        compare: Fields whose values before the event are also returned, in the ``old`` struct.
        keep: Log columns to pass through.
        ends: Whether to add ``next_ts``, the time of the record's next event (null if none).
            Combined with ``compare``, this requires a second pass over the sorted rows.

    Returns:
        ``id, ts, seq`` and the fields. Rescanning the result with ``log.slices`` needs no shuffle.
    """
    fields = list(
        dict.fromkeys([*(log.fields if fields is None else fields), *compare])
    )
    state_scan = _StateScan(log, fields, compare)
    window_cols = state_scan.running | ({"next_ts": following("ts")} if ends else {})
    windowed_df = log.slices.scan(
        state_scan.events(log, keep), window_cols, drop_copies=True
    )
    output_exprs = [f"{state_scan.value(name)} AS {quoted(name)}" for name in fields]
    if compare:
        before_struct = struct_of(
            {name: state_scan.value(name, "before") for name in compare}
        )
        output_exprs.append(f"IF(_previous_ts IS NULL, NULL, {before_struct}) AS old")
    temp_cols = ", ".join([*state_scan.inputs, *state_scan.running])
    return windowed_df.selectExpr(f"* EXCEPT ({temp_cols})", *output_exprs)


def validity(
    start_ms: str = "ts", end_ms: str = "next_ts", open_end: date = OPEN_END
) -> list[str]:
    """Build the ``eff_from``, ``eff_to`` and ``is_current`` expressions, at second precision."""
    return [
        f"{truncate_to_timestamp(start_ms)} AS eff_from",
        f"coalesce({truncate_to_timestamp(end_ms)}, {timestamp_literal(open_end)}) AS eff_to",
        f"CAST({end_ms} IS NULL AS INT) AS is_current",
    ]


def history(log: ChangeLog, open_end: date = OPEN_END) -> DataFrame:
    """Return the full version history of each record (SCD Type 2).

    Each event starts a version, valid over ``[eff_from, eff_to)``, even if it changes nothing or
    the next event falls in the same second. The last version ends at ``open_end``.
    """
    return replay(log).selectExpr(
        "id", "seq", "ts", *validity(open_end=open_end), *map(quoted, log.fields)
    )


def snapshot(log: ChangeLog, cutoff_ms: int) -> DataFrame:
    """Return each record's last version starting before ``cutoff_ms``, without building history."""
    before_cutoff = f"ts < {cutoff_ms}"
    states_df = log.events.groupBy("id").agg(
        *exprs(
            f"max({EVENT_ORDER}) FILTER (WHERE {before_cutoff}) AS _last",
            f"min(ts) FILTER (WHERE NOT {before_cutoff}) AS next_ts",
            *(
                f"{final_value(log, field, before_cutoff)} AS {quoted(field)}"
                for field in log.fields
            ),
        )
    )
    return states_df.where("_last IS NOT NULL").selectExpr(
        "id", "_last.seq", *validity("_last.ts"), *map(quoted, log.fields)
    )


def month_end_values(log: ChangeLog, field: str) -> DataFrame:
    """Return a field's month-end value for each record and ``month`` with events.

    Each value is valid until ``next_month``. Events are pre-aggregated by month, so the window
    stays small even for a hot key.
    """
    update_expr = log.given("set", field)
    monthly_df = log.events.groupBy(*exprs("id", f"{month_of('ts')} AS month")).agg(
        *exprs(
            f"max_by({update_expr}, {EVENT_ORDER}) FILTER (WHERE {update_expr} IS NOT NULL) AS last_set",
            f"min_by({log.given('data', field)}, {EVENT_ORDER}) AS first_data",
        )
    )
    over_clause = "OVER (PARTITION BY id ORDER BY month)"
    return monthly_df.selectExpr(
        "id",
        "month",
        f"lead(month) {over_clause} AS next_month",
        f"coalesce(last(last_set, true) {over_clause}, first(first_data) {over_clause}) AS {quoted(field)}",
    )


def states_at(
    log: ChangeLog, lookups_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add a ``state`` struct to each lookup row with record ``id``'s state as of ``ts``, inclusive.

    Lookup rows also need a ``seq`` tie-breaker. The state is null if the record has no events by
    that time. Only the events of the requested records are sorted.
    """
    state_scan = _StateScan(log, fields)
    lookup_ids_df = lookups_df.select("id").distinct()
    events_df = materialize(
        skew_join(state_scan.events(log), lookup_ids_df, ["id"], "left_semi")
    )
    state_struct = struct_of({name: state_scan.value(name) for name in fields})
    return as_of_join(lookups_df, events_df, ["id"], state_scan.running).selectExpr(
        *lookups_df.columns, f"IF(_first_data IS NULL, NULL, {state_struct}) AS state"
    )
