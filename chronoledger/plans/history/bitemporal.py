"""Bitemporal histories: each version's valid time, and its system time (when it was known).

An event is *late* if a subsequent event of its record arrived before it. All others are *on time*:
they arrive no later than their successors, so a plain window finds their effect on a version.
Only the late events have to be searched, and only the versions that they affect are revised.
"""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import EVENT_KEY, ChangeLog
from chronoledger.concurrency import in_parallel
from chronoledger.domains import ALL_FIELDS
from chronoledger.functions.expressions import exprs, only_if, quoted, struct_of
from chronoledger.functions.times import (
    OPEN_END,
    truncate_to_timestamp,
    timestamp_literal,
)
from chronoledger.operators.frames import union_domains, union_by_name, with_text_bounds
from chronoledger.operators.joins import overlap_join
from chronoledger.operators.running import (
    earliest,
    following,
    latest,
    min_after,
    min_before,
    previous,
    running_max,
    running_min,
    running_sum,
    total,
    upcoming,
)
from chronoledger.operators.slices import Slices
from chronoledger.sources.scratch import materialize, scratch_scope
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_logs

_RUNNING_AGGREGATES = {"min": running_min, "max": running_max}


class _MinMaxSearch(NamedTuple):
    """A search for the min or max non-null ``value`` among events before or after a position."""

    side: Literal["before", "after"]
    choice: Literal["min", "max"]
    value: str


_FIRST_EVENT_SEARCH = _MinMaxSearch("before", "min", "struct(place, data)")
_NEXT_EVENT_SEARCH = _MinMaxSearch("after", "min", "struct(place, ts)")


def _field_update_exprs(log: ChangeLog) -> dict[str, str]:
    """Return each field's update expression, keyed by the name of its latest-update search."""
    return {
        f"_set_{i}": log.given("set", name)
        for i, name in enumerate(log.payloads["set"])
    }


def _state_searches(log: ChangeLog) -> dict[str, _MinMaxSearch]:
    """Build searches for a state's inputs: the first event's data and each field's latest update."""
    searches = {"_first": _FIRST_EVENT_SEARCH}
    for name, update in _field_update_exprs(log).items():
        value = only_if(f"{update} IS NOT NULL", f"struct(place, {update} AS value)")
        searches[name] = _MinMaxSearch("before", "max", value)
    return searches


def _next_update_searches(log: ChangeLog) -> dict[str, _MinMaxSearch]:
    """Build searches for the position of each field's next update."""
    return {
        f"{name}_again": _MinMaxSearch(
            "after", "min", only_if(f"{update} IS NOT NULL", "place")
        )
        for name, update in _field_update_exprs(log).items()
    }


def _state_expr(log: ChangeLog) -> str:
    """Build the state struct expression from the ``_state_searches`` columns."""
    state = {name: f"_first.data.{quoted(name)}" for name in log.payloads["data"]}
    for update_column, name in zip(_field_update_exprs(log), log.payloads["set"]):
        state[name] = f"coalesce({update_column}.value, {state.get(name, 'NULL')})"
    return struct_of({name: state[name] for name in log.fields})


def _sequence_events(log: ChangeLog) -> DataFrame:
    """Deduplicate events, then add their position in the record (``place``) and window columns.

    An event is flagged ``unsure`` if an input to its final state arrived after it. Each
    ``_state_searches`` column holds the final input if that had arrived, and otherwise the on-time
    input or the event's own value. ``_next``, ``_before`` and the ``_next_update_searches`` columns
    consider only on-time events; the next one arrives at ``next_landed``.
    """
    events = log.events.selectExpr(
        *EVENT_KEY, "data", "`set`", "unix_micros(landed_at) AS landed"
    )
    sequence_columns = {"place": running_sum("1"), "next_landed": min_after("landed")}
    events = log.slices.scan(events, sequence_columns, drop_copies=True).selectExpr(
        "*", "(landed > next_landed) IS TRUE AS late"
    )
    state_searches = _state_searches(log)
    next_update_searches = _next_update_searches(log)
    # Compute forward-looking windows first, while the rows are still sorted in descending order.
    window_columns = {
        name: upcoming(only_if("NOT late", search.value))
        for name, search in {
            "_next": _NEXT_EVENT_SEARCH,
            **next_update_searches,
        }.items()
    }
    window_columns |= {
        "_before": previous(only_if("NOT late", "place")),
        "_precedes_late": following("late"),
        "late_so_far": running_sum("int(late)"),
        "late_in_all": total("int(late)"),
    }
    for name, (_, aggregate, value) in state_searches.items():
        window_fn = earliest if aggregate == "min" else latest
        window_columns[f"{name}_final"] = window_fn(value)
        window_columns[f"{name}_landed"] = window_fn(
            only_if(f"{value} IS NOT NULL", "landed")
        )
        window_columns[f"{name}_punctual"] = window_fn(only_if("NOT late", value))
    has_pending_input = (
        f"({' OR '.join(f'{name}_landed > landed' for name in state_searches)}) IS TRUE"
    )
    inputs_at_arrival = (
        f"IF({name}_landed > landed, coalesce({name}_punctual, {event_value}), {name}_final) AS {name}"
        for name, (_, _, event_value) in state_searches.items()
    )
    search_columns = ("data", "late_so_far", "late_in_all")
    return log.slices.scan(events, window_columns).selectExpr(
        *EVENT_KEY,
        "place",
        "landed",
        "next_landed",
        "_next",
        "late",
        f"{has_pending_input} AS unsure",
        f"late OR {has_pending_input} OR _precedes_late IS TRUE AS touched",
        *inputs_at_arrival,
        *(
            f"{only_if(f'late OR {has_pending_input}', name)} AS {name}"
            for name in search_columns
        ),
        *(
            f"{only_if('late', name)} AS {name}"
            for name in ("`set`", "_before", *next_update_searches)
        ),
    )


def _search_late_events(
    events: DataFrame, searches: dict[str, _MinMaxSearch]
) -> DataFrame:
    """For each late or ``unsure`` event, search the other late events known when it arrived.

    This is a two-dimensional range query on position and arrival time, solved by divide and conquer.
    A record's late events are bisected recursively, so those before or after any position form a few
    whole blocks. Each pair of sibling blocks is scanned in arrival order, and the results are
    aggregated across levels.
    """
    common_columns = (
        "id",
        "place",
        "landed",
        "late_in_all",
        "2 * late_so_far - int(late) AS slot",
    )
    value_exprs = (f"{search.value} AS {name}_own" for name, search in searches.items())
    candidates = events.where("late").selectExpr(
        *common_columns, "0 AS asks", *value_exprs
    )
    queries = events.where("late OR unsure").selectExpr(*common_columns, "1 AS asks")
    level_expr = "explode(sequence(0, length(bin(late_in_all)))) AS level"
    blocks = (
        union_by_name([candidates, queries])
        .selectExpr("*", level_expr)
        .selectExpr(
            "*", "shiftright(slot, level + 1) AS pair", "getbit(slot, level) AS half"
        )
    )
    half_by_side = {"before": 0, "after": 1}
    window_columns = {
        name: _RUNNING_AGGREGATES[aggregate](
            only_if(f"half = {half_by_side[side]}", f"{name}_own")
        )
        for name, (side, aggregate, _) in searches.items()
    }
    result_exprs = (
        f"{only_if(f'half <> {half_by_side[search.side]}', name)} AS {name}"
        for name, search in searches.items()
    )
    slices = Slices.measure(
        blocks, ["id", "level", "pair"], ["landed", "asks", "place"]
    )
    return (
        slices.scan(blocks, window_columns)
        .where("asks = 1")
        .selectExpr("id", "place", "landed", *result_exprs)
        .where(" OR ".join(f"{name} IS NOT NULL" for name in searches))
        .groupBy("id", "place", "landed")
        .agg(
            *exprs(
                *(
                    f"{search.choice}({name}) AS {name}"
                    for name, search in searches.items()
                )
            )
        )
    )


def _resolve_late_arrivals(
    log: ChangeLog, events: DataFrame, search_results: DataFrame
) -> DataFrame:
    """Return each late event with the values it contributes and the versions it affects on arrival.

    It closes the version at position ``before``, and affects the states from its own position up to
    ``reach`` (exclusive).
    """
    queries = events.where("late OR unsure")
    window_columns = {
        "_last": running_max("place"),
        "_was_first": min_before(_FIRST_EVENT_SEARCH.value),
    }
    late_events = (
        Slices.measure(queries, ["id"], ["landed", "place"])
        .scan(queries, window_columns)
        .where("late")
    )
    neighbour_exprs = (
        f"{name} AS {name}_late" for name in ("_before", *_next_update_searches(log))
    )
    previous_position = "greatest(_before, _before_late)"
    replaces_initial_data = (
        f"{previous_position} IS NULL AND NOT data <=> _was_first.data"
    )
    end_positions = ["place + 1", only_if(replaces_initial_data, "_last + 1")]
    for name, update in _field_update_exprs(log).items():
        next_update_position = f"least({name}_again, {name}_again_late, _last + 1)"
        end_positions.append(only_if(f"{update} IS NOT NULL", next_update_position))
    value_exprs = {name: search.value for name, search in _state_searches(log).items()}
    value_exprs |= {
        "_first": only_if(replaces_initial_data, _FIRST_EVENT_SEARCH.value),
        "_next": _NEXT_EVENT_SEARCH.value,
    }
    late_events = late_events.join(
        search_results.selectExpr("id", "place", *neighbour_exprs),
        ["id", "place"],
        "left",
    )
    return late_events.selectExpr(
        "id",
        "place AS cause",
        "landed",
        f"{previous_position} AS before",
        f"greatest({', '.join(end_positions)}) AS reach",
        *(f"{value} AS {name}" for name, value in value_exprs.items()),
    )


def _build_revisions(log: ChangeLog, events: DataFrame) -> DataFrame:
    """Return the updates to each affected version's state inputs and ``_next``, with arrival times.

    ``cause`` breaks ties on arrival time. For a late arrival it is that event's position.
    """
    state_searches = _state_searches(log)
    neighbour_searches = {
        "_next": _NEXT_EVENT_SEARCH,
        "_before": _MinMaxSearch("before", "max", "place"),
        **_next_update_searches(log),
    }
    search_results = materialize(
        _search_late_events(events, state_searches | neighbour_searches)
    )
    late_arrivals = materialize(_resolve_late_arrivals(log, events, search_results))
    affected_ranges = late_arrivals.selectExpr(
        "id", "landed", "cause", *state_searches, "cause + 1 AS since", "reach AS until"
    )
    pending_positions = events.where("unsure").selectExpr(
        "id", "place", "landed AS own_landing", "place AS since", "place + 1 AS until"
    )
    restated = overlap_join(affected_ranges, pending_positions, "id").where(
        "own_landing < landed"
    )
    closed_by_late = late_arrivals.where("before IS NOT NULL").withColumnRenamed(
        "before", "place"
    )
    affected_events = events.where("touched")
    closed_by_on_time = affected_events.where("_next IS NOT NULL").selectExpr(
        "id", "place", "greatest(landed, next_landed) AS landed", "_next"
    )
    revision_key = ("id", "place", "landed")
    return union_by_name(
        [
            affected_events.selectExpr(
                *revision_key, "-2L AS cause", "ts", "seq", *state_searches
            ),
            search_results.selectExpr(
                *revision_key, "-1L AS cause", "_next", *state_searches
            ),
            closed_by_on_time.selectExpr(*revision_key, "0L AS cause", "_next"),
            restated.selectExpr(*revision_key, "cause", *state_searches),
            closed_by_late.selectExpr(*revision_key, "cause", "_next"),
        ]
    )


def _build_revised_periods(log: ChangeLog, revisions: DataFrame) -> DataFrame:
    """Merge each event's revisions cumulatively, and return a period for each that changes it."""
    slices = Slices.measure(revisions, ["id", "place"], ["landed", "cause"])
    searches = {**_state_searches(log), "_next": _NEXT_EVENT_SEARCH}
    window_fns = {
        name: _RUNNING_AGGREGATES[search.choice] for name, search in searches.items()
    }
    window_fns |= {"ts": latest, "seq": latest}
    revisions = revisions.withColumnsRenamed(
        {name: f"{name}_new" for name in window_fns}
    )
    window_columns = {
        name: window_fn(f"{name}_new") for name, window_fn in window_fns.items()
    }
    eff_to = (
        f"coalesce({truncate_to_timestamp('_next.ts')}, {timestamp_literal(OPEN_END)})"
    )
    versions = (
        slices.scan(revisions, window_columns | {"_then": following("landed")})
        .where("NOT _then <=> landed")
        .selectExpr(
            "*", f"struct({eff_to} AS eff_to, {_state_expr(log)} AS state) AS version"
        )
    )
    changed = slices.scan(versions, {"was": previous("version")}).where(
        "NOT version <=> was"
    )
    return slices.scan(changed, {"until": following("landed")}).selectExpr(
        *EVENT_KEY, "landed AS since", "until", "version.*"
    )


def _build_unrevised_periods(log: ChangeLog, events: DataFrame) -> DataFrame:
    """Build the periods of unaffected versions: open until the next event arrives, then closed."""
    eff_to = truncate_to_timestamp("_next.ts")
    open_end = timestamp_literal(OPEN_END)
    closed_at = only_if(f"{eff_to} <> {open_end}", "next_landed")
    periods = (
        struct_of({"since": "landed", "until": closed_at, "eff_to": open_end}),
        struct_of({"since": closed_at, "until": "bigint(NULL)", "eff_to": eff_to}),
    )
    return events.selectExpr(
        *EVENT_KEY,
        f"{_state_expr(log)} AS state",
        f"inline(array({', '.join(periods)}))",
    ).where("NOT since <=> until")


def bitemporal_history(log: ChangeLog) -> DataFrame:
    """Return a row per event and period ``[known_from, known_to)`` in which its version is constant.

    Filtering to a system time gives the history of the events that had arrived by then.
    """
    events = materialize(_sequence_events(log))
    unrevised = _build_unrevised_periods(log, events.where("NOT touched"))
    revised = _build_revised_periods(log, materialize(_build_revisions(log, events)))
    return union_by_name([unrevised, revised]).selectExpr(
        "id",
        "seq",
        f"{truncate_to_timestamp('ts')} AS eff_from",
        "eff_to",
        "timestamp_micros(since) AS known_from",
        "timestamp_micros(until) AS known_to",
        "state.*",
    )


def bitemporal_history_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each domain's bitemporal history, so past reports can be reproduced."""
    logs = read_logs(spark, data_dir)
    store = TableStore(spark, output_dir)
    table_names = [log.domain.name for log in logs]
    with scratch_scope():
        store.publish(
            dict(zip(table_names, in_parallel(spark, bitemporal_history, logs)))
        )
    return with_text_bounds(
        union_domains({name: store.read(name) for name in table_names}).selectExpr(
            "domain",
            "id",
            "seq",
            "eff_from",
            "eff_to",
            "known_from",
            "known_to",
            *ALL_FIELDS,
        )
    )
