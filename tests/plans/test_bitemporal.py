"""Test bitemporal history against a replay at each arrival time, and its cost with few late events."""

import random

import pytest

from chronoledger.domains import CARDS
from chronoledger.functions.times import OPEN_END, SECOND, epoch_ms
from chronoledger.operators.slices import Slices
from chronoledger.plans.history.bitemporal import bitemporal_history
from tests.support.building import create, make_change_log, update

FIELDS = ("credit_used", "monthly_limit", "status")

ARRIVAL_PATTERNS = {
    "in order": lambda n, rng: n // 2,
    "some late": lambda n, rng: n + rng.choice([0, 0, 0, 3, 12]),
    "some early": lambda n, rng: n - rng.choice([0, 0, 0, 0, 12]),
    "reversed": lambda n, rng: -(n // 2),
    "shuffled": lambda n, rng: rng.randrange(12),
}


def random_events():
    rng = random.Random(0)
    for name, arrival_fn in ARRIVAL_PATTERNS.items():
        for size in (1, 2, 3, 5, 9, 14, 60):
            for n in range(size):
                fields = {
                    "credit_used": rng.randrange(3),
                    "monthly_limit": n,
                    "status": "x",
                }
                payload = {
                    key: value for key, value in fields.items() if rng.random() < 0.35
                }
                make_event = create if rng.random() < (0.15 if n else 0.8) else update
                yield make_event(
                    f"{name} {size}", n * 2 // 3 * 700, arrival_fn(n, rng), **payload
                )


def versions_known_at(events, as_of_ms):
    known_events = [
        (seq, event)
        for seq, event in events
        if epoch_ms(event["landed_at"]) <= as_of_ms
    ]
    end_times = [event["ts"] // SECOND * SECOND for _, event in known_events[1:]] + [
        epoch_ms(OPEN_END)
    ]
    state = dict(known_events[0][1].get("data", {}))
    for (seq, event), eff_to in zip(known_events, end_times):
        state |= event.get("set", {})
        yield seq, (eff_to, *map(state.get, FIELDS))


def reference_periods(events):
    for record_id in {event["id"] for event in events}:
        record_events = [
            (seq, event)
            for seq, event in enumerate(events, 1)
            if event["id"] == record_id
        ]
        open_periods = {}
        for as_of_ms in sorted(
            {epoch_ms(event["landed_at"]) for _, event in record_events}
        ):
            for seq, version in versions_known_at(record_events, as_of_ms):
                start, previous_version = open_periods.setdefault(
                    seq, (as_of_ms, version)
                )
                if previous_version != version:
                    yield seq, start, as_of_ms, *previous_version
                    open_periods[seq] = as_of_ms, version
        yield from (
            (seq, start, None, *version)
            for seq, (start, version) in open_periods.items()
        )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_history_matches_point_in_time_replay_for_any_arrival_order(request, session):
    events = list(random_events())
    history_df = bitemporal_history(
        make_change_log(request.getfixturevalue(session), CARDS, *events)
    )
    time_exprs = (
        f"unix_millis({name})" for name in ("known_from", "known_to", "eff_to")
    )
    actual = history_df.selectExpr("seq", *time_exprs, *FIELDS).collect()
    assert sorted(map(tuple, actual)) == sorted(reference_periods(events))


def test_single_late_event_does_not_cause_row_explosion(spark, monkeypatch):
    events = [update("c", n * SECOND, credit_used=n) for n in range(500)]
    events[100] = update("c", 100 * SECOND, landed=400 * SECOND, credit_used=100)
    scanned_row_counts = []
    original_scan = Slices.scan

    def counting_scan(slices, df, *args, **kwargs):
        scanned_row_counts.append(df.count())
        return original_scan(slices, df, *args, **kwargs)

    monkeypatch.setattr(Slices, "scan", counting_scan)
    assert bitemporal_history(make_change_log(spark, CARDS, *events)).count() == 999
    assert max(scanned_row_counts) == len(events)
