"""Test change log replay semantics, using one record per rule."""

from datetime import date

import pytest

from chronoledger.domains import CARDS, SAVINGS
from chronoledger.operators.frames import with_text_bounds
from chronoledger.operators.replay import current_state, history
from chronoledger.sources.tables import read_log
from tests.support.building import create, make_change_log, update
from tests.support.comparing import assert_same_rows, values

# Rule -> (a record's events, expected (credit_used, status) after each event in replay order).
REPLAY_CASES = {
    "a lone create is a state": ([create("", 0, credit_used=1)], [(1, None)]),
    "a later create adds no values": (
        [create("", 0, credit_used=1), create("", 5, credit_used=2, status="x")],
        [(1, None), (1, None)],
    ),
    "an update without a create starts from nothing": (
        [update("", 0, credit_used=1), create("", 5, credit_used=2, status="x")],
        [(1, None), (1, None)],
    ),
    "null means unchanged": (
        [create("", 0, status="x"), update("", 5, status=None)],
        [(None, "x"), (None, "x")],
    ),
    "zero and empty text are values": (
        [
            create("", 0, credit_used=5, status="x"),
            update("", 5, credit_used=0, status=""),
        ],
        [(5, "x"), (0, "")],
    ),
    "time comes before the collector's number": (
        [update("", 9, credit_used=2), create("", 0, credit_used=1)],
        [(1, None), (2, None)],
    ),
    "the higher number wins a tie": (
        [update("", 5, credit_used=2), update("", 5, credit_used=1)],
        [(2, None), (1, None)],
    ),
    "op is not consulted": (
        [{**create("", 0, credit_used=1), "op": "d", "set": {"status": "x"}}],
        [(1, "x")],
    ),
    "copies count once and rows without a time not at all": (
        [
            *[{**create("", 0, credit_used=1), "seq": 900}] * 2,
            update("", None, credit_used=2),
        ],
        [(1, None)],
    ),
}


@pytest.fixture(scope="module")
def replayed(spark):
    events = [
        {**event, "id": rule}
        for rule, (inputs, _) in REPLAY_CASES.items()
        for event in inputs
    ]
    log = make_change_log(spark, CARDS, *events)
    return history(log).orderBy("ts", "seq").collect(), current_state(log).collect()


@pytest.mark.parametrize("rule", REPLAY_CASES)
def test_replay_produces_expected_states(replayed, rule):
    versions, current = (
        [(row.credit_used, row.status) for row in rows if row.id == rule]
        for rows in replayed
    )
    assert versions == REPLAY_CASES[rule][1]
    assert current == versions[-1:]


def test_bounds_are_floored_to_seconds_including_before_epoch(spark):
    log = make_change_log(
        spark, CARDS, create("c", -1), update("c", 1100), update("c", 1900)
    )
    versions_df = with_text_bounds(history(log, open_end=date(9999, 1, 1)))
    assert values(versions_df, "eff_from", "eff_to", "is_current") == [
        ("1969-12-31 23:59:59", "1970-01-01 00:00:01", 0),
        ("1970-01-01 00:00:01", "1970-01-01 00:00:01", 0),
        ("1970-01-01 00:00:01", "9999-01-01 00:00:00", 1),
    ]


def test_current_state_matches_current_history_rows(spark_at_scale, odd_dir):
    log = read_log(spark_at_scale, odd_dir, SAVINGS)
    current_df = current_state(log)
    assert_same_rows(
        history(log).where("is_current = 1").select(current_df.columns), current_df
    )
