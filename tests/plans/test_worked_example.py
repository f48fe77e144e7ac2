"""Test joins, summaries and checks on the example dataset against manually computed results."""

import pytest

from chronoledger.plans.customers.checks import (
    compute_link_delays,
    find_concurrent_active_periods,
    compute_unlink_delays,
)
from chronoledger.plans.customers.timeline import resolve_as_of_requests
from chronoledger.plans.customers.versions import join_overlapping_versions
from chronoledger.plans.money.transactions import compute_owner_totals
from chronoledger.plans.upkeep.audits import compute_log_counts
from chronoledger.sources.json_logs import load_json_logs
from tests.support.building import frame, utc_datetime
from tests.support.comparing import values
from tests.support.example import example_time_ms, write_example


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    return load_json_logs(spark, write_example(tmp_path_factory.mktemp("logs")))


def test_logs_contain_24_events_for_four_entities(logs):
    counts = [values(compute_log_counts(log), "events", "entities") for log in logs]
    assert counts == [[(7, 1)], [(9, 2)], [(8, 1)]]


def test_overlap_join_preserves_all_product_versions(logs):
    counts = [
        join_overlapping_versions(logs.accounts, log, [], []).count()
        for log in logs.products
    ]
    assert counts == [9, 11]


def test_as_of_request_returns_point_in_time_state(spark, logs):
    request = {
        "request_id": 1,
        "account_id": "a1",
        "as_of": utc_datetime(example_time_ms("01-08 00:00")),
    }
    result_df = resolve_as_of_requests(frame(spark, "state_requests", [request]), logs)
    assert values(
        result_df, "card_id", "credit_used", "balance", "interest_rate_percent"
    ) == [("c1", 19000, 15000, 3.0)]


def test_transactions_sum_to_current_values(logs):
    totals = [compute_owner_totals(logs.accounts, log).first() for log in logs.products]
    assert [(row.owner, row.transactions, row.net) for row in totals] == [
        ("A1", 4, 37000),
        ("A1", 4, 33000),
    ]


def test_cards_are_linked_at_creation_and_unlinked_a_minute_after_closing(logs):
    assert (
        values(compute_link_delays(logs.accounts, logs.cards), "verdict")
        == ["same_instant"] * 2
    )
    assert values(
        compute_unlink_delays(logs.accounts, logs.cards), "id", "delay_ms"
    ) == [("C1", 60000)]
    assert find_concurrent_active_periods(logs.accounts, logs.cards).isEmpty()
