"""Test all jobs end to end, from JSON files to published tables, against hand-computed results."""

import pytest

from chronoledger.concurrency import in_parallel
from chronoledger.jobs.runner import JOBS, run_job
from chronoledger.operators.frames import with_text_bounds
from tests.support.comparing import values
from tests.support.example import EVENTS, example_time_ms, write_example


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    root = write_example(tmp_path_factory.mktemp("logs"))
    output_dir = tmp_path_factory.mktemp("out")
    stores = in_parallel(
        spark, lambda job: run_job(spark, job, root, str(output_dir / job)), JOBS
    )
    return dict(zip(JOBS, stores))


def test_discovery_lists_events_ordered_by_id_and_time(published):
    cards = published["discovery"].read("discovery_cards").collect()
    assert [(row.id, row.op, row.data_status, row.set_status) for row in cards] == [
        ("C1", "c", "PENDING", None),
        ("C1", "u", None, "ACTIVE"),
        *[("C1", "u", None, None)] * 3,
        ("C1", "u", None, "CLOSED"),
        ("C2", "c", "PENDING", None),
        ("C2", "u", None, "ACTIVE"),
        ("C2", "u", None, None),
    ]


def test_type1_keeps_latest_value_of_each_field(published):
    store = published["type1"]
    assert values(
        store.read("accounts"), "ts", "name", "address", "phone_number", "card_id"
    ) == [(example_time_ms("01-16 08:30"), "Ona Brel", "New Lane", "0200", "c2")]
    assert values(
        store.read("cards"), "card_id", "credit_used", "monthly_limit", "status"
    ) == [
        ("c1", 0, 30000, "CLOSED"),
        ("c2", 37000, 70000, "ACTIVE"),
    ]
    assert values(
        store.read("joined"), "id", "card_record_id", "balance", "interest_rate_percent"
    ) == [("A1", "C2", 33000, 4.0)]


def test_type2_closes_each_version_at_start_of_next(published):
    store = published["type2"]
    assert [store.read(name).count() for name in ("accounts", "savings_accounts")] == [
        7,
        8,
    ]
    cards = with_text_bounds(store.read("cards"))
    assert values(
        cards, "id", "eff_from", "eff_to", "is_current", "credit_used", "status"
    ) == [
        ("C1", "2020-01-02 01:00:00", "2020-01-04 17:30:00", 0, 0, "PENDING"),
        ("C1", "2020-01-04 17:30:00", "2020-01-06 12:30:00", 0, 0, "ACTIVE"),
        ("C1", "2020-01-06 12:30:00", "2020-01-07 18:00:00", 0, 12000, "ACTIVE"),
        ("C1", "2020-01-07 18:00:00", "2020-01-10 11:00:00", 0, 19000, "ACTIVE"),
        ("C1", "2020-01-10 11:00:00", "2020-01-15 09:00:00", 0, 0, "ACTIVE"),
        ("C1", "2020-01-15 09:00:00", "2999-12-31 00:00:00", 1, 0, "CLOSED"),
        ("C2", "2020-01-16 08:30:00", "2020-01-17 22:00:00", 0, 0, "PENDING"),
        ("C2", "2020-01-17 22:00:00", "2020-01-18 15:30:00", 0, 0, "ACTIVE"),
        ("C2", "2020-01-18 15:30:00", "2999-12-31 00:00:00", 1, 37000, "ACTIVE"),
    ]
    assert dict(store.read("cards").dtypes)["eff_to"] == "timestamp"
    assert "savings_account_id" not in cards.columns


def test_type2_joins_versions_with_same_start_time(published):
    store = published["type2"]
    assert values(store.read("account_cards"), "ts") == [
        example_time_ms("01-02 01:00"),
        example_time_ms("01-16 08:30"),
    ]
    assert values(store.read("account_savings"), "ts") == [
        example_time_ms("01-01 15:00"),
        example_time_ms("01-15 09:01"),
    ]


def test_timeline_has_one_span_per_distinct_event_time(published):
    spans = values(
        published["timeline"].read("timeline"),
        "unix_millis(eff_from)",
        "card_record_id",
        "balance",
    )
    assert [start for start, _, _ in spans] == sorted(
        {example_time_ms(event[0]) for event in EVENTS}
    )
    assert [card for _, card, _ in spans] == [None] * 4 + ["C1"] * 9 + [None] + [
        "C2"
    ] * 5
    assert [balance for _, _, balance in spans][:6] == [None, None, 0, 0, 0, 15000]


def test_transactions_match_balance_and_credit_used_deltas(published):
    store = published["transactions"]
    assert values(
        store.read("transactions"), "transaction_no", "ts", "link_key", "amount"
    ) == [
        (1, example_time_ms("01-02 09:00"), "sa1", 15000),
        (2, example_time_ms("01-06 12:30"), "c1", 12000),
        (3, example_time_ms("01-07 18:00"), "c1", 7000),
        (4, example_time_ms("01-10 09:30"), "sa1", 25000),
        (5, example_time_ms("01-10 11:00"), "c1", -19000),
        (6, example_time_ms("01-10 11:00"), "sa1", -19000),
        (7, example_time_ms("01-18 15:30"), "c2", 37000),
        (8, example_time_ms("01-20 07:30"), "sa1", 12000),
    ]
    assert store.read("unlinked_transactions").isEmpty()


def test_activities_count_simultaneous_records_once(published):
    store = published["activities"]
    zero_gap_report = store.read("activity_report").where("gap_ms = 0")
    assert dict(values(zero_gap_report, "kind", "activities")) == {
        "card_open": 2,
        "savings_open": 1,
        "card_close": 1,
        "multi_table": 1,
        "independent": 14,
    }
    assert store.read("activities_60000").count() == 16
