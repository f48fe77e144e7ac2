"""Tests for how late-arriving batches affect matches, activities, counts and alerts."""

from chronoledger.functions.times import DAY, MINUTE
from chronoledger.incremental.merging import read_merged
from chronoledger.sources.store import TableStore
from chronoledger.streaming import deliveries
from chronoledger.streaming.customers import (
    merge_activities,
    merge_link_matches,
    publish_owners,
)
from chronoledger.streaming.monitors import merge_hourly_counts, raise_limit_alerts
from tests.support.building import make_bank_logs, create, ms, update
from tests.support.comparing import values

MONTH_BOUNDARY = ms("2024-05-01")


def merge(store, merge_fn, *logs):
    with store.update() as txn:
        merge_fn(txn, *logs)


def offsets(store):
    return values(read_merged(store, "matches"), "card_id", "offset_ms")


def test_late_link_retracts_unmatched_row_across_month_boundary(spark):
    created_ts = MONTH_BOUNDARY - 1
    links = [
        update("a", created_ts + offset, card_id="k") for offset in (MINUTE, MINUTE + 1)
    ]
    cards = [
        create("c", created_ts, card_id="k"),
        create("d", created_ts, card_id="other"),
    ]
    store = TableStore(spark)
    merge(store, merge_link_matches, *make_bank_logs(spark, cards=cards)[:2])
    assert offsets(store) == [("k", None), ("other", None)]
    merge(store, merge_link_matches, *make_bank_logs(spark, accounts=links)[:2])
    assert offsets(store) == [("k", MINUTE), ("other", None)]


def test_late_event_merges_two_activities(spark):
    timestamps = (MONTH_BOUNDARY - MINUTE, MONTH_BOUNDARY + MINUTE, MONTH_BOUNDARY)
    logs = make_bank_logs(spark, accounts=[update("a", ts) for ts in timestamps])
    store = TableStore(spark)
    publish_owners(store, logs)
    merge(store, merge_activities, *logs.where("seq <= 2"))
    assert read_merged(store, "activities").count() == 2
    merge(store, merge_activities, *logs.where("seq >= 2"))
    assert read_merged(store, "activities").collect() == [
        ("a", timestamps[0], timestamps[1], 3)
    ]


def test_deduplication_looks_up_only_potential_duplicates(spark, monkeypatch):
    timestamps = [10, 20, 15, *range(21, 40)]
    logs = make_bank_logs(spark, accounts=[update("a", ts) for ts in timestamps])
    store = TableStore(spark)
    looked_up_ts = []
    original_not_among = deliveries.not_among

    def spy_not_among(df, existing_df, keys):
        looked_up_ts.extend(values(df, "ts"))
        return original_not_among(df, existing_df, keys)

    monkeypatch.setattr(deliveries, "not_among", spy_not_among)
    publish_owners(store, logs)
    merge(store, merge_activities, *logs.where("seq <= 2"))
    merge(store, merge_activities, *logs.where("seq >= 2"))
    assert looked_up_ts == [15, 20]
    assert read_merged(store, "activities").collect() == [
        ("a", 10, 39, len(timestamps))
    ]


def test_hourly_counts_ignore_duplicates_from_earlier_batches(spark):
    cards = [
        create("c", 0),
        update("c", 1, landed=1 + DAY),
        update("c", 2, landed=3 + DAY),
    ]
    logs = make_bank_logs(spark, cards=[*cards, {**update("c", 3), "op": None}])
    store = TableStore(spark)
    merge(store, merge_hourly_counts, *logs.where("seq <= 2"))
    merge(store, merge_hourly_counts, *logs)
    counts = store.read("hourly_counts")
    assert values(counts, "creates", "updates", "other_ops", "too_late") == [
        (1, 1, 1, 1)
    ]


def test_alerts_use_state_as_of_each_arrival(spark):
    cards = [
        update("c", 20, landed=1, credit_used=50),
        create("c", 0, landed=2, credit_used=0, monthly_limit=10),
        update("c", 30, landed=3, credit_used=60),
        update("c", 40, landed=4, credit_used=5),
        update("c", 35, landed=5, credit_used=99),
        update("c", 10, landed=6, monthly_limit=4),
    ]
    log = make_bank_logs(spark, cards=cards).cards
    store = TableStore(spark)
    merge(store, raise_limit_alerts, log.where("seq <= 2"))
    merge(store, raise_limit_alerts, log.where("seq >= 2"))
    alerts = store.read("alerts")
    assert values(alerts, "seq", "credit_used", "monthly_limit") == [
        (2, 50, 10),
        (6, 5, 4),
    ]


def test_out_of_order_batches_do_not_drop_or_duplicate_alerts(spark):
    cards = [
        create("c", 1, credit_used=20, monthly_limit=10),
        update("c", 2, credit_used=0),
        update("c", 4, credit_used=5),
        update("c", 3, credit_used=50),
    ]
    log = make_bank_logs(spark, cards=cards).cards
    store = TableStore(spark)
    merge(store, raise_limit_alerts, log.where("seq <= 3"))
    merge(store, raise_limit_alerts, log.where("seq = 4"))
    assert values(store.read("alerts"), "seq", "credit_used") == [(1, 20), (4, 50)]
