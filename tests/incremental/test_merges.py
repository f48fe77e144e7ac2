"""Test that merges match a full replay, minimize I/O, are idempotent and recover from failures."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from chronoledger.domains import CARDS, SAVINGS
from chronoledger.incremental import merging
from chronoledger.incremental.current import (
    scd1_incremental_upsert,
    read_current_table,
    upsert_current,
)
from chronoledger.incremental.daily_totals import backfill_totals
from chronoledger.incremental.history import (
    merge_history,
    merge_ledger,
    read_history_table,
)
from chronoledger.incremental.landing import BackdatedRowsError, merge_pending_rows
from chronoledger.incremental.merging import read_merged
from chronoledger.incremental.repair import find_invalid_intervals, repair_history
from chronoledger.incremental.timeline import (
    refresh_timeline,
    timeline_incremental_refresh,
)
from chronoledger.operators.replay import history
from chronoledger.plans.customers.timeline import timeline_spans
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_logs
from tests.support.building import (
    make_bank_logs,
    create,
    make_change_log,
    ms,
    update,
    write_tables,
)
from tests.support.comparing import assert_same_rows, values

JAN, FEB, MAR, APR, DEC = (ms(f"2024-{month:02}-10") for month in (1, 2, 3, 4, 12))


def merge(store, merge_fn, log):
    with store.update() as txn:
        merge_fn(txn, log)


def test_late_first_event_replaces_only_initial_values(spark):
    log = make_change_log(
        spark,
        CARDS,
        create(
            "c", 10, card_id="second", credit_used=1, monthly_limit=1, status="second"
        ),
        update("c", 30, credit_used=3),
        update("c", 20, credit_used=2, monthly_limit=2),
        create("c", 5, card_id="first", credit_used=0),
    )
    store = TableStore(spark)
    merge(store, upsert_current, log.where("seq <= 2"))
    merge(store, upsert_current, log.where("seq <> 2"))
    assert read_current_table(store, "cards").collect() == [
        ("c", 30, "first", None, 3, 2, None)
    ]


def test_late_event_rewrites_only_versions_at_or_after_its_timestamp(spark):
    events = [update("s", ts, balance=i) for i, ts in enumerate((JAN, FEB, MAR, APR))]
    log = make_change_log(
        spark,
        SAVINGS,
        update("other", APR),
        *events,
        update("s", MAR + 1, status="late"),
    )
    store = TableStore(spark)
    merge(store, merge_history, log.where("seq <= 5"))
    merge(store, merge_history, log.where("seq >= 5"))
    rewritten = store.read("savings_accounts_added").where("added_in = 2")
    assert values(rewritten, "ts") == [MAR, MAR + 1, APR]
    assert_same_rows(read_history_table(store, SAVINGS.name), history(log))


def test_compaction_limits_folder_count_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(merging, "MAX_FOLDERS_PER_PARTITION", 3)
    store, stale_rows = TableStore(spark), None
    for step in range(6):
        new_rows = spark.range(step, 6, numPartitions=1).selectExpr(
            "id", f"{step} AS step"
        )
        with store.update() as txn:
            merging.merge_rows(
                txn, "t", new_rows, stale_rows, ["id"], {"half": "id DIV 3"}
            )
        assert values(read_merged(store, "t"), "step") == [
            min(n, step) for n in range(6)
        ]
        stale_rows = read_merged(store, "t").where(f"id > {step}")
    assert max(map(len, store.folders("t_added").values())) <= 2


def test_late_events_insert_update_and_delete_ledger_rows(spark):
    log = make_change_log(
        spark,
        SAVINGS,
        create("s", 0, balance=0),
        update("s", 20, balance=10),
        update("s", 40, balance=30),
        update("s", 10, balance=10),
        update("s", 30, balance=25),
    )
    store = TableStore(spark)
    merge(store, merge_ledger, log.where("seq <= 3"))
    assert values(read_merged(store, "ledger"), "ts", "amount") == [(20, 10), (40, 20)]
    merge(store, merge_ledger, log.where("seq > 3"))
    assert values(read_merged(store, "ledger"), "ts", "amount") == [
        (10, 10),
        (30, 15),
        (40, 5),
    ]


def test_landing_window_is_applied_exactly_once_despite_reruns_and_failures(
    spark, tmp_path
):
    log = make_change_log(spark, CARDS, *(update("c", ts) for ts in (JAN, FEB, MAR)))

    def append_rows(txn, window):
        txn.append("seen", log.rows.where(window.new))

    def append_then_fail(txn, window):
        append_rows(txn, window)
        raise ConnectionError

    def run_merge(merge_fn, cutoff=None):
        merge_pending_rows(TableStore(spark, str(tmp_path)), [log], merge_fn, cutoff)
        return values(TableStore(spark, str(tmp_path)).read("seen"), "ts")

    assert (
        run_merge(append_rows, date(2024, 2, 10))
        == run_merge(append_rows, date(2024, 2, 10))
        == [JAN]
    )
    with pytest.raises(ConnectionError):
        run_merge(append_then_fail)
    assert run_merge(append_rows) == run_merge(append_rows) == [JAN, FEB, MAR]


def test_cutoff_after_latest_data_does_not_skip_later_arrivals(spark, tmp_path):
    events = [create("c", MAR, credit_used=1), update("c", APR, credit_used=2)]
    for num_events in (1, 2):
        data_dir = write_tables(
            tmp_path / str(num_events), {"card_log": events[:num_events]}
        )
        current = scd1_incremental_upsert(spark, data_dir, str(tmp_path / "out"))
        assert values(current, "credit_used") == [num_events]


def test_backdated_row_in_applied_window_raises(spark):
    log = make_change_log(spark, CARDS, update("c", MAR), update("c", FEB))
    store = TableStore(spark)
    merge_pending_rows(store, [log.where("seq = 1")], lambda *_: None)
    with pytest.raises(BackdatedRowsError):
        merge_pending_rows(TableStore(spark, store.root), [log], lambda *_: None)


def test_upsert_prunes_unaffected_buckets(spark, tmp_path):
    events = [*(create(f"c{n}", 0) for n in range(50)), update("c0", 1, status="x")]
    log = make_change_log(spark, CARDS, *events)
    store = TableStore(spark, str(tmp_path))
    merge(store, upsert_current, log.where("ts = 0"))
    for file in tmp_path.rglob("*.parquet"):
        if "c0" not in pq.read_table(file)["id"].to_pylist():
            file.write_text("corrupted on purpose")
    with store.update() as txn:
        upsert_current(txn, log.where("ts = 1"))
        assert values(merging.read_newly_merged(txn, "cards"), "id", "status") == [
            ("c0", "x")
        ]


def test_new_event_for_high_volume_customer_replays_only_log_tail(spark):
    balance_updates = [update("s", JAN + 1000 * n, balance=n) for n in range(1, 200)]
    logs = make_bank_logs(
        spark,
        accounts=[update("a", JAN, savings_account_id="k"), update("quiet", JAN)],
        savings=[
            create("s", JAN, savings_account_id="k"),
            *balance_updates,
            update("s", DEC, balance=-1),
        ],
    )
    store, replay_counts = TableStore(spark), []

    def build_spy(log_tails):
        replay_counts.append([log.size for log in log_tails])
        return timeline_spans(log_tails)

    for cutoff in (date(2024, 12, 1), None):
        merge_pending_rows(
            store, logs, partial(refresh_timeline, logs, build=build_spy), cutoff
        )
    assert replay_counts == [[2, 0, 200], [1, 0, 2]]
    assert values(store.read("changes"), "new.to_second", "new.balance") == [
        (None, -1),
        (DEC // 1000, 199),
    ]


def test_backfill_rewrites_only_changed_date_partitions(spark):
    savings = [
        create("s", 0, balance=0),
        update("s", JAN, balance=5),
        update("s", MAR, balance=9),
        update("s", FEB, landed=DEC, balance=9),
    ]
    logs = make_bank_logs(spark, savings=savings)
    store = TableStore(spark)
    merge_pending_rows(store, logs, partial(backfill_totals, logs), date(2024, 12, 1))
    january_folders = store.folders("totals")["date=2024-01-10"]
    merge_pending_rows(store, logs, partial(backfill_totals, logs))
    assert store.folders("totals")["date=2024-01-10"] == january_folders
    assert sorted(store.folders("totals")) == ["date=2024-01-10", "date=2024-02-10"]
    assert values(store.read("totals"), "increases") == [4, 5]


def test_refresh_updates_account_when_card_loses_join_key(spark, tmp_path):
    tables = {
        "account_log": [
            update("a", 1000, card_id="k"),
            update("other", 1000, card_id="x"),
        ],
        "card_log": [
            create("c", 1000, card_id="k", credit_used=1),
            update("c", 2000, credit_used=2),
            update("c", 0, landed=DEC),
        ],
    }
    changes = timeline_incremental_refresh(spark, write_tables(tmp_path, tables))
    assert values(
        changes, "id", "from_second", "to_second", "credit_used", "change_type"
    ) == [
        ("a", 1, None, None, "updated"),
        ("a", 2, None, 2, "deleted"),
    ]


def test_incremental_timeline_refresh_matches_full_rebuild(spark, odd_dir):
    logs = read_logs(spark, odd_dir)
    store = TableStore(spark)
    for cutoff in (date(2024, 9, 1), date(2025, 4, 1), None):
        merge_pending_rows(store, logs, partial(refresh_timeline, logs), cutoff)
    assert_same_rows(read_merged(store, "timeline"), timeline_spans(logs))


def test_repair_fixes_end_times_and_current_flags_and_preserves_state(spark):
    expected = history(
        make_change_log(
            spark, CARDS, *(update("c", ts, status="x") for ts in (JAN, FEB, MAR))
        )
    )
    corrupted = expected.selectExpr(
        "* EXCEPT (eff_to, is_current)",
        "IF(seq = 1, NULL, eff_to) AS eff_to",
        "IF(seq = 3, 0, is_current) AS is_current",
    )
    store = TableStore(spark).publish({"cards": corrupted.select(expected.columns)})
    assert values(repair_history(store, "cards"), "seq") == [1, 3]
    assert_same_rows(store.read("cards"), expected)
    assert find_invalid_intervals(store.read("cards")).isEmpty()
