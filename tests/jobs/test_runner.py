"""Test that jobs validate arguments, quarantine invalid rows and publish atomically."""

import json

import pytest

from chronoledger.jobs import runner, steps
from chronoledger.jobs.runner import run_job, run_warehouse
from chronoledger.sources.store import TableStore
from tests.support import building
from tests.support.comparing import values
from tests.support.example import example_time_ms, write_example


def add_card_event(root, name, **event):
    (root / "cards" / f"{name}.json").write_text(json.dumps(event))


@pytest.mark.parametrize(
    ("mode", "root"), [("type3", "logs"), ("timeline", "logs"), ("type1", "")]
)
def test_invalid_arguments_fail_before_any_write(spark, tmp_path, mode, root):
    with pytest.raises(ValueError):
        run_warehouse(spark, mode, root, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_failed_run_publishes_nothing_and_rerun_overwrites_output(
    spark, tmp_path, monkeypatch
):
    root = write_example(tmp_path / "logs")
    output_dir = str(tmp_path / "out")
    run_job(spark, "type1", root, output_dir)
    add_card_event(
        tmp_path / "logs", "new", id="C3", op="c", ts=1, data={"card_id": "c3"}
    )
    add_card_event(
        tmp_path / "logs", "timeless", id="C4", op="c", data={"card_id": "c4"}
    )

    def raise_connection_error(txn, logs):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(
            runner.JOBS, "type1", (*runner.JOBS["type1"], raise_connection_error)
        )
        run_job(spark, "type1", root, output_dir)
    assert values(TableStore(spark, output_dir).read("cards"), "id") == ["C1", "C2"]

    store = run_job(spark, "type1", root, output_dir)
    assert values(store.read("cards"), "id") == ["C1", "C2", "C3"]
    assert values(store.read("quarantine"), "domain", "reason") == [("cards", "bad_ts")]


def test_charge_after_unlinking_is_routed_to_unlinked_transactions(spark, tmp_path):
    root = write_example(tmp_path / "logs")
    charge = {"credit_used": 5}
    add_card_event(
        tmp_path / "logs",
        "stray",
        id="C1",
        op="u",
        ts=example_time_ms("01-15 09:01"),
        set=charge,
    )
    store = run_job(spark, "transactions", root, str(tmp_path / "out"))
    assert values(store.read("unlinked_transactions"), "id", "amount") == [("C1", 5)]
    assert store.read("transactions").count() == 8


def test_unmatched_versions_are_filtered_before_same_instant_join(spark, monkeypatch):
    accounts = [building.update("a", ts, card_id="k") for ts in (0, 500_000)]
    charges = [building.update("c", 1000 * n, credit_used=n) for n in range(1, 100)]
    logs = building.make_bank_logs(
        spark, accounts, [building.create("c", 0, card_id="k"), *charges]
    )
    input_counts = []
    original_join = steps.same_instant_join

    def join_spy(accounts, products, product):
        input_counts.append((accounts.count(), products.count()))
        return original_join(accounts, products, product)

    monkeypatch.setattr(steps, "same_instant_join", join_spy)
    with TableStore(spark).update() as txn:
        steps.write_type2(txn, logs)
    assert values(txn.store.read("account_cards"), "seq", "child_seq") == [(1, 1)]
    assert input_counts == [(1, 1), (0, 0)]
