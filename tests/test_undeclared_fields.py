"""Tests that undeclared fields and folders propagate to every output type without an opt-in flag."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from chronoledger.catalog import QUERIES
from chronoledger.cli import main
from chronoledger.incremental.merging import read_merged
from chronoledger.jobs.any_domain import version_fields
from chronoledger.jobs.runner import WAREHOUSE_MODES, run_warehouse
from chronoledger.raw.typed import with_widened_types
from chronoledger.sources.store import TableStore
from chronoledger.streaming.evolving import merge_evolving
from tests.support.building import create, frame, make_raw_file, update
from tests.support.comparing import values
from tests.support.example import example_time_ms, write_example

LATER_TS = example_time_ms("02-01 00:00")


def add_file(root, folder, name, content):
    (root / folder).mkdir(parents=True, exist_ok=True)
    (root / folder / f"{name}.json").write_text(json.dumps(content))


@pytest.fixture
def root(tmp_path):
    write_example(root := tmp_path / "logs")
    add_file(
        root,
        "accounts",
        "x",
        {"id": "A1", "op": "u", "ts": LATER_TS, "set": {"name": "New"}},
    )
    add_file(
        root,
        "cards",
        "x",
        {"id": "C2", "op": "u", "ts": LATER_TS, "set": {"tier": 0.0005}},
    )
    return str(root)


@pytest.mark.parametrize("mode", WAREHOUSE_MODES)
def test_warehouse_includes_undeclared_fields(spark, root, tmp_path, mode):
    store = run_warehouse(spark, mode, root, str(tmp_path / "out"))
    for table, field, value in (("accounts", "name", "New"), ("cards", "tier", 0.0005)):
        discovery_df = store.read(f"discovery_{table}")
        replayed_df = store.read(table)
        assert values(discovery_df.where(f"ts = {LATER_TS}"), f"set_{field}") == [value]
        assert values(replayed_df.where(f"ts = {LATER_TS}"), field) == [value]


def test_queries_on_converted_logs_include_undeclared_fields(spark, root, tmp_path):
    main(["convert", root, tables_dir := str(tmp_path / "tables")])
    assert values(
        QUERIES["current_denormalized"](spark, tables_dir), "name", "card_tier"
    ) == [("New", 0.0005)]
    (state_json,) = values(
        QUERIES["current_state_json"](spark, tables_dir).where("id = 'C2'"), "data"
    )
    assert state_json.endswith('"tier":0.0005}')


@pytest.mark.parametrize(
    ("stream", "log", "table"),
    [
        ("current_accounts", "account_log", "accounts"),
        ("card_history", "card_log", "cards"),
    ],
)
def test_running_stream_picks_up_new_fields(spark, tmp_path, stream, log, table):
    (input_dir := tmp_path / "in" / f"{log}.parquet").mkdir(parents=True)
    events = [
        create("r", 1, colour="red"),
        update("r", 2, tier=2),
        update("r", 3, size=[3]),
    ]
    for seq, event in enumerate(events):
        pq.write_table(
            pa.Table.from_pylist([{"seq": seq, **event}]), input_dir / f"part {seq}"
        )
    main(
        [
            "stream",
            stream,
            str(input_dir.parent),
            str(tmp_path / "out"),
            "--files-per-batch=1",
        ]
    )
    merged_df = read_merged(TableStore(spark, str(tmp_path / "out")), table)
    assert values(merged_df.where("ts = 3"), "colour", "tier", "size") == [
        ("red", 2, [3])
    ]


def test_folders_command_processes_user_specified_folders(spark, tmp_path):
    data = {"id": "own", "n": 1, "mixed": 2, "deep": {"z": 1, "Z": {}, "gone": None}}
    changes = {"n": 0.5, "mixed": {"b": 2.0, "a": None}, "deep": {"z": 1.5}}
    add_file(tmp_path, "loans", 10, {"id": "l", "op": "u", "ts": 1, "set": changes})
    add_file(tmp_path, "loans", 9, {"id": "l", "op": "c", "ts": 1, "data": data})
    add_file(tmp_path, "quarantine", 1, {"id": "q", "ts": 1})
    add_file(tmp_path, "junk", 2, "no event")
    add_file(tmp_path, "not asked for", 3, "no event")
    folders = ["loans", "quarantine", "junk"]
    main(["folders", str(tmp_path), str(tmp_path / "out"), *folders, "--numbered"])

    store = TableStore(spark, str(tmp_path / "out"))
    assert values(store.read("current_loans"), "id", "n") == [("l", 0.5)]
    assert values(store.read("discovery_loans"), "data_n", "set_n") == [
        (None, 0.5),
        (1.0, None),
    ]
    assert values(store.read("history_quarantine"), "id") == ["q"]
    assert values(store.read("quarantine"), "folder") == ["junk"]
    assert values(
        version_fields(store), "seq", "field_name", "text_value", "number_value"
    ) == [
        (9, "deep", '{"Z":{},"z":1.0}', None),
        (9, "id", "own", None),
        (9, "mixed", "2", None),
        (9, "n", None, 1.0),
        (10, "deep", '{"z":1.5}', None),
        (10, "id", "own", None),
        (10, "mixed", '{"b":2.0}', None),
        (10, "n", None, 0.5),
    ]


def test_load_preserves_undeclared_fields_in_multi_event_files(spark, tmp_path):
    add_file(
        tmp_path / "in", "loans", "many", [{"id": "a", "set": {"x": [1]}}, {"id": "b"}]
    )
    add_file(tmp_path / "in", "loans", "none", [])
    main(["load", str(tmp_path / "in"), str(tmp_path / "out")])
    store = TableStore(spark, str(tmp_path / "out"))
    assert values(store.read("events"), "position", "`set`.x.text") == [
        (1, "[1]"),
        (2, None),
    ]
    assert values(store.read("quarantine"), "file_name", "body") == [
        ("none.json", "[]")
    ]


def test_merge_evolving_widens_types_without_rewriting_other_records(spark):
    store = TableStore(spark)
    batches = {"a": {"n": 1, "goal": {"p": []}}, "b": {"n": "x", "goal": {"p": [2]}}}
    for record_id, changes in batches.items():
        with store.update() as store_update:
            raw_file = make_raw_file({"id": record_id, "ts": 1, "set": changes})
            merge_evolving(store_update, frame(spark, "log_files", [raw_file]))
    assert store.read("cards_added").count() == 2
    assert values(with_widened_types(read_merged(store, "cards")), "n", "goal") == [
        ("1", Row(p=[])),
        ("x", Row(p=[2])),
    ]
