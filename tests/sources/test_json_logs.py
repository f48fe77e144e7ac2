"""Tests for reading and writing change logs as JSON files."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from chronoledger.domains import ACCOUNTS, SAVINGS
from chronoledger.operators.replay import current_state, history
from chronoledger.plans.history.dimensions import with_json_state
from chronoledger.raw.parsing import parse_files, get_rejected_envelopes
from chronoledger.sources.json_logs import read_json_log, read_raw_files, write_json_log
from chronoledger.sources.tables import read_log
from tests.support.comparing import assert_same_rows, values


def write_savings_folder(root, *contents):
    (root / SAVINGS.name).mkdir()
    for index, content in enumerate(contents):
        body = content if isinstance(content, str) else json.dumps(content, indent=2)
        (root / SAVINGS.name / f"{index}.json").write_text(body)
    return str(root)


def make_event(op, ts, payload):
    return {"id": "s", "op": op, "ts": ts, "data" if op == "c" else "set": payload}


@pytest.mark.parametrize("infer_schema", [False, True])
def test_json_log_round_trip(spark, odd_dir, tmp_path, infer_schema):
    log = read_log(spark, odd_dir, ACCOUNTS)
    write_json_log(log, str(tmp_path))
    assert_same_rows(
        read_json_log(spark, str(tmp_path), ACCOUNTS, infer_schema).rows, log.rows
    )


def test_compressed_json_log_round_trip(spark, odd_dir, tmp_path):
    log = read_log(spark, odd_dir, ACCOUNTS)
    write_json_log(log, str(tmp_path), "gzip")
    assert {file.suffix for file in tmp_path.rglob("part-*")} == {".gz"}
    assert_same_rows(read_json_log(spark, str(tmp_path), ACCOUNTS).rows, log.rows)


def test_replays_undeclared_fields_with_one_inferred_type_per_field(spark, tmp_path):
    root = write_savings_folder(
        tmp_path,
        make_event("c", 0, {"fee": 2.5, "goal": {"p": 1}, "id": "own", "a.b": True}),
        make_event("u", 1, {"fee": 3, "goal": {"q": 2}, "tags": ["x"]}),
    )
    log = read_json_log(spark, root, SAVINGS, infer_schema=True)
    assert values(with_json_state(history(log), log), "ts", "data") == [
        (0, '{"a.b":true,"fee":2.5,"goal":{"p":1},"payload_id":"own"}'),
        (1, '{"a.b":true,"fee":3.0,"goal":{"q":2},"payload_id":"own","tags":["x"]}'),
    ]


@pytest.mark.parametrize("op", ["c", "u"])
def test_reads_folder_with_only_creates_or_only_updates(spark, tmp_path, op):
    root = write_savings_folder(tmp_path, make_event(op, 0, {"balance": 4}))
    assert values(
        current_state(read_json_log(spark, root, SAVINGS, True)), "balance"
    ) == [4]


def test_generated_seq_orders_creates_first_and_keeps_duplicate_files(spark, tmp_path):
    update_event = make_event("u", 0, {"balance": 2})
    root = write_savings_folder(
        tmp_path,
        update_event,
        update_event,
        make_event("c", 0, {"balance": 1, "status": "x"}),
    )
    versions = history(read_json_log(spark, root, SAVINGS))
    assert values(versions, "balance", "status") == [(1, "x"), (2, "x"), (2, "x")]


# Five events with the same timestamp, each with a string that resembles a JSON object boundary.
SAME_TIMESTAMP_EVENTS = [
    make_event("u", 0, {"balance": n, "status": '\\"} {"'}) for n in range(5)
]
LAYOUTS = {
    "lines": "\r\n".join(map(json.dumps, SAME_TIMESTAMP_EVENTS)) + "\n\n",
    "array": "\ufeff " + json.dumps(SAME_TIMESTAMP_EVENTS, indent=1),
    "back to back": "".join(
        json.dumps(event, indent=1) for event in SAME_TIMESTAMP_EVENTS
    ),
}


@pytest.mark.parametrize(
    ("layout", "json_lines"),
    [*((layout, False) for layout in LAYOUTS), ("lines", True)],
)
def test_reads_all_events_in_file_order(spark, tmp_path, layout, json_lines):
    root = write_savings_folder(tmp_path, LAYOUTS[layout])
    df = read_json_log(spark, root, SAVINGS, json_lines=json_lines).rows
    actual = values(df, "seq", "`set`.balance", "`set`.status")
    assert [row[1:] for row in actual] == [
        tuple(event["set"].values()) for event in SAME_TIMESTAMP_EVENTS
    ]


@pytest.mark.parametrize(
    "text", ['{"id": "s", "set": {"bal', "{} x", "[{}] [{}]", "{}]}", "x"]
)
def test_malformed_file_raises_on_read(spark, tmp_path, text):
    # The files are corrupted on purpose.
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="MALFORMED_RECORD|Text follows"
    ):
        read_json_log(
            spark, write_savings_folder(tmp_path, text), SAVINGS
        ).rows.collect()


def test_empty_raw_file_is_quarantined(spark, tmp_path):
    root = write_savings_folder(tmp_path, make_event("u", 0, {}), "")
    (tmp_path / "odd [1] 100%").mkdir()
    (tmp_path / "odd [1] 100%" / "7 +é.json").touch()
    files = read_raw_files(spark, root, numbered=True)
    assert files.count() == 3
    assert values(
        get_rejected_envelopes(parse_files(files)), "seq", "folder", "file_name", "body"
    ) == [
        (1, SAVINGS.name, "1.json", ""),
        (7, "odd [1] 100%", "7 +é.json", ""),
    ]
