"""Tests for schema inference, saved schemas, schema evolution and schemaless replay."""

import json

import pytest
from pyspark.sql import Row

from chronoledger.raw import schemaless, schemas
from chronoledger.raw.evolution import load_by_month
from chronoledger.raw.parsing import parse_files
from chronoledger.raw.typed import with_widened_types
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_table
from tests.support.building import frame, ms, make_raw_file, write_tables
from tests.support.comparing import values

# Sanitized column names for the update fields "x.y" and "N".
DOTTED = "set_x_y_877d204e"
CAPITAL = "set_n_4366831a"


def make_update_file(ts, landed="2024-01-01", **fields):
    return make_raw_file(
        {"id": "c", "op": "u", "ts": ts, "set": fields}, landed=ms(landed)
    )


def test_infers_types_for_nested_and_conflicting_fields(spark):
    files = [
        make_update_file(1, n=1, mixed=1, goal={"a": [1]}, **{"x.y": True}),
        make_update_file(2, n=2.5, mixed="one", goal={"b": "z"}, N="capital"),
        make_raw_file("not an event"),
    ]
    view = schemas.build_inferred_view(frame(spark, "log_files", files))
    assert values(view, "ts", "set_n", "set_mixed", "set_goal", DOTTED, CAPITAL) == [
        (1, 1.0, "1", Row(a=[1], b=None), True, None),
        (2, 2.5, "one", Row(a=None, b="z"), None, "capital"),
    ]


def test_inferred_view_preserves_all_values_in_edge_case_files(spark, odd_dir):
    rows = schemas.inferred_schema_discovery(spark, odd_dir).collect()
    bodies = dict(values(read_table(spark, odd_dir, "log_files"), "seq", "body"))
    assert len(rows) > 150
    for row in rows:
        event = json.loads(bodies[row.seq])
        for payload in ("data", "set"):
            expected = (
                event[payload].values() if isinstance(event.get(payload), dict) else ()
            )
            actual = (
                value
                for name, value in row.asDict().items()
                if name.startswith(payload)
            )
            assert sum(v is not None for v in actual) == sum(
                v is not None for v in expected
            )


def test_saved_schema_reads_json_without_inference(spark, tmp_path):
    files = [make_update_file(1, n=1), make_update_file(2, n=2.5, on=True)]
    output_dir = str(tmp_path / "out")
    schemas.json_schema_inference(
        spark, write_tables(tmp_path, {"log_files": files}), output_dir
    )
    schema = schemas.load_saved_schema(TableStore(spark, output_dir), "cards")
    (tmp_path / "event.json").write_text(files[0]["body"])
    df = spark.read.schema(schema).json(str(tmp_path / "event.json"))
    assert values(df, "`set`") == [Row(n=1.0, on=None)]


def test_exceeding_field_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(schemas, "MAX_LISTED_FIELDS", 3)
    with pytest.raises(ValueError, match="schemaless"):
        schemas.collect_fields(spark.range(4))


def test_adds_and_widens_columns_without_rewrite_or_data_loss(spark):
    int_beyond_double_precision = 2**53 + 1
    files = [
        make_update_file(1, "2024-01-31", n=int_beyond_double_precision),
        make_update_file(2, "2024-02-01", **{"x.y": True}),
        make_update_file(3, "2024-02-02", n=0.5),
        make_update_file(4, "2024-04-01", n="many"),
    ]
    store = TableStore(spark)
    load_by_month(frame(spark, "log_files", files[:2]), store)
    assert values(store.read("cards"), "set_n", DOTTED) == [
        (None, True),
        (int_beyond_double_precision, None),
    ]
    initial_folders = store.folders("cards")[""]
    assert len(initial_folders) == 2
    load_by_month(frame(spark, "log_files", files), store)
    cards = with_widened_types(store.read("cards"))
    assert values(cards, "set_n") == [
        None,
        "0.5",
        str(int_beyond_double_precision),
        "many",
    ]
    assert store.folders("cards")[""][:2] == initial_folders


def test_loads_new_files_that_landed_at_or_before_last_load(spark):
    files = [
        make_update_file(1, "2024-03-01", n=1),
        make_update_file(2, "2024-03-01", n=2),
        make_update_file(3, "2024-02-01"),
    ]
    store = TableStore(spark)
    for batch in (files[:1], files, files):
        load_by_month(frame(spark, "log_files", batch), store)
    assert values(store.read("cards"), "ts") == [1, 2, 3]


@pytest.mark.parametrize(
    "job", [schemaless.scd1_schemaless_job, schemaless.scd2_schemaless_job]
)
def test_single_write_creates_one_table_per_folder(spark, tmp_path, job):
    table_by_folder = {
        "cards": "cards",
        "stray/ü": "stray/ü",
        "quarantine": "quarantine_",
    }
    files = [make_raw_file({"id": name, "ts": 1}, name) for name in table_by_folder] + [
        make_raw_file("no event")
    ]
    job(spark, write_tables(tmp_path, {"log_files": files}), str(tmp_path / "out"))
    store = TableStore(spark, str(tmp_path / "out"))
    assert {
        name: values(store.read(table), "id") for name, table in table_by_folder.items()
    } == {name: [name] for name in table_by_folder}
    assert values(store.read("quarantine"), "body") == ["no event"]
    assert (
        len(
            {
                store.folders(table)[""][0].rpartition("/")[0]
                for table in table_by_folder.values()
            }
        )
        == 1
    )


def test_schemaless_values_are_forward_filled_verbatim_across_blocks(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(schemaless, "VERSIONS_PER_BLOCK", 4)
    first_file = make_raw_file(
        '{"id": "c", "ts": 0, "data": {"z": {"b": 1.50, "a": 1e3}, "gone": null}}'
    )
    files = frame(
        spark_at_scale,
        "log_files",
        [first_file, *(make_update_file(n, n=n) for n in range(1, 14))],
    )
    assert values(schemaless.document_history(parse_files(files)), "seq", "data") == [
        (1, '{"z":{"b":1.50,"a":1e3}}'),
        *((n + 1, f'{{"n":{n},"z":{{"b":1.50,"a":1e3}}}}') for n in range(1, 14)),
    ]
