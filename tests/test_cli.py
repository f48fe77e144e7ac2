"""Tests that the CLI dispatches to jobs, queries and streams."""

import pyarrow.parquet as pq
import pytest

from chronoledger.catalog import QUERIES
from chronoledger.cli import main
from chronoledger.sources.store import TableStore
from tests.support.building import make_arrow_table, create
from tests.support.comparing import assert_same_rows
from tests.support.example import write_example


def test_warehouse_writes_tables_and_prints_untruncated_cells(spark, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    main(["warehouse", "type1", write_example(tmp_path / "logs"), output_dir, "--show"])
    assert "ona@first.example" in capsys.readouterr().out
    main(["show", output_dir, "joined"])
    assert "ona@next.example" in capsys.readouterr().out


def test_converted_json_logs_can_be_queried_typed_and_raw(spark, tmp_path):
    root = write_example(tmp_path / "logs")
    tables_dir = str(tmp_path / "tables")
    main(["convert", root, tables_dir])
    main(["convert", root, tables_dir, "--raw"])
    typed_df = QUERIES["current_state_json"](spark, tables_dir).withColumnRenamed(
        "domain", "folder"
    )
    assert typed_df.count() == 4
    assert_same_rows(QUERIES["scd1_schemaless_job"](spark, tables_dir), typed_df)


def test_query_writes_tables_and_result(spark, odd_dir, tmp_path):
    main(["query", "unified_event_log", odd_dir, "--output", str(tmp_path)])
    assert TableStore(spark, str(tmp_path)).tables == ["events"]
    assert TableStore(spark, str(tmp_path / "results")).tables == ["unified_event_log"]


def test_stream_processes_available_data_and_stops(spark, tmp_path, capsys):
    input_dir = tmp_path / "in" / "account_log.parquet"
    input_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("account_log", [create("a", 1, name="Ona")]),
        input_dir / "1.parquet",
    )
    main(["stream", "current_accounts", str(input_dir.parent), str(tmp_path / "out")])
    main(["show", str(tmp_path / "out")])
    stdout = capsys.readouterr().out
    assert stdout.startswith("accounts\n") and "|Ona " in stdout


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "scd2_cards: Every version of every card" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", ["", "warehouse type1", "warehouse type3 logs out"]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
