"""Test the output written by log compaction and export, beyond the rows they return."""

from datetime import date

import pyarrow.parquet as pq

from chronoledger.changelog import ChangeLog
from chronoledger.definitions import get_definition_sql
from chronoledger.domains import ACCOUNTS, SAVINGS
from chronoledger.operators.replay import current_state, history
from chronoledger.plans.upkeep.rewrites import (
    compact_into_creates,
    log_retention_compaction,
    sorted_log_export,
)
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_log
from tests.support.building import ms
from tests.support.comparing import assert_same_rows, run_sql


def test_compaction_preserves_history_from_cutoff(spark, odd_dir, tmp_path):
    log_retention_compaction(spark, odd_dir, str(tmp_path), cutoff=date(2024, 10, 1))
    compacted_df = TableStore(spark, str(tmp_path)).read("log")
    cutoff_filter = f"ts >= {ms('2024-10-01')}"
    assert compacted_df.schema == SAVINGS.log_schema
    assert_same_rows(
        history(ChangeLog(SAVINGS, compacted_df)).where(cutoff_filter),
        history(read_log(spark, odd_dir, SAVINGS)).where(cutoff_filter),
    )


def test_compaction_preserves_update_only_fields(spark, odd_dir):
    log = read_log(spark, odd_dir, ACCOUNTS)
    compacted_log = ChangeLog(ACCOUNTS, compact_into_creates(log))
    assert_same_rows(current_state(compacted_log), current_state(log))


def test_sorted_export_writes_ordered_non_overlapping_files(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = sorted_log_export(session, odd_dir, str(tmp_path))
    assert_same_rows(
        result_df, run_sql(get_definition_sql("sorted_log_export"), odd_dir)
    )
    files = sorted((tmp_path / "cards").glob("*/*.parquet"))
    sort_keys = [
        [(row[name] is not None, row[name]) for name in ("id", "ts", "seq")]
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 4
    assert sort_keys == sorted(sort_keys)
