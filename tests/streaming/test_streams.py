"""Tests that streaming results converge to batch results regardless of arrival order."""

from random import Random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from chronoledger.definitions import with_dependencies
from chronoledger.incremental.merging import list_merged_tables, read_merged
from chronoledger.operators.frames import with_text_bounds
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_logs
from chronoledger.streaming.customers import publish_owners
from chronoledger.streaming.evolving import read_current_fields
from chronoledger.streaming.monitors import raise_limit_alerts
from chronoledger.streaming.streams import get_input_tables, build_stream_writer
from tests.support.ahead import precompute_cases
from tests.support.comparing import assert_same_rows, run_sql, values
from tests.support.plain_replay import reference_typed_versions

NUM_BATCHES = 3

# Stream name -> (output table to check, SQL for its expected final contents).
EXPECTED = {
    "joined_view": ("joined", "SELECT * FROM current_denormalized"),
    "activities": (
        "activities",
        "SELECT * EXCLUDE (domains, kind) FROM activities_within_minute",
    ),
    "current_accounts": ("accounts", "SELECT * FROM scd1_accounts"),
    "card_history": ("cards", "SELECT * FROM scd2_cards"),
    "savings_ledger": (
        "ledger",
        "SELECT seq, amount FROM value_transactions WHERE domain = 'savings_accounts'",
    ),
    "hourly_counts": (
        "too_late",
        "SELECT domain, seq FROM log_events WHERE epoch_us(landed_at) // 1000 - ts > 86400000",
    ),
    "link_matches": (
        "matches",
        """SELECT c.seq AS card_seq, a.seq AS account_seq FROM log_events c LEFT JOIN log_events a
           ON a.set_card_id = c.data_card_id AND abs(a.ts - c.ts) <= 60000
           WHERE c.op = 'c' AND c.data_card_id <> ''""",
    ),
    "raw_files": (
        "dead_letter",
        "SELECT seq, body FROM parsed_files WHERE id IS NULL OR ts IS NULL",
    ),
}


def split_into_random_files(source_dir, target_dir, table_name):
    """Shuffle a table's rows and split them into ``NUM_BATCHES`` Parquet files."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    indices = Random(0).sample(range(table.num_rows), table.num_rows)
    (target_dir / f"{table_name}.parquet").mkdir(parents=True)
    for batch in range(NUM_BATCHES):
        pq.write_table(
            table.take(indices[batch::NUM_BATCHES]),
            target_dir / f"{table_name}.parquet" / f"{batch}",
        )


@pytest.fixture(scope="module")
def stores(request, spark_at_scale, odd_dir, tmp_path_factory):
    input_root = tmp_path_factory.mktemp("inboxes")

    def run_stream(stream):
        for table in get_input_tables(stream):
            split_into_random_files(odd_dir, input_root / stream, table)
        store = TableStore(spark_at_scale)
        if stream == "activities":
            publish_owners(store, read_logs(spark_at_scale, odd_dir))
        writer = build_stream_writer(
            stream, str(input_root / stream), store, files_per_batch=1
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return store

    yield from precompute_cases(request, run_stream)


@pytest.mark.parametrize("stream", EXPECTED)
def test_stream_matches_batch_result(request, stores, odd_dir, stream):
    store, (table, sql) = stores[request.node.nodeid].result(), EXPECTED[stream]
    expected = run_sql(with_dependencies(sql), odd_dir)
    assert store.last_batch == NUM_BATCHES - 1
    df = (
        read_merged(store, table)
        if table in list_merged_tables(store)
        else store.read(table)
    )
    assert_same_rows(with_text_bounds(df).select(expected.column_names), expected)


@pytest.mark.parametrize("stream", ["limit_alerts"])
def test_shuffled_batches_raise_each_single_batch_alert_exactly_once(
    request, stores, odd_dir, stream
):
    stream_store = stores[request.node.nodeid].result()
    with (batch_store := TableStore(stream_store.spark)).update() as txn:
        raise_limit_alerts(txn, read_logs(stream_store.spark, odd_dir).cards)
    actual, expected = (
        values(store.read("alerts"), "seq") for store in (stream_store, batch_store)
    )
    assert expected and set(expected) <= set(actual)
    assert len(actual) == len(set(actual))


@pytest.mark.parametrize("stream", ["evolving_tables"])
def test_evolving_tables_contain_latest_state_per_record(
    request, stores, odd_dir, stream
):
    fields = read_current_fields(stores[request.node.nodeid].result())
    expected = reference_typed_versions(odd_dir).filter(pc.field("is_current") == 1)
    assert_same_rows(fields, expected.select(fields.columns))
