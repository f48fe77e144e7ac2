"""Registry of built-in streams."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

from chronoledger.domains import ACCOUNTS, CARDS, DOMAINS, SAVINGS
from chronoledger.incremental.current import upsert_current
from chronoledger.incremental.history import merge_history, merge_ledger
from chronoledger.sources.store import TableStore
from chronoledger.streaming.customers import (
    merge_activities,
    merge_joined_view,
    merge_link_matches,
)
from chronoledger.streaming.evolving import merge_evolving
from chronoledger.streaming.ingest import route_files
from chronoledger.streaming.monitors import merge_hourly_counts, raise_limit_alerts
from chronoledger.streaming.runner import (
    build_merge_writer,
    build_log_merge_writer,
    read_table_stream,
)

# Raw file streams: name -> batch merge function.
RAW_STREAMS = {"raw_files": route_files, "evolving_tables": merge_evolving}

# Change log streams: name -> (input domains, batch merge function).
LOG_STREAMS = {
    "current_accounts": ((ACCOUNTS,), upsert_current),
    "card_history": ((CARDS,), merge_history),
    "savings_ledger": ((SAVINGS,), merge_ledger),
    "joined_view": (DOMAINS, merge_joined_view),
    "activities": (DOMAINS, merge_activities),
    "hourly_counts": (DOMAINS, merge_hourly_counts),
    "link_matches": ((ACCOUNTS, CARDS), merge_link_matches),
    "limit_alerts": ((CARDS,), raise_limit_alerts),
}

STREAMS = (*RAW_STREAMS, *LOG_STREAMS)


def get_input_tables(stream_name: str) -> list[str]:
    """Return the tables that a stream monitors for new files."""
    if stream_name in RAW_STREAMS:
        return ["log_files"]
    return [domain.table for domain in LOG_STREAMS[stream_name][0]]


def build_stream_writer(
    stream_name: str,
    data_dir: str,
    store: TableStore,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """Build the writer for one of ``STREAMS``, merging new files in ``data_dir`` into a store."""
    streams = [
        read_table_stream(store.spark, data_dir, table, files_per_batch)
        for table in get_input_tables(stream_name)
    ]
    if stream_name in RAW_STREAMS:
        return build_merge_writer(streams[0], store, RAW_STREAMS[stream_name])
    domains, merge_fn = LOG_STREAMS[stream_name]
    return build_log_merge_writer(dict(zip(domains, streams)), store, merge_fn)
