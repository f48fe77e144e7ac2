"""Deduplicate redelivered events across any number of batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chronoledger.functions.expressions import exprs
from chronoledger.functions.times import month_number
from chronoledger.incremental.merging import (
    read_newly_merged,
    merge_rows,
    list_merged_tables,
    read_merged,
)
from chronoledger.incremental.tails import end_month_layout
from chronoledger.operators.frames import union_by_name
from chronoledger.operators.joins import not_among, prefilter_by_keys
from chronoledger.sources.scratch import materialize
from chronoledger.sources.store import StoreTransaction, collect_partitions

RECEIVED_TABLE = "received"


def _filter_unseen_events(events: DataFrame, received: DataFrame) -> DataFrame:
    month_expr = f"{month_number('ts')} AS _month"
    keys = ["domain", "seq", "ts"]
    max_ts_by_month = received.groupBy(*exprs("domain", month_expr)).agg(
        *exprs("max(ts) AS _newest")
    )
    with_max_ts = events.selectExpr("*", month_expr).join(
        materialize(max_ts_by_month).hint("broadcast"), ["domain", "_month"], "left"
    )
    newer_events = with_max_ts.where("(ts <= _newest) IS NOT TRUE").select(
        *events.columns
    )
    possible_duplicates = materialize(
        with_max_ts.where("ts <= _newest").select(*events.columns)
    )
    return union_by_name(
        [
            newer_events,
            not_among(
                possible_duplicates,
                prefilter_by_keys(received, possible_duplicates, keys),
                keys,
            ),
        ]
    )


def deduplicate_deliveries(update: StoreTransaction, events: DataFrame) -> DataFrame:
    """Insert previously unseen events into the merged table ``received`` and return only those.

    Requires the columns ``domain, seq, ts``. A duplicate has the same timestamp as its original, so
    only the batch's month partitions are scanned, and only events at or before their month's
    latest stored timestamp are checked.
    """
    layout = end_month_layout("ts")
    if RECEIVED_TABLE in list_merged_tables(update.store):
        received = read_merged(
            update.store, RECEIVED_TABLE, collect_partitions(events, layout)
        )
        events = _filter_unseen_events(events, received)
    merge_rows(
        update, RECEIVED_TABLE, events.distinct(), layout=layout, rebalance=False
    )
    return read_newly_merged(update, RECEIVED_TABLE)
