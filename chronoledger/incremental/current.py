"""Upsert events into a current-state (SCD Type 1) table, regardless of arrival order.

Each stored row tracks the sort key of its record's first event (``first_at``) and of each field's
latest update (``set_at``). A single event can be expressed as a partial state with the same schema.
Merging partial states is equivalent to replaying their events, so old events are never reread.

The table is hash-bucketed by id, and a batch reads only the buckets that contain its ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import EVENT_ORDER, ChangeLog
from chronoledger.domains import CARDS
from chronoledger.functions.expressions import exprs, quoted, struct_of
from chronoledger.incremental.landing import (
    LandingWindow,
    merge_pending_rows,
    with_change_type,
)
from chronoledger.incremental.merging import (
    merge_rows,
    list_merged_partitions,
    list_merged_tables,
    read_merged,
)
from chronoledger.operators.frames import union_by_name
from chronoledger.sources.scratch import materialize
from chronoledger.sources.store import (
    PartitionSpec,
    TableStore,
    StoreTransaction,
    collect_partitions,
)
from chronoledger.sources.tables import read_log

ID_BUCKETS_SETTING = "spark.chronoledger.idBuckets"
DEFAULT_ID_BUCKETS = 16

# ``last_arrival`` is the ``(landed_at, seq)`` of the record's most recently landed event.
_METADATA_COLUMNS = ("first_at", "set_at", "last_arrival")


def id_bucket_layout(store: TableStore, table_name: str) -> PartitionSpec:
    """Return the partition spec. Bucket count is fixed at first load and encoded in the paths."""
    if partitions := list_merged_partitions(store, table_name):
        bucket_col = partitions[0].partition("=")[0]
    else:
        bucket_col = f"bucket_of_{store.spark.conf.get(ID_BUCKETS_SETTING, str(DEFAULT_ID_BUCKETS))}"
    return (
        {bucket_col: f"pmod(xxhash64(id), {bucket_col.removeprefix('bucket_of_')})"}
        if bucket_col
        else {}
    )


def as_partial_states(log: ChangeLog, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Convert each event to a state row, as if it were the only event for its record."""
    changes = {name: log.given("set", name) for name in log.fields}
    set_at = {
        name: f"IF({change} IS NULL, NULL, {EVENT_ORDER})"
        for name, change in changes.items()
    }
    return log.events.selectExpr(
        "id",
        "ts",
        *(
            f"coalesce({change}, {log.given('data', name)}) AS {quoted(name)}"
            for name, change in changes.items()
        ),
        f"{EVENT_ORDER} AS first_at",
        f"{struct_of(set_at)} AS set_at",
        "struct(landed_at, seq) AS last_arrival",
        *extra_cols,
    )


def _merge_partial_states(states_df: DataFrame) -> DataFrame:
    fields = [
        name
        for name in states_df.columns
        if name not in ("id", "ts", *_METADATA_COLUMNS)
    ]
    field_aggs = (
        f"coalesce(max_by({name}, set_at.{name}), min_by({name}, first_at)) AS {name}"
        for name in map(quoted, fields)
    )
    set_at = struct_of({name: f"max(set_at.{quoted(name)})" for name in fields})
    return states_df.groupBy("id").agg(
        *exprs(
            "max(ts) AS ts",
            *field_aggs,
            "min(first_at) AS first_at",
            f"{set_at} AS set_at",
        ),
        *exprs("max(last_arrival) AS last_arrival"),
    )


def read_rows_by_id(
    store: TableStore, table_name: str, ids_df: DataFrame
) -> DataFrame | None:
    """Look up distinct ids in an id-bucketed table, or return ``None`` before its initial load."""
    if table_name not in list_merged_tables(store):
        return None
    ids_df = materialize(ids_df)
    buckets_df = read_merged(
        store,
        table_name,
        collect_partitions(ids_df, id_bucket_layout(store, table_name)),
    )
    return materialize(buckets_df.join(ids_df, "id", "left_semi"))


def upsert_current(update: StoreTransaction, new: ChangeLog) -> DataFrame | None:
    """Upsert new events into the domain's current-state table and return the replaced rows.

    The upsert is idempotent, and new fields are added as columns.
    """
    table_name = new.domain.name
    existing_df = read_rows_by_id(update.store, table_name, new.ids)
    merged_df = _merge_partial_states(
        union_by_name([as_partial_states(new), existing_df])
    )
    merge_rows(
        update,
        table_name,
        merged_df,
        existing_df,
        ["id"],
        id_bucket_layout(update.store, table_name),
    )
    return existing_df


def read_current_table(
    store: TableStore | StoreTransaction, table_name: str
) -> DataFrame:
    """Read a current-state table without metadata columns, matching ``current_state`` output."""
    return read_merged(store, table_name).drop(*_METADATA_COLUMNS)


def scd1_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 11, 1), date(2024, 12, 1)),
) -> DataFrame:
    """Upsert all card events into an SCD Type 1 table, in batches split at landing-time cutoffs.

    Return the stored table with each row's change type relative to the initial load.
    """
    log = read_log(spark, data_dir, CARDS)
    store = TableStore(spark, output_dir)

    def merge_batch(update: StoreTransaction, window: LandingWindow) -> None:
        upsert_current(update, log.where(window.new))

    for cutoff in (*cutoffs, None):
        merge_pending_rows(store, [log], merge_batch, cutoff)
    initial_store = TableStore(spark, store.root, version=1)
    return with_change_type(
        read_current_table(store, CARDS.name),
        read_current_table(initial_store, CARDS.name),
        ["id"],
    )
