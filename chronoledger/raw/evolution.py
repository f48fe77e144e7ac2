"""Log tables with schema evolution: columns are added and types widened as raw payloads change.

Each folder has one table, with a ``TypedField`` per payload field. Loads are append-only: each row
also stores its original payloads, from which ``with_widened_types`` derives widened columns.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from chronoledger.changelog import REPLAYABLE_FILTER
from chronoledger.functions.expressions import exprs, literal
from chronoledger.functions.times import month_of
from chronoledger.operators.frames import empty_dataframe, union_by_name
from chronoledger.operators.joins import not_among
from chronoledger.raw.parsing import parse_files, explode_payload_fields
from chronoledger.raw.schemas import COLUMN_TYPES, collect_folders, collect_fields
from chronoledger.raw.typed import TypedField, evolve_fields, with_widened_types
from chronoledger.sources.scratch import scratch_scope
from chronoledger.sources.store import TableStore, StoreTransaction
from chronoledger.sources.tables import read_table

_EVENT_COLUMNS = ("seq", "id", "op", "ts", "landed_at", "data", "set")
_LANDING_MONTH = f"string({month_of('unix_millis(landed_at)')})"
_STAGING_PARTITION_SPEC = {"month": _LANDING_MONTH, "source": "md5(folder)"}
_CATALOGUE_SCHEMA = (
    "folder string, payload string, field_name string, column_type string,"
    " added_month date, filled_rows bigint"
)


def _get_stored_fields(store: TableStore, folder: str) -> dict[str, TypedField]:
    return TypedField.all_in(store.schema(folder) if folder in store.tables else [])


def _append_events(
    txn: StoreTransaction,
    folder: str,
    events: DataFrame,
    incoming_fields: list[TypedField],
) -> None:
    fields = evolve_fields(
        _get_stored_fields(txn.store, folder), incoming_fields
    ).values()
    typed_columns = (field.stored(field.value()) for field in fields)
    txn.append(folder, events.select(*_EVENT_COLUMNS, *typed_columns))


def _find_first_seen_fields(
    events: DataFrame,
) -> dict[tuple[str, str], list[TypedField]]:
    """Group fields by the (month, folder) in which each of their JSON types first appears."""
    field_key = ("folder", "payload", "field_name")
    first_seen_df = (
        explode_payload_fields(events)
        .where("field.type <> 'null'")
        .groupBy(*field_key, "field.type")
        .agg(*exprs(f"min({_LANDING_MONTH}) AS month"))
        .groupBy(*field_key)
        .agg(*exprs("collect_list(struct(month, type)) AS types"))
    )
    first_seen_fields = defaultdict(list)
    for folder, payload, key, types in sorted(collect_fields(first_seen_df)):
        for month, json_type in types:
            shape = COLUMN_TYPES.get(json_type, StringType())
            first_seen_fields[month, folder].append(
                TypedField(key, shape, payload, added=month)
            )
    return first_seen_fields


@scratch_scope()
def load_by_month(files: DataFrame, store: TableStore) -> None:
    """Append valid events to their folders' tables, with one commit per landing month.

    Files whose ``seq`` is already stored are skipped, regardless of landing time.
    """
    if store.tables:
        loaded_seqs = union_by_name(
            store.read(folder).select("seq") for folder in store.tables
        )
        files = not_among(files, loaded_seqs, ["seq"])
    staging = TableStore(store.spark)
    with staging.update() as txn:
        events = (
            parse_files(files)
            .where(REPLAYABLE_FILTER)
            .select("folder", *_EVENT_COLUMNS)
        )
        txn.replace("events", events, _STAGING_PARTITION_SPEC)
    events = staging.read("events")
    first_seen_fields = _find_first_seen_fields(events)
    folders_by_hash = {
        hashlib.md5(folder.encode()).hexdigest(): folder
        for folder in collect_folders(events)
    }
    partitions_by_month = defaultdict(dict)
    for partition in staging.folders("events"):
        month, folder_hash = (
            segment.partition("=")[2] for segment in partition.split("/")
        )
        partitions_by_month[month][folders_by_hash[folder_hash]] = partition
    for month in sorted(partitions_by_month):
        with store.update() as txn:
            for folder, partition in partitions_by_month[month].items():
                _append_events(
                    txn,
                    folder,
                    staging.read("events", [partition]),
                    first_seen_fields[month, folder],
                )


def build_column_catalogue(store: TableStore) -> DataFrame:
    """List every stored payload column with its type, month added and non-null row count."""
    catalogues = [empty_dataframe(store.spark, _CATALOGUE_SCHEMA)]
    for folder in store.tables:
        entries = [
            f"""struct({literal(folder)} AS folder, {literal(field.payload)} AS payload,
                {literal(field.key)} AS field_name, {literal(field.column_type)} AS column_type,
                DATE {literal(field.added)} AS added_month, count({name}) AS filled_rows)"""
            for name, field in _get_stored_fields(store, folder).items()
        ]
        if entries:
            entries_expr = f"array({', '.join(entries)}) AS entries"
            column_stats = with_widened_types(store.read(folder)).agg(
                *exprs(entries_expr)
            )
            catalogues.append(column_stats.selectExpr("inline(entries)"))
    return union_by_name(catalogues)


def schema_evolution_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw events month by month with schema evolution, and return the column catalogue."""
    store = TableStore(spark, output_dir)
    load_by_month(read_table(spark, data_dir, "log_files"), store)
    return build_column_catalogue(store)
