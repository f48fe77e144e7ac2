"""Typed current tables from raw files, with schema evolution for new folders, fields and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from chronoledger.changelog import REPLAYABLE_FILTER
from chronoledger.concurrency import in_parallel
from chronoledger.incremental.current import id_bucket_layout, read_rows_by_id
from chronoledger.incremental.merging import merge_rows, list_merged_tables, read_merged
from chronoledger.operators.frames import empty_dataframe, union_by_name
from chronoledger.raw.parsing import (
    QUARANTINE_TABLE,
    parse_and_materialize,
    get_rejected_envelopes,
)
from chronoledger.raw.schemaless import to_partial_documents, merge_partial_documents
from chronoledger.raw.schemas import infer_field_shapes, collect_folders
from chronoledger.raw.typed import (
    FIELD_VALUE_SCHEMA,
    TypedField,
    evolve_fields,
    unpivot_fields,
    with_widened_types,
)
from chronoledger.sources.store import TableStore, StoreTransaction


def _get_stored_fields(store: TableStore, folder: str) -> dict[str, TypedField]:
    if folder not in list_merged_tables(store):
        return {}
    return TypedField.all_in(read_merged(store, folder, partitions=()).schema)


def _upsert(
    update: StoreTransaction,
    folder: str,
    events: DataFrame,
    shapes: dict[str, DataType],
) -> None:
    store = update.store
    partial_docs = to_partial_documents(events.where(F.col("folder") == folder))
    inferred_fields = (TypedField(key, shape) for key, shape in shapes.items())
    fields = evolve_fields(_get_stored_fields(store, folder), inferred_fields).values()
    outdated = read_rows_by_id(store, folder, partial_docs.select("id").distinct())
    if outdated is not None:
        partial_docs = union_by_name(
            [
                partial_docs,
                outdated.withColumn("folder", F.lit(folder)).select(
                    partial_docs.columns
                ),
            ]
        )
    typed_columns = (field.stored(field.value()) for field in fields)
    merged = (
        merge_partial_documents(partial_docs).drop("folder").select("*", *typed_columns)
    )
    merge_rows(
        update, folder, merged, outdated, ["id"], id_bucket_layout(store, folder)
    )


def merge_evolving(update: StoreTransaction, files: DataFrame) -> None:
    """Upsert a batch of raw files into one merged table per folder, quarantining rejected files.

    Files may arrive in any order. Each new field adds a typed column to its table. Apply
    ``with_widened_types`` when reading these tables.
    """
    parsed = parse_and_materialize(files, tidy=True)
    events = parsed.where(REPLAYABLE_FILTER)
    shapes = infer_field_shapes(events, "folder")
    update.append(QUARANTINE_TABLE, get_rejected_envelopes(parsed))
    in_parallel(
        update.store.spark,
        lambda folder: _upsert(update, folder, events, shapes[folder]),
        collect_folders(events),
    )


def read_current_fields(store: TableStore) -> DataFrame:
    """Unpivot and union all current tables, returning one row per record and non-null field."""
    field_dfs = [
        empty_dataframe(
            store.spark, f"folder string, id string, ts bigint, {FIELD_VALUE_SCHEMA}"
        )
    ]
    for folder in list_merged_tables(store):
        fields = _get_stored_fields(store, folder).values()
        unpivoted = unpivot_fields(
            with_widened_types(read_merged(store, folder)), fields, "id", "ts"
        )
        field_dfs.append(unpivoted.withColumn("folder", F.lit(folder)))
    return union_by_name(field_dfs)
