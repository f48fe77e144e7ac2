"""Replay raw events whose domains and fields are not known in advance.

The typed replay rules are applied to each top-level key. Fields are processed as rows rather than
columns, so no schema is needed, and the state is output as JSON text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import EVENT_ORDER, REPLAYABLE_FILTER
from chronoledger.domains import PRODUCTS
from chronoledger.functions.expressions import exprs, literal, only_if
from chronoledger.functions.json_text import json_member
from chronoledger.operators.frames import (
    empty_dataframe,
    union_by_name,
    with_text_bounds,
)
from chronoledger.operators.replay import validity
from chronoledger.operators.running import following, running_sum, total
from chronoledger.operators.slices import Slices
from chronoledger.raw.parsing import (
    DOCUMENT_STATE_EXPR,
    QUARANTINE_TABLE,
    folder_table_name,
    parse_and_materialize,
    get_rejected_envelopes,
)
from chronoledger.raw.schemas import collect_folders
from chronoledger.sources.scratch import scratch_scope
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_table

# A record's versions are built in blocks of this size to spread a long history across tasks.
VERSIONS_PER_BLOCK = 65_536

_RECORD_KEY = ("folder", "id")
_LINK_KEYS = tuple(product.key for product in PRODUCTS)


def _non_null_fields_expr(payload: str) -> str:
    """Build SQL that drops a payload's null fields, which are no-ops during replay."""
    return f"coalesce(map_filter({payload}, (_, field) -> field.type <> 'null'), map())"


def _merge_maps_expr(old: str, new: str) -> str:
    return f"map_zip_with({old}, {new}, (_, before, after) -> coalesce(after, before))"


def _render_field_expr(name: str, field: str) -> str:
    """Build a SQL struct of a field's ``name``, ``json`` member and, for link keys, ``link`` value."""
    is_link = (
        f"{name} IN ({', '.join(map(literal, _LINK_KEYS))}) AND {field}.type = 'string'"
    )
    link = only_if(is_link, f"{field}.text")
    return f"struct({name} AS name, {json_member(name, field)} AS json, {link} AS link)"


def _state_json_expr(fields: str) -> str:
    return f"concat('{{', array_join(sort_array({fields}).json, ','), '}}') AS data"


def _link_columns(fields: str) -> list[str]:
    return [
        f"get(filter({fields}, f -> f.name = '{key}'), 0).link AS {key}"
        for key in _LINK_KEYS
    ]


def to_partial_documents(events: DataFrame) -> DataFrame:
    """Convert each event to a partial document for its record.

    A partial document holds the first event's ``_data`` and sort key (``_first_at``), plus each
    field's latest change and its sort key (``_changes``). These rows can be merged in any order.
    """
    changes = f"transform_values({_non_null_fields_expr('`set`')}, (_, field) -> struct({EVENT_ORDER} AS at, field))"
    return events.selectExpr(
        *_RECORD_KEY,
        "ts",
        f"{EVENT_ORDER} AS _first_at",
        f"{_non_null_fields_expr('data')} AS _data",
        f"{changes} AS _changes",
    )


def merge_partial_documents(partial_docs: DataFrame) -> DataFrame:
    """Merge partial documents into one per record, using two aggregations that combine map-side."""
    record_aggs = (
        "max(ts) AS ts",
        "min(_first_at) AS _first_at",
        "min_by(_data, _first_at) AS _data",
    )
    latest_changes = (
        partial_docs.selectExpr("*", "explode_outer(_changes) AS (_name, _change)")
        .groupBy(*_RECORD_KEY, "_name")
        .agg(*exprs(*record_aggs, "max_by(_change, _change.at) AS _change"))
    )
    changes = "collect_list(struct(_name, _change)) FILTER (WHERE _name IS NOT NULL)"
    return latest_changes.groupBy(*_RECORD_KEY).agg(
        *exprs(*record_aggs, f"map_from_entries({changes}) AS _changes")
    )


def current_documents(events: DataFrame) -> DataFrame:
    """Return the latest state of each record in each folder."""
    fields = f"transform(map_entries({DOCUMENT_STATE_EXPR}), e -> {_render_field_expr('e.key', 'e.value')})"
    return (
        merge_partial_documents(to_partial_documents(events))
        .selectExpr(*_RECORD_KEY, "ts", f"{fields} AS fields")
        .selectExpr(
            *_RECORD_KEY, "ts", _state_json_expr("fields"), *_link_columns("fields")
        )
    )


def _compute_value_ranges(events: DataFrame) -> DataFrame:
    """Return each written field value with the range of record versions for which it is valid.

    Every event also emits a sentinel row with a null name that carries its version's validity bounds.
    """
    slices = Slices.measure(events, _RECORD_KEY, ["ts", "seq"])
    numbered_events = slices.scan(
        events,
        {
            "first_no": running_sum("1"),
            "versions": total("1"),
            "next_ts": following("ts"),
        },
    )
    written_fields = _merge_maps_expr(
        _non_null_fields_expr("IF(first_no = 1, data, NULL)"),
        _non_null_fields_expr("`set`"),
    )
    rendered_fields = f"transform(map_entries({written_fields}), e -> {_render_field_expr('e.key', 'e.value')})"
    field_writes = numbered_events.selectExpr(
        *_RECORD_KEY,
        "first_no",
        "versions",
        "struct(seq, ts, next_ts) AS event",
        f"explode(array_append({rendered_fields}, NULL)) AS field",
    ).selectExpr("*", "field.name")
    lead_columns = {"next_no": following("first_no")}
    ranges = slices.scan_by(field_writes, ["first_no"], lead_columns, subkeys=["name"])
    return ranges.selectExpr("*", "coalesce(next_no - 1, versions) AS last_no")


def document_history(events: DataFrame) -> DataFrame:
    """Return the state of each folder's records after every event, with validity bounds.

    A version consists of the values whose ranges include its number. Ranges are exploded only after
    the last shuffle, so work is proportional to the output and only written values are shuffled.
    """
    block_size = VERSIONS_PER_BLOCK
    blocks = f"sequence(first_no DIV {block_size}, last_no DIV {block_size})"
    first_version = f"greatest(first_no, block * {block_size})"
    last_version = f"least(last_no, (block + 1) * {block_size} - 1)"
    version_event = "max(event) FILTER (WHERE name IS NULL)"
    versions = (
        _compute_value_ranges(events)
        .selectExpr("*", f"explode({blocks}) AS block")
        .repartition(*_RECORD_KEY, "block")
        .selectExpr(
            "*", f"explode(sequence({first_version}, {last_version})) AS version_no"
        )
        .groupBy(*_RECORD_KEY, "block", "version_no")
        .agg(*exprs("collect_list(field) AS fields", f"{version_event} AS event"))
    )
    return versions.selectExpr(
        *_RECORD_KEY,
        "event.seq",
        _state_json_expr("fields"),
        *validity("event.ts", "event.next_ts"),
        *_link_columns("fields"),
    )


@scratch_scope()
def _rebuild_tables(
    files: DataFrame, store: TableStore, build: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Publish the quarantine table and, in one write, all folder tables; return the latter's union."""
    parsed = parse_and_materialize(files)
    documents = build(parsed.where(REPLAYABLE_FILTER))
    table_names = {
        folder: folder_table_name(folder) for folder in collect_folders(parsed)
    }
    with store.update(keep_others=False) as txn:
        txn.replace(QUARANTINE_TABLE, get_rejected_envelopes(parsed))
        txn.replace_each(documents, "folder", table_names)
    return union_by_name(
        [
            empty_dataframe(store.spark, documents.schema),
            *map(store.read, table_names.values()),
        ]
    )


def scd1_schemaless_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 1 table per folder, with each record's current state as JSON text."""
    files = read_table(spark, data_dir, "log_files")
    return _rebuild_tables(files, TableStore(spark, output_dir), current_documents)


def scd2_schemaless_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 table per folder, with every version of each record as JSON text."""
    files = read_table(spark, data_dir, "log_files")
    return with_text_bounds(
        _rebuild_tables(files, TableStore(spark, output_dir), document_history)
    )
