"""Build a warehouse from arbitrary folders of JSON events, without a predefined schema.

Each folder's schema is inferred from its files. Its events are then converted to a standard typed
change log and replayed like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.changelog import REPLAYABLE_FILTER, ChangeLog
from chronoledger.domains import PAYLOADS, Domain
from chronoledger.operators.frames import (
    empty_dataframe,
    union_by_name,
    with_text_bounds,
)
from chronoledger.operators.replay import current_state, history
from chronoledger.plans.upkeep.discovery import flatten_log
from chronoledger.raw.parsing import (
    QUARANTINE_TABLE,
    parse_and_materialize,
    get_rejected_envelopes,
)
from chronoledger.raw.schemas import infer_field_shapes
from chronoledger.raw.typed import FIELD_VALUE_SCHEMA, TypedField, unpivot_fields
from chronoledger.sources.json_logs import read_raw_files
from chronoledger.sources.scratch import scratch_scope
from chronoledger.sources.store import TableStore

_VERSION_COLUMNS = ("id", "seq", "eff_from", "eff_to", "is_current")
_VERSION_FIELDS_SCHEMA = (
    "folder string, id string, seq bigint, eff_from timestamp, eff_to timestamp, is_current int, "
    + FIELD_VALUE_SCHEMA
)


def _typed_log(
    events: DataFrame, folder: str, fields: Sequence[TypedField]
) -> ChangeLog:
    """Convert a folder's parsed events to a change log with all ``fields`` in both payloads."""

    def cast_payload(payload: str) -> Column:
        values = F.struct(*(field.value(payload).alias(field.name) for field in fields))
        return F.when(F.col(payload).isNotNull(), values).alias(payload)

    domain = Domain(
        folder, table=folder, key="id", fields={}, created=(), updated=(), prefix=""
    )
    folder_events = events.where(F.col("folder") == folder)
    return ChangeLog(
        domain,
        folder_events.select("seq", "id", "op", "ts", *map(cast_payload, PAYLOADS)),
    )


@scratch_scope()
def run_any_domain(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    output: str,
    numbered: bool = False,
) -> TableStore:
    """Publish ``discovery_FOLDER``, ``current_FOLDER`` and ``history_FOLDER`` for each folder.

    Every payload field is a typed column in all three. Files that do not contain exactly one event
    go to ``quarantine``. If ``numbered`` is set, the numbers in file names break timestamp ties.
    """
    parsed = parse_and_materialize(
        read_raw_files(spark, root, folders, numbered), tidy=True
    )
    events = parsed.where(REPLAYABLE_FILTER)
    shapes = infer_field_shapes(events, "folder")
    store = TableStore(spark, output)
    with store.update(keep_others=False) as txn:
        txn.replace(QUARANTINE_TABLE, get_rejected_envelopes(parsed))
        for folder in folders:
            fields = [TypedField(key, shape) for key, shape in shapes[folder].items()]
            log = _typed_log(events, folder, fields)
            stored_columns = {
                field.name: field.stored(F.col(field.name)) for field in fields
            }
            txn.replace(f"discovery_{folder}", flatten_log(log))
            for kind, states in (
                ("current", current_state(log)),
                ("history", history(log)),
            ):
                columns = (stored_columns.get(name, name) for name in states.columns)
                txn.replace(f"{kind}_{folder}", states.select(*columns))
    return store


def version_fields(store: TableStore) -> DataFrame:
    """Unpivot and union all published histories into one row per version and non-null field."""
    unpivoted_dfs = [empty_dataframe(store.spark, _VERSION_FIELDS_SCHEMA)]
    for table in store.tables:
        kind, _, folder = table.partition("_")
        if kind == "history":
            fields = TypedField.all_in(store.schema(table)).values()
            values = unpivot_fields(store.read(table), fields, *_VERSION_COLUMNS)
            unpivoted_dfs.append(values.withColumn("folder", F.lit(folder)))
    return with_text_bounds(union_by_name(unpivoted_dfs))
