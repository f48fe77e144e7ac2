"""Ingest multi-event JSON files in varying layouts without data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from chronoledger.operators.frames import union_by_name
from chronoledger.raw.bodies import ENVELOPE_TYPE, read_event_lists
from chronoledger.raw.parsing import QUARANTINE_TABLE
from chronoledger.sources.json_logs import count_raw_files, read_raw_files
from chronoledger.sources.scratch import materialize, scratch_scope
from chronoledger.sources.store import TableStore

_FILE_METADATA_COLUMNS = ("folder", "file_no", "file_name", "landed_at")


def split_files(files: DataFrame) -> DataFrame:
    """Explode files into one row per event, parsed as in ``parse_files``.

    ``position`` is the event's 1-based index in its file. A valid file contains only JSON objects
    (single-line or multiline) or one non-empty array of objects. An invalid file produces a single
    row at position 0 that retains its ``body``.
    """
    events = F.arrow_udf(read_event_lists, ArrayType(from_arrow_type(ENVELOPE_TYPE)))(
        "body"
    )
    exploded_df = files.withColumnRenamed("seq", "file_no").select(
        "*", F.posexplode_outer(events)
    )
    return exploded_df.selectExpr(
        *_FILE_METADATA_COLUMNS,
        "coalesce(pos + 1L, 0) AS position",
        "col.* EXCEPT (too_deep)",
        "IF(pos IS NULL, body, NULL) AS body",
    )


@scratch_scope()
def load_event_files(
    spark: SparkSession, root: str, output: str, numbered: bool = False
) -> TableStore:
    """Load all folders under ``root`` into the ``events`` table and quarantine invalid files.

    Nothing is published unless the loaded and quarantined file counts reconcile with the file
    system listing.
    """
    parsed_df = materialize(split_files(read_raw_files(spark, root, numbered=numbered)))
    store = TableStore(spark, output)
    with store.update() as store_txn:
        store_txn.replace("events", parsed_df.where("position > 0").drop("body"))
        store_txn.replace(
            QUARANTINE_TABLE,
            parsed_df.where("position = 0").select(*_FILE_METADATA_COLUMNS, "body"),
        )
        loaded_count = store_txn.written("events").where("position = 1").count()
        processed_count = loaded_count + store_txn.written(QUARANTINE_TABLE).count()
        source_count = count_raw_files(spark, root)
        if processed_count != source_count:
            raise RuntimeError(
                f"Found {source_count} files but loaded or quarantined {processed_count}"
            )
    return store


def get_file_lineage(store: TableStore) -> DataFrame:
    """Return each file's destination table, with one row per loaded event or quarantined file."""
    events = store.read("events").selectExpr(
        "folder",
        "file_no",
        "position",
        "'events' AS route",
        "id",
        "op",
        "ts",
        "array_size(map_keys(data)) AS data_keys",
        "array_size(map_keys(`set`)) AS set_keys",
    )
    quarantined_files = store.read(QUARANTINE_TABLE).selectExpr(
        "folder", "file_no", "0L AS position", f"'{QUARANTINE_TABLE}' AS route"
    )
    return union_by_name([events, quarantined_files])
