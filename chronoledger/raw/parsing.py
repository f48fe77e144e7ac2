"""Parse raw event files without a predefined schema, tolerating malformed input."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chronoledger.changelog import REPLAYABLE_FILTER
from chronoledger.raw.bodies import ENVELOPE_TYPE, parse_bodies
from chronoledger.sources.scratch import materialize

FILE_COLUMNS = ("seq", "folder", "file_name", "landed_at", "body")
QUARANTINE_TABLE = "quarantine"

# A record's current parsed fields: its initial data, overwritten by each field's latest change.
DOCUMENT_STATE_EXPR = (
    "map_zip_with(_data, _changes, (_, old, new) -> coalesce(new.field, old))"
)

# The reason a parsed file is not a valid event, or null if it is valid.
ENVELOPE_ERROR_EXPR = """CASE WHEN too_deep THEN 'too_deep'
                         WHEN NOT is_object THEN 'malformed'
                         WHEN id IS NULL THEN 'bad_id'
                         WHEN ts IS NULL THEN 'bad_ts' END"""


def parse_files(files: DataFrame, tidy: bool = False) -> DataFrame:
    """Parse each file's body into envelope columns. Missing or mistyped values become null.

    ``is_object`` is true if the body is exactly one JSON object. ``id`` and ``op`` are strings and
    ``ts`` is an integer. ``data`` and ``set`` map each top-level key to ``struct<type, text>``:
    ``type`` is the JSON type, distinguishing integers from other numbers, and ``text`` is the
    content of a string or the JSON of any other value. With ``tidy``, that JSON is normalized by
    sorting keys and dropping null-valued keys.
    """

    def parse_batch(bodies: pa.Array) -> pa.Array:
        return parse_bodies(bodies, tidy)

    envelope = F.arrow_udf(parse_batch, from_arrow_type(ENVELOPE_TYPE))("body")
    # The explode blocks predicate pushdown, which would re-run the UDF for downstream filters.
    parsed = files.select("*", F.explode(F.array(envelope)).alias("_envelope"))
    is_object = "_envelope IS NOT NULL AND _envelope.too_deep IS NULL AS is_object"
    return parsed.selectExpr(*FILE_COLUMNS, is_object, "_envelope.*")


def parse_and_materialize(files: DataFrame, tidy: bool = False) -> DataFrame:
    """Materialize ``parse_files`` to a scratch table, keeping ``body`` only for invalid events."""
    body = f"IF({REPLAYABLE_FILTER}, NULL, body) AS body"
    return materialize(parse_files(files, tidy).selectExpr("* EXCEPT (body)", body))


def folder_table_name(folder: str) -> str:
    """Return a folder's table name, appending ``_`` if needed to avoid the quarantine table name."""
    return f"{folder}_" if folder.rstrip("_") == QUARANTINE_TABLE else folder


def get_rejected_envelopes(parsed: DataFrame) -> DataFrame:
    """Return the files with invalid envelopes, unmodified, with a rejection ``reason``."""
    validated = parsed.selectExpr(*FILE_COLUMNS, f"{ENVELOPE_ERROR_EXPR} AS reason")
    return validated.where("reason IS NOT NULL")


def explode_payload_fields(parsed: DataFrame) -> DataFrame:
    """Explode to one row per file, ``payload`` and top-level ``field_name``.

    The value is in ``field``. A missing or empty payload yields one row with a null ``field_name``.
    """
    payloads = "explode(map('data', data, 'set', `set`)) AS (payload, _fields)"
    fields = "explode_outer(_fields) AS (field_name, field)"
    return parsed.selectExpr("*", payloads).selectExpr("* EXCEPT (_fields)", fields)
