"""Route raw event files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chronoledger.changelog import REPLAYABLE_FILTER
from chronoledger.domains import PAYLOADS
from chronoledger.functions.expressions import quoted
from chronoledger.functions.json_text import json_object
from chronoledger.raw.parsing import parse_and_materialize, get_rejected_envelopes
from chronoledger.sources.store import StoreTransaction


def route_files(update: StoreTransaction, files: DataFrame) -> None:
    """Append valid files to ``events`` and rejected files, unmodified, to ``dead_letter``.

    Event payloads are stored as JSON strings.
    """
    parsed = parse_and_materialize(files)
    events = parsed.where(REPLAYABLE_FILTER).selectExpr(
        "seq",
        "folder",
        "file_name",
        "landed_at",
        "id",
        "op",
        "ts",
        *(f"{json_object(quoted(name))} AS {name}_json" for name in PAYLOADS),
    )
    update.append("events", events)
    update.append("dead_letter", get_rejected_envelopes(parsed))
