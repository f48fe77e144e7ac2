"""Jobs that publish unified, sorted, deduplicated or compacted versions of the logs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import EVENT_KEY, EVENT_ORDER, ChangeLog
from chronoledger.domains import PAYLOADS, SAVINGS
from chronoledger.functions.expressions import exprs, only_if, struct_of
from chronoledger.functions.json_text import compact_json
from chronoledger.functions.times import epoch_ms
from chronoledger.operators.frames import union_domains, union_by_name
from chronoledger.operators.joins import skew_join
from chronoledger.operators.replay import final_value
from chronoledger.sources.scratch import materialize
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_log, read_logs


def with_json_payloads(log: ChangeLog) -> DataFrame:
    """Return distinct log rows with both payloads serialized as JSON. Null payloads stay null."""
    payload_exprs = (
        only_if(
            f"`{payload}` IS NOT NULL",
            compact_json(
                {n: log.given(payload, n) for n in log.payloads[payload]}, log.doubles
            ),
        )
        + f" AS {payload}_json"
        for payload in PAYLOADS
    )
    return log.rows.selectExpr("seq", "id", "op", "ts", *payload_exprs).distinct()


def deduplicate_resends(log: ChangeLog) -> DataFrame:
    """Deduplicate resent events, keeping the lowest sequence number and earliest landing time.

    ``copies`` counts an event's deliveries and ``sends`` counts its distinct sequence numbers.
    """
    dedup_keys = ["id", "op", "ts", "data", "set"]
    return log.rows.groupBy(*dedup_keys).agg(
        *exprs(
            "min(seq) AS seq",
            "min(landed_at) AS landed_at",
            "count(*) AS copies",
            "count(DISTINCT seq) AS sends",
        )
    )


def compact_into_creates(log: ChangeLog) -> DataFrame:
    """Compact each record's events into one create with the last event's ``ts`` and ``seq``."""
    data_expr = struct_of(
        {name: final_value(log, name) for name in log.payloads["data"]}
    )
    set_expr = "NULL"
    if set(log.payloads["set"]) - set(log.payloads["data"]):
        # Preserve update-only fields, such as an account's links, in the ``set`` payload.
        set_expr = struct_of(
            {name: final_value(log, name) for name in log.payloads["set"]}
        )
    creates = log.events.groupBy("id").agg(
        *exprs(
            f"max({EVENT_ORDER}).seq AS seq",
            "'c' AS op",
            "max(ts) AS ts",
            f"{data_expr} AS data",
            f"{set_expr} AS `set`",
            "max(landed_at) AS landed_at",
        )
    )
    return creates.to(log.rows.schema)


def _assign_row_numbers(sorted_df: DataFrame) -> DataFrame:
    """Assign global row numbers to data read from sorted, non-overlapping files.

    Each number is the row count of earlier files plus the row's position in its own file. The
    window processes only one row per file, and the events are not sorted again.
    """
    indexed_df = sorted_df.selectExpr(
        "seq",
        "id",
        "op",
        "ts",
        "_metadata.file_name AS file",
        "_metadata.row_index AS place",
    )
    file_stats = indexed_df.groupBy("file").agg(
        *exprs(
            "count(*) AS rows",
            "min(struct(id, ts, seq)) FILTER (WHERE place = 0) AS head",
        )
    )
    offsets = file_stats.selectExpr(
        "file", "sum(rows) OVER (ORDER BY head) - rows AS rows_before"
    )
    return skew_join(indexed_df, materialize(offsets), ["file"]).selectExpr(
        "rows_before + place + 1 AS row_no", "seq", "id", "op", "ts"
    )


def unified_event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the events of all domains as one ``events`` table with JSON string payloads."""
    logs = read_logs(spark, data_dir)
    events = union_domains({log.domain.name: with_json_payloads(log) for log in logs})
    return TableStore(spark, output_dir).publish({"events": events}).read("events")


def sorted_log_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each log globally sorted by id and time, and return its rows with row numbers."""
    tables = {
        log.domain.name: log.rows.distinct().orderBy(*EVENT_KEY)
        for log in read_logs(spark, data_dir)
    }
    store = TableStore(spark, output_dir).publish(tables)
    return union_domains(
        {name: _assign_row_numbers(store.read(name)) for name in tables}
    )


def resent_event_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated logs and return delivery counts per event."""
    tables = {
        log.domain.name: deduplicate_resends(log) for log in read_logs(spark, data_dir)
    }
    store = TableStore(spark, output_dir).publish(tables)
    columns = (
        "seq",
        "id",
        "op",
        "ts",
        "copies",
        "sends",
        "landed_at AS first_landed_at",
    )
    return union_domains(
        {name: store.read(name).selectExpr(*columns) for name in tables}
    )


def log_retention_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date | datetime = date(2024, 7, 1),
) -> DataFrame:
    """Compact each savings record's events before ``cutoff`` into a single create event.

    Publish ``log``, which replays to the same states as the original, and ``archive``, which holds
    the replaced events. Return the compacted log with the number of events each row replaces.
    """
    log = read_log(spark, data_dir, SAVINGS)
    before_cutoff = f"ts < {epoch_ms(cutoff)}"
    recent_events = log.events.where(f"NOT {before_cutoff}").distinct()
    compacted_df = union_by_name(
        [recent_events, compact_into_creates(log.where(before_cutoff))]
    )
    store = TableStore(spark, output_dir)
    store.publish(
        {"log": compacted_df, "archive": log.events.where(before_cutoff).distinct()}
    )
    archived_counts = (
        store.read("archive")
        .groupBy("id")
        .agg(*exprs(f"max({EVENT_ORDER}).seq AS seq", "count(*) AS folded"))
    )
    return (
        store.read("log")
        .join(archived_counts, ["seq", "id"], "left")
        .selectExpr(
            "seq",
            "id",
            "op",
            "ts",
            *(f"data.{name} AS data_{name}" for name in SAVINGS.fields),
            *(f"`set`.{name} AS set_{name}" for name in SAVINGS.updated),
            "coalesce(folded, 0) AS folded",
        )
    )
