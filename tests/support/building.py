"""Builders for small test input tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chronoledger.changelog import BankLogs, ChangeLog
from chronoledger.domains import (
    ACCOUNTS,
    CARDS,
    DOMAINS,
    MONEY,
    RATE,
    SAVINGS,
    TEXT,
    Domain,
)
from chronoledger.functions.times import epoch_ms
from chronoledger.sources.tables import SCHEMAS


def ms(iso_timestamp: str) -> int:
    """Convert an ISO date or timestamp in UTC to epoch milliseconds."""
    return epoch_ms(datetime.fromisoformat(iso_timestamp))


def utc_datetime(milliseconds: float) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
        milliseconds=milliseconds
    )


def create(
    record: str | None, ts: int | None, landed: int | None = None, **data
) -> dict:
    """Build a create event. The landing time defaults to the event time."""
    return {
        "id": record,
        "op": "c",
        "ts": ts,
        "data": data,
        "landed_at": _landing_time(ts, landed),
    }


def update(
    record: str | None, ts: int | None, landed: int | None = None, **changes
) -> dict:
    """Build an update event. The landing time defaults to the event time."""
    return {
        "id": record,
        "op": "u",
        "ts": ts,
        "set": changes,
        "landed_at": _landing_time(ts, landed),
    }


def _landing_time(ts: int | None, landed: int | None) -> datetime:
    return utc_datetime((ts or 0) if landed is None else landed)


def make_raw_file(
    body: str | dict | None, folder: str = "cards", landed: int = 0
) -> dict:
    """Build a ``log_files`` row, serializing ``body`` to JSON if it is a dict."""
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "folder": folder,
        "file_name": "1.json",
        "landed_at": utc_datetime(landed),
        "body": text,
    }


def declared_fields() -> list[dict]:
    """Return the ``declared_fields`` rows matching the three domain schemas."""
    json_types = {TEXT: "string", MONEY: "integer", RATE: "number"}
    return [
        {
            "folder": domain.name,
            "field_name": name,
            "json_type": json_types[field_type],
            "in_data": name in domain.created,
            "in_set": name in domain.updated,
        }
        for domain in DOMAINS
        for name, field_type in domain.fields.items()
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table. A missing ``seq`` defaults to the row's 1-based position."""
    rows_with_seq = [{"seq": seq, **row} for seq, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(rows_with_seq, to_arrow_schema(SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_change_log(spark: SparkSession, domain: Domain, *events: dict) -> ChangeLog:
    """Build a change log from the given events."""
    return ChangeLog(domain, frame(spark, domain.table, events))


def make_bank_logs(
    spark: SparkSession,
    accounts: Iterable[dict] = (),
    cards: Iterable[dict] = (),
    savings: Iterable[dict] = (),
) -> BankLogs:
    """Build the account, card and savings change logs from the given events."""
    return BankLogs(
        make_change_log(spark, ACCOUNTS, *accounts),
        make_change_log(spark, CARDS, *cards),
        make_change_log(spark, SAVINGS, *savings),
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path.

    Omitted tables are empty, except ``declared_fields``, which defaults to the domain schemas.
    """
    folder.mkdir(parents=True, exist_ok=True)
    tables = {"declared_fields": declared_fields(), **tables}
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)
