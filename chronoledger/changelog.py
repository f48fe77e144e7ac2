"""Change log wrapper around a DataFrame of one domain's create and update events."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from chronoledger.domains import PAYLOADS, RATE, Domain
from chronoledger.functions.expressions import quoted
from chronoledger.operators.frames import union_by_name
from chronoledger.operators.joins import filter_by_keys
from chronoledger.operators.slices import Slices
from chronoledger.sources.scratch import materialize

# Replay requires both a record id and an event timestamp.
REPLAYABLE_FILTER = "id IS NOT NULL AND ts IS NOT NULL"

# Sort key for a record's events. Rows with the same id and sort key are duplicates.
EVENT_ORDER = "struct(ts, seq)"
EVENT_KEY = ["id", "ts", "seq"]

# Columns added by replay and merges. Payload fields must not use these names.
RESERVED_NAMES = frozenset(
    {
        "id",
        "seq",
        "ts",
        "next_ts",
        "data",
        "set",
        "old",
        "eff_from",
        "eff_to",
        "is_current",
    }
    | {"first_at", "set_at", "last_arrival", "added_in"}
)


class ChangeLog:
    """One domain's change events, with columns ``seq, id, op, ts, data, set, landed_at``.

    ``ts`` is in epoch milliseconds and ``seq`` is the tiebreaker. Payload fields come from the
    DataFrame schema, so a log may contain fields that its domain does not declare.
    """

    def __init__(self, domain: Domain, rows: DataFrame):
        self.domain = domain
        self.rows = rows

    @cached_property
    def payloads(self) -> dict[str, list[str]]:
        """The field names of the ``data`` and ``set`` structs."""
        return {name: self.rows.schema[name].dataType.fieldNames() for name in PAYLOADS}

    @cached_property
    def fields(self) -> list[str]:
        """The payload field names: declared fields first, then undeclared ones sorted by name."""
        present = {name for names in self.payloads.values() for name in names}
        declared = [name for name in self.domain.fields if name in present]
        return [*declared, *sorted(present - set(declared))]

    @cached_property
    def doubles(self) -> set[str]:
        """The names of the double-typed payload fields."""
        fields = (
            field for name in PAYLOADS for field in self.rows.schema[name].dataType
        )
        return {field.name for field in fields if field.dataType == RATE}

    def given(self, payload: str, field: str) -> str:
        """Return the SQL expression for a payload field, or ``NULL`` if the struct lacks it."""
        return (
            f"`{payload}`.{quoted(field)}"
            if field in self.payloads[payload]
            else "NULL"
        )

    @cached_property
    def events(self) -> DataFrame:
        """The replayable rows. Redelivered events are not deduplicated."""
        return self.rows.where(REPLAYABLE_FILTER)

    @cached_property
    def rejects(self) -> DataFrame:
        """The rows that cannot be replayed because ``id`` or ``ts`` is null."""
        return self.rows.where(f"NOT ({REPLAYABLE_FILTER})")

    @cached_property
    def ids(self) -> DataFrame:
        """The distinct ``id`` values of the replayable events."""
        return self.events.selectExpr("id").distinct()

    @cached_property
    def size(self) -> int:
        """The row count, computed on first access."""
        return self.rows.count()

    def sample(self, fraction: float) -> DataFrame:
        """Sample the events with a fixed seed for reproducibility."""
        return self.events.sample(fraction, seed=0)

    @cached_property
    def slices(self) -> Slices:
        """The slices that split skewed ids for ordered processing, estimated on first access."""
        spark = self.rows.sparkSession
        return Slices.estimate(spark, self.size, self.sample, ["id"], ["ts", "seq"])

    def where(self, condition: str) -> ChangeLog:
        """Filter the log by a SQL condition."""
        return ChangeLog(self.domain, self.rows.where(condition))

    def only(self, ids_df: DataFrame) -> ChangeLog:
        """Return a materialized log of the events whose ``id`` appears in ``ids_df``."""
        return ChangeLog(
            self.domain, materialize(filter_by_keys(self.events, ids_df, ["id"]))
        )


class BankLogs(NamedTuple):
    """A bank's account, card and savings change logs."""

    accounts: ChangeLog
    cards: ChangeLog
    savings: ChangeLog

    @property
    def products(self) -> tuple[ChangeLog, ChangeLog]:
        """The logs of the products an account can link to: cards and savings."""
        return self.cards, self.savings

    def where(self, condition: str) -> BankLogs:
        """Filter every log by a SQL condition."""
        return BankLogs(*(log.where(condition) for log in self))


def latest_event_time(*logs: ChangeLog) -> Column:
    """Return the logs' maximum ``ts`` as a scalar subquery. Reports use it as the as-of time."""
    return (
        union_by_name(log.events.selectExpr("ts") for log in logs)
        .selectExpr("max(ts)")
        .scalar()
    )
