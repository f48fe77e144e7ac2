"""Read the tail of a table: the rows recent enough to be affected by new events.

New events cannot change rows that ended before them. If a table is partitioned by end month, all
partitions before the month of the earliest new event can therefore be pruned.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from chronoledger.functions.expressions import exprs
from chronoledger.functions.times import month_number
from chronoledger.incremental.merging import (
    list_merged_partitions,
    list_merged_tables,
    read_merged,
)
from chronoledger.operators.joins import skew_join
from chronoledger.sources.scratch import materialize
from chronoledger.sources.store import PartitionSpec, TableStore

_OPEN_PARTITION = "open"


def end_month_layout(end_ms: str) -> PartitionSpec:
    """Return a spec that partitions by end month, with a separate partition for open-ended rows."""
    return {"ends_in": f"coalesce(string({month_number(end_ms)}), '{_OPEN_PARTITION}')"}


class Tail:
    """Selects the stored rows that end at or after the earliest new event for their key.

    ``lookback_ms`` also includes rows that end up to that many milliseconds before the event.
    """

    def __init__(
        self, store: TableStore, events: DataFrame, key: str, lookback_ms: int = 0
    ):
        self._store = store
        self._key = key
        self._times = events.selectExpr(key, f"ts - {lookback_ms} AS _from_ts")

    def of(self, table: str, end_ms: str) -> DataFrame | None:
        """Read the tail of a merged table partitioned by ``end_month_layout``; None if missing."""
        if table not in list_merged_tables(self._store):
            return None
        partitions = list(
            filter(self._is_recent, list_merged_partitions(self._store, table))
        )
        return materialize(
            self.within(read_merged(self._store, table, partitions), end_ms)
        )

    def within(self, df: DataFrame, end_ms: str) -> DataFrame:
        """Filter ``df`` to the rows that belong to the tail."""
        joined = skew_join(df, self._starts, [self._key])
        return joined.where(f"{end_ms} IS NULL OR {end_ms} >= _from_ts").drop(
            "_from_ts"
        )

    @cached_property
    def _starts(self) -> DataFrame:
        return materialize(
            self._times.groupBy(self._key).agg(*exprs("min(_from_ts) AS _from_ts"))
        )

    @cached_property
    def _first_month(self) -> int | None:
        return self._times.selectExpr(month_number("min(_from_ts)")).first()[0]

    def _is_recent(self, partition: str) -> bool:
        if self._first_month is None:
            return False
        month = partition.partition("=")[2]
        return month == _OPEN_PARTITION or int(month) >= self._first_month
