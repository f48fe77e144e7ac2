"""Audit and repair the validity intervals of a history table, using only the table itself.

A loader that closes versions in arrival order leaves gaps, overlaps and incorrect current rows
when events arrive late. The table must have ``id, ts, seq, eff_from, eff_to, is_current``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chronoledger.functions.expressions import quoted
from chronoledger.functions.times import OPEN_END, timestamp_literal
from chronoledger.operators.running import following
from chronoledger.operators.slices import Slices
from chronoledger.sources.store import TableStore


def _recompute_intervals(history: DataFrame) -> DataFrame:
    """Recompute ``eff_to`` and ``is_current``, keeping the original values as ``stored_*``."""
    stored = history.withColumnsRenamed(
        {"eff_to": "stored_eff_to", "is_current": "stored_is_current"}
    )
    slices = Slices.measure(history, ["id"], ["ts", "seq"])
    return slices.scan(stored, {"_next_start": following("eff_from")}).selectExpr(
        *map(quoted, stored.columns),
        f"coalesce(_next_start, {timestamp_literal(OPEN_END)}) AS eff_to",
        "CAST(_next_start IS NULL AS INT) AS is_current",
    )


def _filter_invalid_intervals(recomputed: DataFrame) -> DataFrame:
    invalid = recomputed.where(
        "NOT (stored_eff_to <=> eff_to AND stored_is_current <=> is_current)"
    )
    return invalid.selectExpr(
        "id",
        "seq",
        "eff_from",
        "stored_eff_to",
        "stored_is_current",
        "eff_to",
        "is_current",
    )


def find_invalid_intervals(history: DataFrame) -> DataFrame:
    """Return versions that do not end where the next begins or have an incorrect current flag.

    An empty result means every record has exactly one current row and contiguous intervals.
    """
    return _filter_invalid_intervals(_recompute_intervals(history))


def repair_history(store: TableStore, table: str) -> DataFrame:
    """Repair a history table and return the corrections, also saved as ``TABLE_corrections``.

    The repaired table is audited again before it is published.
    """
    history = store.read(table)
    recomputed = _recompute_intervals(history)
    with store.update() as txn:
        txn.replace(f"{table}_corrections", _filter_invalid_intervals(recomputed))
        txn.replace(table, recomputed.selectExpr(*map(quoted, history.columns)))
        if not find_invalid_intervals(txn.read(table)).isEmpty():
            raise RuntimeError(
                f"Table {table!r} still has interval faults after its repair"
            )
    return store.read(f"{table}_corrections")
