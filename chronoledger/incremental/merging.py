"""Append-only, merge-on-read tables, where each batch writes only the rows it changes.

A merged table ``NAME`` is stored as ``NAME_added`` (every row ever written) and ``NAME_removed``
(tombstones with the keys of outdated rows). Both record the commit version of each row, and reads
anti-join the two. A partition that accumulates too many folders is compacted into one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoledger.operators.frames import union_by_name
from chronoledger.sources.store import PartitionSpec, TableStore, StoreTransaction

MAX_FOLDERS_PER_PARTITION = 32

_ADDED, _REMOVED = "_added", "_removed"


def list_merged_tables(store: TableStore) -> list[str]:
    """Return the names of the store's merged tables."""
    return [name.removesuffix(_ADDED) for name in store.tables if name.endswith(_ADDED)]


def list_plain_tables(store: TableStore) -> list[str]:
    """Return the names of the store's tables that do not back a merged table."""
    return [name for name in store.tables if not name.endswith((_ADDED, _REMOVED))]


def list_merged_partitions(store: TableStore, name: str) -> list[str]:
    """Return the partitions of a merged table."""
    return list(store.folders(name + _ADDED))


def _read_live_rows(
    tables: TableStore | StoreTransaction, name: str, partitions: Collection[str] | None
) -> DataFrame:
    added = tables.read(name + _ADDED, partitions)
    if name + _REMOVED not in tables.tables:
        return added
    removed = tables.read(name + _REMOVED, partitions)
    key_conditions = (
        f"added.{key} <=> removed.{key}"
        for key in removed.columns
        if key != "removed_in"
    )
    is_removed = F.expr(" AND ".join([*key_conditions, "removed_in > added_in"]))
    return added.alias("added").join(removed.alias("removed"), is_removed, "left_anti")


def read_merged(
    tables: TableStore | StoreTransaction,
    name: str,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read the live rows of a merged table, optionally limited to the given partitions."""
    if isinstance(tables, StoreTransaction):
        return _read_live_rows(tables, name, partitions).drop("added_in")
    # Partitions without tombstones skip the anti-join and its shuffle.
    requested = set(
        list_merged_partitions(tables, name) if partitions is None else partitions
    )
    with_tombstones = requested & set(tables.folders(name + _REMOVED))
    live_rows = (
        _read_live_rows(tables, name, with_tombstones) if with_tombstones else None
    )
    return union_by_name(
        [tables.read(name + _ADDED, requested - with_tombstones), live_rows]
    ).drop("added_in")


def merge_rows(
    txn: StoreTransaction,
    name: str,
    fresh: DataFrame,
    outdated: DataFrame | None = None,
    key: Sequence[str] = (),
    layout: PartitionSpec | None = None,
    rebalance: bool = True,
) -> None:
    """Delete the ``outdated`` rows from a merged table and insert the ``fresh`` rows.

    ``key`` identifies a row and must include every column that the partition layout depends on.
    ``rebalance`` is passed to ``StoreTransaction.replace`` for the inserted rows.
    """
    store, commit_version = txn.store, txn.version
    folder_counts = Counter()
    for suffix in (_ADDED, _REMOVED):
        folder_counts.update(
            {
                partition: len(paths)
                for partition, paths in store.folders(name + suffix).items()
            }
        )
    to_compact = [
        partition
        for partition, count in folder_counts.items()
        if count >= MAX_FOLDERS_PER_PARTITION
    ]
    # Compacted rows keep their original commit version so this batch's tombstones still apply.
    compacted = _read_live_rows(store, name, to_compact) if to_compact else None
    added = union_by_name(
        [fresh.selectExpr("*", f"{commit_version}L AS added_in"), compacted]
    )
    txn.replace(name + _ADDED, added, layout, to_compact, rebalance or bool(to_compact))
    if outdated is not None:
        removed = outdated.selectExpr(*key, f"{commit_version}L AS removed_in")
        txn.replace(name + _REMOVED, removed, layout, to_compact)


def read_newly_merged(txn: StoreTransaction, name: str) -> DataFrame:
    """Read back the rows that this transaction inserted into a merged table."""
    return (
        txn.written(name + _ADDED).where(f"added_in = {txn.version}").drop("added_in")
    )
