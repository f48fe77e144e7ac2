"""Publish Parquet tables atomically, so that readers never see a partial write.

Spark writes each table to a new folder, ``ROOT/TABLE/VERSION``. Once all writes in a transaction
finish, a small commit file in ``ROOT/_commits`` records the active folders. If a run fails before
then, the previous commit remains current. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from chronoledger.concurrency import ActionPool
from chronoledger.sources.files import Folder
from chronoledger.sources.scratch import HIGH_COMPRESSION_CODEC, scratch_folder

_COMMITS_FOLDER = "_commits"
_VERSION_FOLDER_PATTERN = re.compile(r"\d{6,}-[0-9a-f]{12}")

# Maps each partition column name to the SQL expression that computes it. The names must not
# collide with the table's own columns, all of which are stored in the data files.
PartitionSpec = Mapping[str, str]


@dataclass(frozen=True)
class _TableMetadata:
    schema: dict
    folders: dict[str, list[str]]


def _commit_path(version: int) -> str:
    return f"{_COMMITS_FOLDER}/{version:012d}.json"


def _is_read_compatible(read_type: DataType, stored_type: DataType) -> bool:
    """Check if ``stored_type`` is readable as ``read_type``, allowing added or dropped fields."""
    if isinstance(read_type, StructType) and isinstance(stored_type, StructType):
        common_names = (name for name in read_type.names if name in stored_type.names)
        return all(
            _is_read_compatible(read_type[name].dataType, stored_type[name].dataType)
            for name in common_names
        )
    if isinstance(read_type, ArrayType) and isinstance(stored_type, ArrayType):
        return _is_read_compatible(read_type.elementType, stored_type.elementType)
    return read_type.simpleString() == stored_type.simpleString()


def collect_partitions(df: DataFrame, layout: PartitionSpec) -> set[str]:
    """Collect the distinct partition paths of ``df``. Partition values must be dates or numbers."""
    partition_values = df.selectExpr(
        *(f"CAST({expr} AS STRING)" for expr in layout.values())
    )
    return {
        "/".join(f"{name}={value}" for name, value in zip(layout, row))
        for row in partition_values.distinct().collect()
    }


class TableStore:
    """A snapshot of the tables under a root, as of when the store was opened or last updated.

    A root supports one writer at a time. A transaction fails if another writer commits first.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        """Open a store at the given version, or at its latest commit by default.

        If ``root`` is omitted, create a new store in a scratch folder.
        """
        self.spark = spark
        self._folder = Folder(spark, root or scratch_folder(spark))
        self.root = self._folder.path
        if version is None:
            commits = [
                name
                for name in self._folder.names(_COMMITS_FOLDER)
                if name.endswith(".json")
            ]
            version = int(commits[-1].removesuffix(".json")) if commits else 0
        manifest = (
            json.loads(self._folder.read_text(_commit_path(version))) if version else {}
        )
        self.version = version
        self.last_batch: int | None = manifest.get("batch")
        self.rows_loaded: int | None = manifest.get("rows_loaded")
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    @property
    def tables(self) -> list[str]:
        """The names of the published tables."""
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        """Return the schema of a published table."""
        return StructType.fromJson(self._tables[name].schema)

    def folders(self, name: str) -> dict[str, list[str]]:
        """Return the folders of each partition of a table, relative to the root."""
        return self._tables[name].folders if name in self._tables else {}

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a published table or selected partitions. Later commits don't affect the result."""
        if name not in self._tables:
            raise LookupError(f"No table {name!r} is published in {self.root}")
        return self._read(self._tables[name], partitions)

    def unused_folders(self) -> list[str]:
        """List the superseded or orphaned version folders that this commit does not reference.

        A retention job can delete them once no reader or in-flight transaction needs them.
        """
        referenced = {
            "/".join(folder.split("/")[:2])
            for table in self._tables.values()
            for folders in table.folders.values()
            for folder in folders
        }
        return [
            f"{self.root}/{table}/{version}"
            for table in self._folder.names()
            for version in self._folder.names(table)
            if _VERSION_FOLDER_PATTERN.fullmatch(version)
            and f"{table}/{version}" not in referenced
        ]

    def has_applied(self, batch: int) -> bool:
        """Return whether a batch is already committed. Batches are applied in ascending order."""
        return self.last_batch is not None and batch <= self.last_batch

    @contextmanager
    def update(
        self,
        batch: int | None = None,
        rows_loaded: int | None = None,
        keep_others: bool = True,
    ) -> Iterator[StoreTransaction]:
        """Open a multi-table transaction that commits if the block exits without error.

        Args:
            batch: The ID of the batch that this transaction applies.
            rows_loaded: The total number of input rows reflected in the tables after the commit.
            keep_others: Whether tables not written by this transaction remain published.
        """
        with ActionPool(self.spark) as pool:
            transaction = StoreTransaction(self, pool)
            yield transaction
            tables = {**(self._tables if keep_others else {}), **transaction.finish()}
        if batch is None:
            batch = self.last_batch
            rows_loaded = self.rows_loaded
        manifest = {
            "batch": batch,
            "rows_loaded": rows_loaded,
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        self._folder.create(
            _commit_path(self.version + 1), json.dumps(manifest).encode()
        )
        self.version, self._tables = self.version + 1, tables
        self.last_batch, self.rows_loaded = batch, rows_loaded

    def publish(self, tables: Mapping[str, DataFrame]) -> TableStore:
        """Replace whole tables in one commit."""
        with self.update() as transaction:
            for name, df in tables.items():
                transaction.replace(name, df)
        return self

    def _read(
        self, table: _TableMetadata, partitions: Collection[str] | None = None
    ) -> DataFrame:
        paths = [
            f"{self.root}/{folder}"
            for partition, folders in table.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        return self.spark.read.schema(StructType.fromJson(table.schema)).parquet(*paths)

    def _write(
        self, name: str, df: DataFrame, layout: PartitionSpec, rebalance: bool = True
    ) -> _TableMetadata:
        table_folder = re.sub(r"[^A-Za-z0-9_]", "_", name)
        version_folder = (
            f"{table_folder}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        )
        output_df = df
        if layout:
            partition_exprs = (f"{expr} AS {column}" for column, expr in layout.items())
            output_df = df.selectExpr("*", *partition_exprs)
        if layout and rebalance:
            # Rebalance to write few files per partition and split skewed partitions across tasks.
            output_df = output_df.hint("rebalance", *layout)
        writer = output_df.write.partitionBy(*layout)
        writer.parquet(
            f"{self.root}/{version_folder}", compression=HIGH_COMPRESSION_CODEC
        )
        folders = [version_folder]
        for column in layout:
            folders = [
                f"{folder}/{child}"
                for folder in folders
                for child in self._folder.names(folder)
                if child.startswith(f"{column}=")
            ]
        partitions = {
            folder.removeprefix(version_folder).lstrip("/"): [folder]
            for folder in folders
        }
        return _TableMetadata(df.schema.jsonValue(), partitions)


class StoreTransaction:
    """Uncommitted changes to a store. Writes run concurrently, with at most one per table."""

    def __init__(self, store: TableStore, pool: ActionPool):
        self.store = store
        self.version = store.version + 1
        self._pool = pool
        self._writes: dict[str, Future[_TableMetadata]] = {}
        self._replaced: dict[str, Collection[str]] = {}

    @property
    def tables(self) -> list[str]:
        """The names of the tables that will be published."""
        return sorted({*self.store.tables, *self._writes})

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: PartitionSpec | None = None,
        partitions: Collection[str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Replace a table, or only the listed partitions, with ``df``.

        Rows that belong to other partitions are appended to them. ``rebalance`` can be disabled for
        evenly shuffled data; each task then writes one file per partition it has rows for.
        """
        self._start(
            name, partitions, self.store._write, name, df, layout or {}, rebalance
        )

    def replace_each(
        self, df: DataFrame, column: str, tables: Mapping[str, str]
    ) -> None:
        """Replace several tables in one write. ``tables`` maps ``column`` values to table names."""
        metadata = self.store._write(column, df, {"part": f"md5({column})"})
        for value, name in tables.items():
            folders = metadata.folders.get(
                f"part={hashlib.md5(value.encode()).hexdigest()}", []
            )
            self._start(name, None, _TableMetadata, metadata.schema, {"": folders})

    def append(
        self, name: str, df: DataFrame, layout: PartitionSpec | None = None
    ) -> None:
        """Append rows to a table. New columns are null in existing rows."""
        self.replace(name, df, layout, partitions=())

    def written(self, name: str) -> DataFrame:
        """Read back the rows that this transaction wrote to a table."""
        return self.store._read(self._writes[name].result())

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table including uncommitted changes. Blocks until its pending write finishes."""
        if name not in self._writes:
            return self.store.read(name, partitions)
        return self.store._read(self._outcome(name), partitions)

    def finish(self) -> dict[str, _TableMetadata]:
        """Wait for all writes and return their table metadata. Raises if any write failed."""
        return {name: self._outcome(name) for name in self._writes}

    def _start(
        self, name: str, partitions: Collection[str] | None, *submit_args
    ) -> None:
        if name in self._writes:
            raise ValueError(f"Table {name!r} is written twice in one update")
        self._replaced[name] = (
            self.store.folders(name) if partitions is None else partitions
        )
        self._writes[name] = self._pool.submit(*submit_args)

    def _outcome(self, name: str) -> _TableMetadata:
        metadata = self._writes[name].result()
        folders = {
            partition: existing_folders
            for partition, existing_folders in self.store.folders(name).items()
            if partition not in self._replaced[name]
        }
        if folders and not _is_read_compatible(
            StructType.fromJson(metadata.schema), self.store.schema(name)
        ):
            raise TypeError(
                f"New rows change the type of a column that {name!r} already stores"
            )
        for partition, new_folders in metadata.folders.items():
            folders[partition] = folders.get(partition, []) + new_folders
        return _TableMetadata(metadata.schema, folders)
