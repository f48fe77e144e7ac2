"""List and read large numbers of small files on the executors.

Spark's file readers keep an entry for every file on the driver. This module keeps the paths in a
DataFrame instead: one task lists each folder, and a shuffle distributes the reads across all tasks.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from chronoledger.sources.files import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAMES_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 * 2**20

_FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "modified": pa.int64(), "content": pa.binary()}
)

# Paths that Spark's readers skip: metadata files and files that are still being copied.
_HIDDEN_PATH_PATTERN = r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)\z"


@dataclass(frozen=True)
class ParallelFileReader:
    """Distributed reader for folders under a root that executors can access directly."""

    spark: SparkSession
    system: FileSystem
    root: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> ParallelFileReader | None:
        """Create a reader for ``root``, or return None if PyArrow cannot open it as a directory."""
        try:
            system, path = FileSystem.from_uri(Folder(spark, root).escaped_uri())
            is_directory = system.get_file_info(path).type == FileType.Directory
        except (OSError, pa.ArrowException):
            return None
        return cls(spark, system, path.rstrip("/")) if is_directory else None

    def paths(self, folders: Sequence[str]) -> DataFrame:
        """List the ``path`` of every entry in ``folders``. A file name yields its own path."""
        paths = [f"{self.root}/{name}".rstrip("/") for name in folders]
        for info in self.system.get_file_info(paths):
            if info.type == FileType.NotFound:
                raise FileNotFoundError(info.path)
        folders_df = self.spark.createDataFrame(
            pa.table({"path": pa.array(paths, pa.string())})
        )
        return folders_df.mapInArrow(
            partial(_list_folder_entries, self.system), "path string"
        )

    def read(self, folders: Sequence[str]) -> DataFrame:
        """Read the ``path``, ``modified`` time in milliseconds and ``content`` of each file."""
        paths = self.paths(folders)
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Without an explicit count, Spark would size partitions by the paths, not the file sizes.
        repartitioned = paths.where(
            ~paths.path.rlike(_HIDDEN_PATH_PATTERN)
        ).repartition(num_partitions, "path")
        return repartitioned.mapInArrow(
            partial(_read, self.system), from_arrow_schema(_FILE_SCHEMA)
        )


def _entries(system: FileSystem, folder: str) -> Iterator[str]:
    if system.get_file_info(folder).is_file:
        yield folder
    elif isinstance(system, LocalFileSystem):
        # Arrow loads the entire listing at once; a mounted folder can be listed lazily instead.
        with os.scandir(folder) as entries:
            yield from (entry.path for entry in entries)
    else:
        yield from (entry.path for entry in system.get_file_info(FileSelector(folder)))


def _list_folder_entries(
    system: FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["path"].to_pylist():
            for paths in batched(_entries(system, folder), NAMES_PER_BATCH):
                yield pa.RecordBatch.from_pydict({"path": paths})


def _read(
    system: FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records, buffered_bytes = [], 0
        for info in system.get_file_info(batch["path"].to_pylist()):
            if info.type == FileType.Directory:
                continue
            with system.open_input_file(info.path) as stream:
                content = stream.read()
            records.append(
                dict(
                    zip(
                        _FILE_SCHEMA.names, (info.path, info.mtime_ns // 10**6, content)
                    )
                )
            )
            buffered_bytes += len(content)
            if buffered_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, _FILE_SCHEMA)
                records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, _FILE_SCHEMA)
