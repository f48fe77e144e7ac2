"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import re
import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

# The files that Spark reads: it treats names starting with a dot or an underscore as hidden.
VISIBLE_FILES_GLOB = "[!._]*"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each of a DataFrame's input files, including those with no rows."""
    spark = df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


class Folder:
    """A folder on the cluster's storage. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._child("")).toString()

    def escaped_uri(self) -> str:
        """Return the fully qualified URI with special characters percent-encoded."""
        return self._fs.makeQualified(self._child("")).toUri().toASCIIString()

    def has(self, name: str = "") -> bool:
        """Return whether the named file or folder exists under this folder."""
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names in this folder or a subfolder; empty if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._fs.listStatus(self._child(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def count(self, pattern: str) -> int:
        """Count the entries under this folder that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or ())

    def modified_ms(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._child(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new folder that is deleted on application exit. Only temporary folders can be removed."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/chronoledger-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._child(""))
        self._fs.deleteOnExit(self._child(""))

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""

        def unlink_files(folder: str) -> None:
            with suppress(OSError), os.scandir(folder) as entries:
                for entry in entries:
                    if entry.is_dir(follow_symlinks=False):
                        unlink_files(entry.path)
                    else:
                        os.unlink(entry.path)

        # Empty a locally mounted folder first, as Hadoop would load its entire listing into memory.
        if (uri := self.uri()).startswith("file:"):
            unlink_files(uri.removeprefix("file:"))
        self._fs.delete(self._child(""), True)
        self._fs.cancelDeleteOnExit(self._child(""))
