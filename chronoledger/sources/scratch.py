"""Intermediate tables, stored in the shared checkpoint folder to survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chronoledger.sources.files import TemporaryFolder

# Parquet codec for long-lived tables and for those as large as a full change log.
HIGH_COMPRESSION_CODEC = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, falling back to a folder in the warehouse."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/chronoledger-scratch"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Return a new shared folder, deleted on scope exit or, if unscoped, on application exit."""
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function when it exits.

    Use this for jobs that publish their results. DataFrames created inside the scope must not be
    used afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage."""
    path = f"{scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
