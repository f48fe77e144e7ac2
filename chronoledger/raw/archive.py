"""Compact many small single-event files into a few large files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from chronoledger.functions.expressions import exprs
from chronoledger.functions.times import month_of
from chronoledger.operators.joins import not_among
from chronoledger.raw.parsing import FILE_COLUMNS
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_table

_LANDING_MONTH = month_of("unix_millis(landed_at)")
_PARTITION_SPEC = {"source": "folder", "month": _LANDING_MONTH}


def _compute_fingerprint(files: DataFrame) -> Row:
    """Return the file count and an order-independent checksum."""
    row_hash = f"xxhash64({', '.join(FILE_COLUMNS)}, body IS NULL)"
    return files.selectExpr(
        "count(*)", f"sum(CAST({row_hash} AS DECIMAL(38, 0)))"
    ).first()


def archive_files(files: DataFrame, store: TableStore) -> None:
    """Append new files to the ``archive`` table, partitioned by folder and landing month.

    The written data is read back and verified against the input before it is published.
    """
    files = files.selectExpr(*FILE_COLUMNS)
    if "archive" in store.tables:
        files = not_among(files, store.read("archive"), ["seq"])
    with store.update() as store_txn:
        store_txn.append("archive", files, _PARTITION_SPEC)
        if _compute_fingerprint(files) != _compute_fingerprint(
            store_txn.written("archive")
        ):
            raise RuntimeError(
                "The archive differs from the files that it was made from"
            )


def small_file_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every raw file, valid or not, and return archive statistics by folder and month."""
    store = TableStore(spark, output_dir)
    archive_files(read_table(spark, data_dir, "log_files"), store)
    return (
        store.read("archive")
        .groupBy(*exprs("folder", f"{_LANDING_MONTH} AS month"))
        .agg(
            *exprs(
                "count(*) AS files",
                "count_if(body IS NULL) AS null_bodies",
                "count(DISTINCT body) AS distinct_bodies",
                "coalesce(sum(octet_length(body)), 0) AS body_bytes",
                "min(seq) AS min_seq",
                "max(seq) AS max_seq",
            )
        )
    )
