"""Write streams to a table store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chronoledger.changelog import ChangeLog
from chronoledger.concurrency import in_parallel
from chronoledger.domains import Domain
from chronoledger.operators.frames import union_domains
from chronoledger.sources.files import escape_glob
from chronoledger.sources.scratch import scratch_scope
from chronoledger.sources.store import TableStore, StoreTransaction
from chronoledger.sources.tables import SCHEMAS, read_log_files


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table's directory as a Parquet file stream."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def build_merge_writer(
    stream: DataFrame,
    store: TableStore,
    merge_fn: Callable[[StoreTransaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that merges each micro-batch into a store.

    The caller must set a trigger and start the writer.

    The batch ID is committed atomically with the tables. If the stream stops after that commit
    but before checkpointing, the batch is redelivered on restart and skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_applied(batch_id + 1):
            raise RuntimeError(
                f"The stream's saved progress is behind the tables in {store.root}"
            )
        if store.has_applied(batch_id):
            return
        with scratch_scope(), store.update(batch_id) as txn:
            merge_fn(txn, batch_df)

    writer = stream.writeStream.option("checkpointLocation", f"{store.root}/_progress")
    return writer.foreachBatch(process_batch)


def build_log_merge_writer(
    streams: Mapping[Domain, DataFrame],
    store: TableStore,
    merge_fn: Callable[..., None],
) -> DataStreamWriter:
    """Build a merge writer for change log file streams (see ``build_merge_writer``).

    ``merge_fn`` receives the transaction followed by one ``ChangeLog`` per domain.

    A stream's schema is fixed at startup. To support schema evolution, the streams are only used
    to discover new files, which each batch then reads with their actual schema.
    """
    file_stream = union_domains(
        {
            domain.name: streams[domain].selectExpr("_metadata.file_path")
            for domain in streams
        }
    )

    def merge_logs(txn: StoreTransaction, batch_df: DataFrame) -> None:
        files = batch_df.distinct().collect()

        def read_new_events(domain: Domain) -> ChangeLog:
            paths = [
                escape_glob(unquote(uri)) for name, uri in files if name == domain.name
            ]
            return read_log_files(store.spark, domain, paths)

        merge_fn(txn, *in_parallel(store.spark, read_new_events, streams))

    return build_merge_writer(file_stream, store, merge_logs)
