"""Archive pages as WARC records in seekable Zstandard bundles, and fetch them by record id.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record
id to a bundle, a frame and an offset in that frame. Every task attempt writes uniquely named
bundles and Spark commits the index, so orphaned bundles from lost executors are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chronoledger.llm.columns import or_empty
from chronoledger.llm.seekable import SeekableReader, SeekableWriter
from chronoledger.llm.warc_records import (
    build_info_record,
    build_page_record,
    parse_page_record,
)
from chronoledger.llm.workers import blocks, prepare_workers
from chronoledger.operators.joins import filter_by_keys, skew_join
from chronoledger.sources.files import Folder
from chronoledger.sources.scratch import materialize

# Number of adjacent frames assigned to the same task, so their seek table is read only once.
FRAMES_PER_READ = 8

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Rollover thresholds for frames (uncompressed bytes) and bundles (compressed bytes)."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 256 << 20


def write_archive(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record for each row of ``page_id, url, html`` into a new archive.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest page id gets the ``response`` record and the
    rest get ``revisit`` records. Null ids sort last, and ties are broken by lowest record id.
    Whitespace and control characters in URLs are percent-encoded. Exact duplicate rows produce
    identical records, extra columns are ignored, and empty input produces an empty archive.
    """
    prepare_workers(pages_df.sparkSession)
    bundles_uri = Folder(pages_df.sparkSession, f"{path}/bundles").uri()
    records_df = _deduplicate_payloads(pages_df, min_revisit_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches, "payload")
        for first_row in rows:
            yield from _write_bundle(
                bundles_uri, chain([first_row], rows), date, layout
            )

    records_df.mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive's index of record locations, using ``INDEX_SCHEMA``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, record_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read archive records as ``RECORDS_SCHEMA``, optionally filtered by ``record_id``.

    Only frames containing the requested records are read. A revisit record has a null ``payload``
    but keeps the original's size and base32 SHA-1; ``refers_to`` is the page id of its response.
    """
    prepare_workers(spark)
    bundles_uri = Folder(spark, f"{path}/bundles").uri()
    index_df = read_index(spark, path)
    if record_ids_df is not None:
        index_df = filter_by_keys(index_df, record_ids_df, ["record_id"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, entries in groupby(_rows(batches, "bundle"), itemgetter("bundle")):
            yield from _read_bundle(f"{bundles_uri}/{bundle}", entries)

    # Pin the partition count: AQE would coalesce based on the size of the index, not the records.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_df.select("bundle", "frame", "offset", "length")
        .repartition(num_partitions, "bundle", F.expr(f"frame DIV {FRAMES_PER_READ}"))
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))
    )


def _deduplicate_payloads(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build records, replacing each duplicate ``payload`` with a reference to its ``original``."""
    payload = or_empty("html").cast("binary")
    records_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.unhex(F.sha1(payload)).alias("digest"),
    ).withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "digest")))
    )
    sort_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "record_id")
    originals_df = materialize(
        records_df.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    return skew_join(records_df, originals_df, ["digest"], "left").withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
        }
    )


def _record_id(name: Column) -> Column:
    """Build a WARC record id from a name-based (version 3) UUID, so ids are stable across runs."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _rows(batches: Iterable[pa.RecordBatch], largest_column: str) -> Iterator[dict]:
    for batch in batches:
        for block in blocks(batch[largest_column]):
            yield from batch[block].to_pylist()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_bundle(
    bundles_dir: str, pages: Iterator[dict], date: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    """Write pages until the bundle is full, yielding one batch of index entries per frame."""
    fs, bundles_dir = _resolve_filesystem(bundles_dir)
    fs.create_dir(bundles_dir)
    bundle_id = uuid.uuid4()
    file_name = f"{bundle_id.hex}.warc.zst"
    with fs.open_output_stream(f"{bundles_dir}/{file_name}", compression=None) as sink:
        writer = SeekableWriter(sink, layout.frame_bytes)
        writer.add(build_info_record(f"<{bundle_id.urn}>", file_name, date))

        def write_records() -> Iterator[dict]:
            while sink.tell() < layout.bundle_bytes and (page := next(pages, None)):
                record = build_page_record(page, date)
                frame, offset = writer.add(record)
                yield dict(
                    page,
                    bundle=file_name,
                    frame=frame,
                    offset=offset,
                    length=len(record),
                )

        for _, frame_entries in groupby(write_records(), itemgetter("frame")):
            yield pa.RecordBatch.from_pylist(list(frame_entries), INDEX_SCHEMA)
        writer.finish()


def _read_bundle(uri: str, entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Read the records for the given index entries, which must be sorted by frame."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as source:
        reader = SeekableReader(source)
        for frame_index, frame_entries in groupby(entries, itemgetter("frame")):
            frame = reader.frame(frame_index)
            records = (
                frame[e["offset"] : e["offset"] + e["length"]] for e in frame_entries
            )
            yield pa.RecordBatch.from_pylist(
                list(map(parse_page_record, records)), RECORDS_SCHEMA
            )
