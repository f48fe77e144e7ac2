"""Read and write change logs as JSON files in ``ROOT/DOMAIN``.

A file contains a single event, an array of events, or concatenated or newline-delimited events.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from chronoledger.changelog import BankLogs, ChangeLog
from chronoledger.concurrency import in_parallel
from chronoledger.domains import DOMAINS, Domain, envelope_schema, struct_type
from chronoledger.functions.expressions import literal
from chronoledger.sources.files import (
    VISIBLE_FILES_GLOB,
    Folder,
    list_input_files,
    escape_glob,
)
from chronoledger.sources.many_files import ParallelFileReader
from chronoledger.sources.payloads import (
    get_payload_types,
    wider_type,
    rename_reserved_fields,
)
from chronoledger.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

# Matches from the end of the previous match to the next unquoted "}" that is followed by "{".
_OBJECT_BOUNDARY_PATTERN = r"""\G(?:[^"}]++|"(?:[^"\\]++|\\.)*+"|\}(?!\s*+\{))*+\}"""
_ARRAY_START_PATTERN = r"^\s*\["

# Fallback for events without a collector-assigned seq. On ties, creates sort first, events keep
# their order within a document, and documents sort in an arbitrary but deterministic order.
_DERIVED_SEQ_EXPR = "(_document_no + _place) | IF(op = 'c', shiftleft(1L, 63), 0)"

_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_NAME_AND_BODY_EXPRS = (
    "substring_index(path, '/', -2) AS name",
    "make_valid_utf8(CAST(content AS STRING)) AS body",
)


def _read_documents(spark: SparkSession, folder: str, json_lines: bool) -> DataFrame:
    """Read each file, or each line, as a JSON ``document`` wrapping an ``events`` array.

    Spark's parser silently ignores text after the first JSON value. The ``complete`` marker at the
    end of the document makes this detectable: it is missing if parsing stopped early.
    """
    text_expr = "trim(LEADING '\\uFEFF' FROM value)"
    delimited_expr = f"regexp_replace({text_expr}, {literal(_OBJECT_BOUNDARY_PATTERN)}, {literal('$0,')})"
    events_expr = f"IF({text_expr} RLIKE {literal(_ARRAY_START_PATTERN)}, {text_expr}, '[' || {delimited_expr} || ']')"
    return spark.read.text(folder, wholetext=not json_lines).selectExpr(
        f"""'{{"events":' || {events_expr} || ',"complete":true}}' AS document""",
        "shiftrightunsigned(xxhash64(_metadata.file_name, value), 2) AS _document_no",
        "_metadata.file_modification_time AS _modified",
    )


def _infer_log_schema(documents: DataFrame, domain: Domain) -> StructType:
    """Merge the declared and inferred schemas, using one type per field across payloads."""
    spark = documents.sparkSession
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    # Only the JVM reader can infer a schema from a column without a round trip through Python.
    reader = spark._jsparkSession.read().option("dropFieldIfAllNull", "true")
    parsed = DataFrame(
        reader.json(getattr(documents.select("document")._jdf, "as")(string_encoder)),
        spark,
    )
    inferred_type = (
        parsed.schema["events"].dataType if "events" in parsed.columns else None
    )
    declared_types = get_payload_types(domain.log_schema)
    payload_types = list(
        map(
            wider_type,
            declared_types,
            get_payload_types(getattr(inferred_type, "elementType", None)),
        )
    )
    merged_type = reduce(wider_type, payload_types)
    return envelope_schema(
        *(
            StructType([merged_type[n] for n in struct.names])
            for struct in payload_types
        )
    )


def read_json_log(
    spark: SparkSession,
    root: str,
    domain: Domain,
    infer_schema: bool = True,
    json_lines: bool = False,
) -> ChangeLog:
    """Read all events and fields in a domain's folder. Malformed JSON fails the job.

    A missing ``seq`` or ``landed_at`` is derived from the event's source file. Payload fields that
    collide with an output column, such as ``id``, are prefixed with ``payload_``.

    Args:
        spark: The Spark session.
        root: The root folder, with one subfolder per domain.
        domain: The domain to read.
        infer_schema: If false, skip the schema inference pass and read only declared fields.
        json_lines: If true, assume no event spans multiple lines, making large files splittable.
    """
    documents = _read_documents(spark, f"{root}/{domain.name}", json_lines)
    schema = _infer_log_schema(documents, domain) if infer_schema else domain.log_schema
    document_schema = struct_type(events=ArrayType(schema), complete=BooleanType())
    parsed = documents.withColumn(
        "parsed", F.from_json("document", document_schema, {"mode": "FAILFAST"})
    )
    error_expr = (
        f"raise_error({literal(f'Text follows the events of a file in {domain.name}')})"
    )
    events = parsed.selectExpr(
        "_document_no",
        "_modified",
        f"posexplode(IF(parsed.complete, parsed.events, {error_expr})) AS (_place, event)",
    ).selectExpr("_document_no", "_modified", "_place", "event.*")
    log_df = events.selectExpr(
        f"coalesce(seq, {_DERIVED_SEQ_EXPR}) AS seq",
        "id",
        "op",
        "ts",
        "data",
        "`set`",
        "coalesce(landed_at, _modified) AS landed_at",
    )
    return ChangeLog(domain, rename_reserved_fields(log_df))


def load_json_logs(
    spark: SparkSession, root: str, infer_schema: bool = True, json_lines: bool = False
) -> BankLogs:
    """Parse all three domains' logs and materialize them as scratch tables to avoid reparsing."""

    def load_domain(domain: Domain) -> ChangeLog:
        log = read_json_log(spark, root, domain, infer_schema, json_lines)
        return ChangeLog(domain, materialize(log.rows, HIGH_COMPRESSION_CODEC))

    return BankLogs(*in_parallel(spark, load_domain, DOMAINS))


def read_raw_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read unparsed files from the given folders under ``root``, or from all folders by default.

    ``seq`` is a hash of the file name or, if ``numbered`` is set, its numeric prefix. Names that
    start with a dot or an underscore are treated as Spark metadata and skipped.
    """
    if not Folder(spark, root).has():
        raise FileNotFoundError(root)
    if folders is None:
        folders = fnmatch.filter(Folder(spark, root).names(), VISIBLE_FILES_GLOB)
    if reader := ParallelFileReader.under(spark, root):
        files = reader.read(folders).selectExpr(*_NAME_AND_BODY_EXPRS, "modified")
    else:
        files = _scan_files(spark, root, folders)
    seq_expr = (
        "bigint(regexp_extract(name, '/(-?[0-9]+)'))" if numbered else "xxhash64(name)"
    )
    return files.selectExpr(
        f"{seq_expr} AS seq",
        "split_part(name, '/', 1) AS folder",
        "split_part(name, '/', 2) AS file_name",
        "timestamp_millis(modified) AS landed_at",
        "body",
    )


def count_raw_files(spark: SparkSession, root: str) -> int:
    """Count the non-hidden entries that the file system lists in the folders under ``root``."""
    reader = ParallelFileReader.under(spark, root)
    if not reader:
        return Folder(spark, root).count(f"{VISIBLE_FILES_GLOB}/{VISIBLE_FILES_GLOB}")
    paths = reader.paths(
        fnmatch.filter(Folder(spark, root).names(), VISIBLE_FILES_GLOB)
    )
    relative_path = F.substr("path", F.lit(len(reader.root) + 2))
    return paths.where(relative_path.rlike("/[^._]")).count()


def _scan_files(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Read files from storage that only Spark can access. The listing is held on the driver."""
    binary_df = spark.read.format("binaryFile").load(
        [f"{root}/{escape_glob(name)}" for name in folders]
    )
    files = binary_df.selectExpr(
        *_NAME_AND_BODY_EXPRS, "unix_millis(modificationTime) AS modified"
    )
    return files.unionByName(_find_empty_files(binary_df, Folder(spark, root)))


def _find_empty_files(binary_df: DataFrame, root: Folder) -> DataFrame:
    """Return the zero-byte files, which Spark lists but does not read."""
    listed_files = list_input_files(binary_df).selectExpr(
        "substring_index(uri, '/', -2) AS name"
    )
    scanned_files = binary_df.selectExpr(
        "substring_index(_metadata.file_path, '/', -2) AS name"
    )
    names = [
        unquote(file.name)
        for file in listed_files.join(scanned_files, "name", "left_anti").collect()
    ]
    columns = {
        "name": pa.array(names, pa.string()),
        "modified": pa.array(map(root.modified_ms, names), pa.int64()),
    }
    return binary_df.sparkSession.createDataFrame(pa.table(columns)).withColumn(
        "body", F.lit("")
    )


def write_json_log(log: ChangeLog, root: str, compression: str | None = None) -> None:
    """Write a log to a new folder ``ROOT/DOMAIN`` as multi-line JSON files.

    Readers must load such a file fully into memory, so each is limited to one Arrow batch.
    ``compression`` is a codec such as ``gzip``; ``read_json_log`` decompresses automatically.
    """

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = "[\n" + ",\n".join(batch.column(0).to_pylist()) + "\n]"
            yield pa.RecordBatch.from_pydict({"document": [document]})

    events = log.rows.select(
        F.to_json(F.struct("*"), {"timestampFormat": _MICROSECOND_FORMAT})
    )
    documents = events.toDF("event").mapInArrow(to_json_arrays, "document string")
    documents.write.option("maxRecordsPerFile", 1).text(
        f"{root}/{log.domain.name}", compression
    )
