"""Read and write input tables, each stored as a ``NAME.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, TimestampType

from chronoledger.changelog import BankLogs, ChangeLog
from chronoledger.concurrency import in_parallel
from chronoledger.domains import DOMAINS, TEXT, Domain, envelope_schema, struct_type
from chronoledger.sources.payloads import get_payload_types, rename_reserved_fields

SCHEMAS = {
    **{domain.table: domain.log_schema for domain in DOMAINS},
    "log_files": struct_type(
        seq=LongType(),
        folder=TEXT,
        file_name=TEXT,
        landed_at=TimestampType(),
        body=TEXT,
    ),
    "declared_fields": struct_type(
        folder=TEXT,
        field_name=TEXT,
        json_type=TEXT,
        in_data=BooleanType(),
        in_set=BooleanType(),
    ),
    "state_requests": struct_type(
        request_id=LongType(), account_id=TEXT, as_of=TimestampType(), reason=TEXT
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write an input table. Fails if it already exists."""
    df.write.parquet(f"{data_dir}/{name}.parquet")


def read_log_files(
    spark: SparkSession, domain: Domain, paths: Sequence[str]
) -> ChangeLog:
    """Read a domain's change log from Parquet files, merging their payload schemas."""
    try:
        file_schema = spark.read.parquet(*paths, mergeSchema=True).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        file_schema = domain.log_schema
    payload_types = (
        struct_type(**{field.name: field.dataType for field in (*declared, *stored)})
        for declared, stored in zip(
            get_payload_types(domain.log_schema), get_payload_types(file_schema)
        )
    )
    log_df = spark.read.schema(envelope_schema(*payload_types)).parquet(*paths)
    return ChangeLog(domain, rename_reserved_fields(log_df))


def read_log(spark: SparkSession, data_dir: str, domain: Domain) -> ChangeLog:
    """Read the typed change log for a domain."""
    return read_log_files(spark, domain, [f"{data_dir}/{domain.table}.parquet"])


def read_logs(spark: SparkSession, data_dir: str) -> BankLogs:
    """Read the typed change logs for accounts, cards and savings accounts."""
    return BankLogs(*in_parallel(spark, partial(read_log, spark, data_dir), DOMAINS))
