"""Validate raw event files against the schemas declared by their producers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.functions.expressions import exprs, only_if
from chronoledger.operators.joins import skew_join
from chronoledger.raw.parsing import (
    ENVELOPE_ERROR_EXPR,
    FILE_COLUMNS,
    parse_files,
    explode_payload_fields,
)
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_table


class RejectedFilesError(ValueError):
    """Raised when strict validation finds invalid files."""


def _type_matches_expr(actual_type: str, declared_type: str) -> str:
    return f"({actual_type} = {declared_type} OR {actual_type} = 'integer' AND {declared_type} = 'number')"


def with_validation_results(parsed: DataFrame, declared_fields: DataFrame) -> DataFrame:
    """Validate parsed files against ``declared_fields`` (``folder, field_name, json_type``).

    Adds ``payload``, the payload selected by the file's op; ``reason``, the first validation error
    or null; and ``field_name``, the first mistyped field when the reason is ``bad_type``.
    """
    expected_fields = declared_fields.groupBy("folder").agg(
        *exprs("collect_set(struct(field_name, json_type)) AS _expected")
    )
    joined = skew_join(parsed, expected_fields, ["folder"], "left").selectExpr(
        "*", "CASE op WHEN 'c' THEN data WHEN 'u' THEN `set` END AS payload"
    )
    actual_type = "nullif(payload[field.field_name].type, 'null')"
    mistyped_field = only_if(
        f"NOT {_type_matches_expr(actual_type, 'field.json_type')}", "field.field_name"
    )
    validated = joined.selectExpr(
        "* EXCEPT (_expected)",
        f"array_min(transform(_expected, field -> {mistyped_field})) AS _mistyped",
        f"""coalesce(IF(_expected IS NULL, 'unknown_folder', NULL), {ENVELOPE_ERROR_EXPR},
                     CASE WHEN op IS NULL OR op NOT IN ('c', 'u') THEN 'bad_op'
                          WHEN payload IS NULL THEN 'bad_payload' END) AS _fault""",
    )
    return validated.selectExpr(
        "* EXCEPT (_mistyped, _fault)",
        "coalesce(_fault, IF(_mistyped IS NULL, NULL, 'bad_type')) AS reason",
        "IF(_fault IS NULL, _mistyped, NULL) AS field_name",
    )


def detect_schema_drift(parsed: DataFrame, declared_fields: DataFrame) -> DataFrame:
    """Summarize schema drift per field and problem, with file counts and first/last landing times."""
    required_fields = declared_fields.groupBy("folder").agg(
        *exprs("collect_set(field_name) FILTER (WHERE in_data) AS required")
    )
    # Add a null entry for each required field missing from a create event, so it is counted too.
    placeholders = "map_from_arrays(required, required)"
    padded = skew_join(parsed, required_fields, ["folder"], "left").selectExpr(
        "folder",
        "landed_at",
        "`set`",
        f"coalesce(map_zip_with(data, {placeholders}, (name, given, _) -> given), data) AS data",
    )
    time_range_aggs = (
        "min(first_landed_at) AS first_landed_at",
        "max(last_landed_at) AS last_landed_at",
    )
    observed_fields = (
        explode_payload_fields(padded)
        .where("field_name IS NOT NULL")
        .selectExpr("*", "landed_at AS first_landed_at", "landed_at AS last_landed_at")
        .groupBy("folder", "payload", "field_name", "field.type")
        .agg(*exprs("count(*) AS files", *time_range_aggs))
    )
    problem = f"""CASE WHEN IF(payload = 'data', in_data, in_set) IS NOT TRUE THEN 'undeclared'
                       WHEN type IS NULL THEN 'missing'
                       WHEN type = 'null' THEN 'explicit_null'
                       WHEN NOT {_type_matches_expr("type", "json_type")} THEN 'wrong_type' END"""
    return (
        observed_fields.join(declared_fields, ["folder", "field_name"], "left")
        .groupBy(*exprs("folder", "payload", "field_name", f"{problem} AS problem"))
        .agg(*exprs("sum(files) AS files", *time_range_aggs))
        .where("problem IS NOT NULL")
    )


def raw_file_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish invalid files to ``quarantine``, bodies unmodified, and return the rejection reasons.

    With ``strict``, any invalid file raises ``RejectedFilesError`` and nothing is published.
    """
    validated = with_validation_results(
        parse_files(read_table(spark, data_dir, "log_files")),
        read_table(spark, data_dir, "declared_fields"),
    )
    rejected = validated.where("reason IS NOT NULL").selectExpr(
        *FILE_COLUMNS, "reason", "field_name"
    )
    if strict and (example := rejected.first()):
        raise RejectedFilesError(
            f"{example.folder}/{example.file_name}: {example.reason}"
        )
    store = TableStore(spark, output_dir).publish({"quarantine": rejected})
    return store.read("quarantine").drop("landed_at", "body")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared, missing, null or mistyped fields in raw payloads, and when they occurred."""
    return detect_schema_drift(
        parse_files(read_table(spark, data_dir, "log_files")),
        read_table(spark, data_dir, "declared_fields"),
    )
