"""Infer the field names and types of raw event payloads."""

from __future__ import annotations

from collections import defaultdict
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from chronoledger.domains import PAYLOADS, envelope_schema
from chronoledger.functions.expressions import exprs
from chronoledger.functions.times import truncate_to_timestamp
from chronoledger.raw.parsing import parse_files, explode_payload_fields
from chronoledger.raw.typed import TypedField
from chronoledger.sources.scratch import materialize
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_table

# Fields that become columns must be listed in the query plan. Payloads with more distinct keys than
# this are effectively maps rather than records, and should use the schemaless jobs.
MAX_LISTED_FIELDS = 100_000

# Other JSON types and mixed types fall back to string.
COLUMN_TYPES = {"integer": LongType(), "number": DoubleType(), "boolean": BooleanType()}

_MERGED_TYPE_EXPR = """CASE WHEN json_types = 'integer,number' THEN 'number'
                       WHEN json_types = '' OR contains(json_types, ',') THEN 'string'
                       ELSE json_types END AS merged_type"""


def collect_fields(fields: DataFrame) -> list[Row]:
    """Collect field metadata to the driver, raising if it exceeds ``MAX_LISTED_FIELDS`` rows."""
    rows = fields.limit(MAX_LISTED_FIELDS + 1).collect()
    if len(rows) > MAX_LISTED_FIELDS:
        raise ValueError(
            f"Over {MAX_LISTED_FIELDS} payload fields; use the schemaless jobs"
        )
    return rows


def collect_folders(files: DataFrame) -> list[str]:
    """Return the files' distinct folders in sorted order. Each folder maps to one table."""
    return sorted(
        row.folder for row in collect_fields(files.select("folder").distinct())
    )


def _json_types_expr(json_type: str) -> str:
    """Build a SQL aggregate that lists the distinct JSON types of a field's non-null values."""
    return f"array_join(sort_array(collect_set(nullif({json_type}, 'null'))), ',') AS json_types"


def profile_field_types(parsed: DataFrame) -> DataFrame:
    """Return file counts and observed JSON types for each folder, payload and field.

    Any number without a fraction or exponent counts as an integer here, regardless of length.
    """
    is_oversized_integer = "field.type = 'number' AND field.text RLIKE '^-?[0-9]+$'"
    return (
        explode_payload_fields(parsed)
        .where("field_name IS NOT NULL")
        .selectExpr("*", f"IF({is_oversized_integer}, 'integer', field.type) AS type")
        .groupBy("folder", "payload", "field_name", "type")
        .count()
        .groupBy("folder", "payload", "field_name")
        .agg(
            *exprs(
                "sum(count) AS files",
                "sum(IF(type = 'null', count, 0)) AS null_files",
                _json_types_expr("type"),
            )
        )
        .selectExpr("*", _MERGED_TYPE_EXPR)
    )


def load_saved_schema(store: TableStore, folder: str) -> StructType:
    """Load the read schema that ``json_schema_inference`` published for a folder's files."""
    fields = collect_fields(store.read("schemas").where(F.col("folder") == folder))
    return envelope_schema(
        *(
            StructType(
                [
                    StructField(
                        field.field_name,
                        COLUMN_TYPES.get(field.merged_type, StringType()),
                    )
                    for field in sorted(fields)
                    if field.payload == payload
                ]
            )
            for payload in PAYLOADS
        )
    )


def _variant_type_to_shape(kind: DataType) -> DataType:
    """Convert a merged variant type to a ``TypedField`` shape. Mixed types fall back to string."""
    if isinstance(kind, StructType):
        names = sorted(kind.names)
        return StructType(
            [
                StructField(name, _variant_type_to_shape(kind[name].dataType))
                for name in names
            ]
        )
    if isinstance(kind, ArrayType):
        return ArrayType(_variant_type_to_shape(kind.elementType))
    if isinstance(kind, DecimalType):
        return DoubleType()
    return kind if kind in (*COLUMN_TYPES.values(), NullType()) else StringType()


def infer_field_shapes(
    parsed: DataFrame, group_column: str
) -> dict[str, dict[str, DataType]]:
    """Infer each field's shape, grouped by folder or by payload, with keys in sorted order."""
    nested_variant = (
        "IF(field.type IN ('array', 'object'), try_parse_json(field.text), NULL)"
    )
    fields = (
        explode_payload_fields(parsed)
        .where("field_name IS NOT NULL")
        .groupBy(group_column, "field_name")
        .agg(
            *exprs(
                _json_types_expr("field.type"),
                f"schema_of_variant_agg({nested_variant}) AS nested",
            )
        )
        .selectExpr("*", _MERGED_TYPE_EXPR)
    )
    shapes = defaultdict(dict)
    for field in sorted(collect_fields(fields)):
        fallback_type = StringType() if field.json_types else NullType()
        shape = COLUMN_TYPES.get(field.merged_type, fallback_type)
        if field.merged_type in ("array", "object") and field.nested != "VOID":
            shape = _variant_type_to_shape(
                DataType.fromDDL(field.nested.replace("OBJECT<", "STRUCT<"))
            )
        shapes[field[group_column]][field.field_name] = shape
    return shapes


def build_inferred_view(files: DataFrame) -> DataFrame:
    """Return one row per file that is a JSON object, with a typed column for each payload field.

    Types are merged across all files. Arrays and objects become arrays and structs, and fields
    with conflicting types fall back to string.
    """
    objects = materialize(parse_files(files).where("is_object").drop("body"))
    fields = (
        TypedField(key, shape, payload)
        for payload, shapes in infer_field_shapes(objects, "payload").items()
        for key, shape in shapes.items()
    )
    return objects.select(
        *exprs(
            "folder", "seq", "id", "op", "ts", f"{truncate_to_timestamp('ts')} AS dt"
        ),
        *(
            field.value().alias(field.name)
            for field in sorted(fields, key=attrgetter("name"))
        ),
    )


def json_schema_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each folder's payload schema from all its files, and publish it as ``schemas``."""
    schemas = profile_field_types(parse_files(read_table(spark, data_dir, "log_files")))
    return TableStore(spark, output_dir).publish({"schemas": schemas}).read("schemas")


def inferred_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw events into typed create and update columns using an inferred schema."""
    return build_inferred_view(read_table(spark, data_dir, "log_files"))
