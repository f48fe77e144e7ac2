"""Schema helpers for payloads with both declared and undeclared fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from chronoledger.changelog import RESERVED_NAMES
from chronoledger.domains import PAYLOADS


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return a common type that JSON values of either input type can be read as."""
    if left == right or right == NullType():
        return left
    if left == NullType():
        return right
    if isinstance(left, StructType) and isinstance(right, StructType):
        merged = {field.name: field.dataType for field in left}
        for field in right:
            merged[field.name] = wider_type(
                merged.get(field.name, NullType()), field.dataType
            )
        return StructType([StructField(name, merged[name]) for name in sorted(merged)])
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(wider_type(left.elementType, right.elementType))
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    return StringType()


def get_payload_types(schema: DataType) -> list[StructType]:
    """Return the ``data`` and ``set`` types, using an empty struct if missing or not a struct."""
    field_types = {
        field.name: field.dataType for field in getattr(schema, "fields", ())
    }
    payload_types = (field_types.get(name) for name in PAYLOADS)
    return [
        dtype if isinstance(dtype, StructType) else StructType()
        for dtype in payload_types
    ]


def rename_reserved_fields(df: DataFrame) -> DataFrame:
    """Add a ``payload_`` prefix to payload fields that collide with reserved column names."""
    for payload, payload_type in zip(PAYLOADS, get_payload_types(df.schema)):
        names = [
            f"payload_{n}" if n.lower() in RESERVED_NAMES else n
            for n in payload_type.names
        ]
        if names != payload_type.names:
            renamed = [
                StructField(name, field.dataType)
                for name, field in zip(names, payload_type)
            ]
            df = df.withColumn(payload, F.col(payload).cast(StructType(renamed)))
    return df
