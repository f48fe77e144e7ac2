"""Typed columns for payload fields that are not known in advance.

Each column is derived from the field's raw text, which is stored alongside it. Type widening
therefore never rewrites stored rows: new rows populate a new column, and existing rows are cast
from their raw text on read.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from chronoledger.changelog import RESERVED_NAMES
from chronoledger.functions.expressions import quoted
from chronoledger.raw.parsing import DOCUMENT_STATE_EXPR
from chronoledger.sources.payloads import wider_type

FIELD_VALUE_SCHEMA = (
    "field_name string, column_type string, text_value string, number_value double"
)


def _add_checksum_suffix(base_name: str, key: str) -> str:
    return f"{base_name}_{zlib.crc32(key.encode()):x}"


def _to_concrete_type(shape: DataType, storable: bool) -> DataType:
    """Convert a shape to a column type: ``NullType`` becomes string and ``{}`` gets a null field.

    With ``storable``, struct field names that differ only in case get a checksum suffix.
    """
    if isinstance(shape, ArrayType):
        return ArrayType(_to_concrete_type(shape.elementType, storable))
    if not isinstance(shape, StructType):
        return StringType() if shape == NullType() else shape
    lowercase_names = [name.lower() for name in shape.names]
    names = (
        (
            _add_checksum_suffix(name, name)
            if storable and lowercase_names.count(name.lower()) > 1
            else name
        )
        for name in shape.names
    )
    fields = [
        StructField(n, _to_concrete_type(field.dataType, storable))
        for n, field in zip(names, shape)
    ]
    return StructType(fields or [StructField("_none", StringType())])


@dataclass(frozen=True)
class TypedField:
    """A payload field mapped to a typed column.

    Attributes:
        key: The field's name in the JSON.
        shape: The narrowest type that fits all its values, with ``NullType`` where none is known.
        payload: ``data`` or ``set``; empty for a field of a record's state.
        added: When the column was added, if recorded.
        widenings: The number of times the type has been widened since it was added.
    """

    key: str
    shape: DataType
    payload: str = ""
    added: str = ""
    widenings: int = 0

    @classmethod
    def all_in(cls, schema: Iterable[StructField]) -> dict[str, TypedField]:
        """Read each field's latest definition from column metadata, keyed by ``name``."""
        column_metadata = (
            column.metadata for column in schema if "widenings" in column.metadata
        )
        fields = (
            cls(
                **{
                    **metadata,
                    "shape": ArrayType.fromJson(
                        json.loads(metadata["shape"])
                    ).elementType,
                }
            )
            for metadata in sorted(
                column_metadata, key=lambda metadata: metadata["widenings"]
            )
        )
        return {field.name: field for field in fields}

    @property
    def name(self) -> str:
        """The column name, such as ``set_balance``.

        JSON keys are case-sensitive and may contain any character, while column names are
        case-insensitive and should be plain identifiers. A key such as ``Terminal.code`` is
        therefore sanitized and given a checksum suffix to keep it unique.
        """
        prefix = f"{self.payload}_" if self.payload else ""
        sanitized = prefix + re.sub("[^a-z0-9_]", "_", self.key.lower())
        is_safe = (
            sanitized == prefix + self.key
            and sanitized[:1].isalpha()
            and sanitized not in RESERVED_NAMES
        )
        return sanitized if is_safe else _add_checksum_suffix(sanitized, self.key)

    @property
    def column_type(self) -> str:
        """One of ``bigint, double, boolean, array, struct, string``."""
        return (
            _to_concrete_type(self.shape, storable=True)
            .simpleString()
            .partition("<")[0]
        )

    def value(self, payload: str = "") -> Column:
        """Extract the typed value from a parsed payload, which defaults to ``self.payload``."""
        payload = payload or self.payload
        fields = F.col(payload) if payload else F.expr(DOCUMENT_STATE_EXPR)
        raw_value = fields[self.key]["text"]
        data_type = _to_concrete_type(self.shape, storable=True)
        if isinstance(data_type, ArrayType | StructType):
            raw_value = F.from_json(
                raw_value, _to_concrete_type(self.shape, storable=False)
            )
        return raw_value.cast(data_type)

    def stored(self, value: Column) -> Column:
        """Alias a value to the stored column name and attach the metadata that ``all_in`` reads."""
        metadata = {**vars(self), "shape": ArrayType(self.shape).json()}
        return value.alias(self._stored_name, metadata=metadata)

    def read(self) -> Column:
        """Return the column in its current type, regardless of the type each row was stored with."""
        fallbacks = [self.value()] if self.widenings else []
        return F.coalesce(self._stored_name, *fallbacks).alias(self.name)

    @property
    def _stored_name(self) -> str:
        return f"_{self.widenings}_{self.name}" if self.widenings else self.name


def evolve_fields(
    existing_fields: dict[str, TypedField], incoming_fields: Iterable[TypedField]
) -> dict[str, TypedField]:
    """Merge incoming fields with the existing ones, adding fields and widening types as needed."""
    fields = dict(existing_fields)
    for new in incoming_fields:
        old = fields.setdefault(new.name, new)
        if (shape := wider_type(old.shape, new.shape)) != old.shape:
            widenings = (
                existing_fields[new.name].widenings + 1
                if new.name in existing_fields
                else 0
            )
            fields[new.name] = replace(old, shape=shape, widenings=widenings)
    return fields


def with_widened_types(df: DataFrame) -> DataFrame:
    """Return a stored table with one column per typed field, cast to its widest type."""
    passthrough_columns = (
        F.col(quoted(c.name)) for c in df.schema if "widenings" not in c.metadata
    )
    return df.select(
        *passthrough_columns, *(f.read() for f in TypedField.all_in(df.schema).values())
    )


def unpivot_fields(
    df: DataFrame, fields: Iterable[TypedField], *id_columns: str
) -> DataFrame:
    """Unpivot each non-null field into a row of ``id_columns`` and ``FIELD_VALUE_SCHEMA`` columns.

    Doubles go in ``number_value``. Other values go in ``text_value``, as JSON unless already strings.
    """

    def build_entry(field: TypedField) -> Column:
        value = text = F.col(field.name)
        if isinstance(field.shape, ArrayType | StructType):
            text = F.to_json(value.cast(_to_concrete_type(field.shape, storable=False)))
        value_columns = (
            (F.lit(None), value) if field.shape == DoubleType() else (text, F.lit(None))
        )
        entry = F.struct(F.lit(field.key), F.lit(field.column_type), *value_columns)
        return F.when(value.isNotNull(), entry.cast(entry_type))

    entry_type = StructType.fromDDL(FIELD_VALUE_SCHEMA)
    entries = F.array(F.lit(None).cast(entry_type), *map(build_entry, fields))
    return df.select(*id_columns, F.inline(F.array_compact(entries)))
