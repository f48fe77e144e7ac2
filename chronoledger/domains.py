"""Source table definitions for the change logs: schemas, business keys and monetary measures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
MONEY = LongType()
RATE = DoubleType()


@dataclass(frozen=True, eq=False)
class Domain:
    """Metadata for one source table.

    Attributes:
        name: The domain name, which is also the directory name of its JSON log.
        table: The name of its typed log table.
        key: The business key, which is distinct from the record ``id`` on events.
        fields: The declared fields and their types, in output order.
        created: The fields that a create event may include in ``data``.
        updated: The fields that an update event may include in ``set``.
        measure: The monetary field from which transactions are derived, if any.
        prefix: The prefix that disambiguates its columns when combined with another domain's.
    """

    name: str
    table: str
    key: str
    fields: Mapping[str, DataType]
    created: tuple[str, ...]
    updated: tuple[str, ...]
    prefix: str
    measure: str | None = None

    def payload_type(self, field_names: Iterable[str]) -> StructType:
        """Build the struct type for the given declared fields."""
        return struct_type(**{name: self.fields[name] for name in field_names})

    @property
    def log_schema(self) -> StructType:
        """The declared schema of the domain's change log."""
        return envelope_schema(
            self.payload_type(self.created), self.payload_type(self.updated)
        )


def struct_type(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def envelope_schema(create_schema: StructType, update_schema: StructType) -> StructType:
    """Build a change log schema from the create (``data``) and update (``set``) payload schemas."""
    return struct_type(
        seq=LongType(),
        id=TEXT,
        op=TEXT,
        ts=LongType(),
        data=create_schema,
        set=update_schema,
        landed_at=TimestampType(),
    )


ACCOUNTS = Domain(
    name="accounts",
    table="account_log",
    key="account_id",
    fields={
        "account_id": TEXT,
        "name": TEXT,
        "address": TEXT,
        "email": TEXT,
        "phone_number": TEXT,
        "card_id": TEXT,
        "savings_account_id": TEXT,
    },
    created=("account_id", "address", "email", "name", "phone_number"),
    updated=("address", "card_id", "email", "phone_number", "savings_account_id"),
    prefix="account",
)

CARDS = Domain(
    name="cards",
    table="card_log",
    key="card_id",
    fields={
        "card_id": TEXT,
        "card_number": TEXT,
        "credit_used": MONEY,
        "monthly_limit": MONEY,
        "status": TEXT,
    },
    created=("card_id", "card_number", "credit_used", "monthly_limit", "status"),
    updated=("credit_used", "monthly_limit", "status"),
    prefix="card",
    measure="credit_used",
)

SAVINGS = Domain(
    name="savings_accounts",
    table="savings_log",
    key="savings_account_id",
    fields={
        "savings_account_id": TEXT,
        "balance": MONEY,
        "interest_rate_percent": RATE,
        "status": TEXT,
    },
    created=("balance", "interest_rate_percent", "savings_account_id", "status"),
    updated=("balance", "interest_rate_percent", "status"),
    prefix="savings",
    measure="balance",
)

DOMAINS = (ACCOUNTS, CARDS, SAVINGS)

# An account links to a product by storing the product's business key as a foreign key.
PRODUCTS = (CARDS, SAVINGS)

# Fields of a table that combines all domains. Both products have a status, which is placed last.
ALL_FIELDS = {
    **{
        name: data_type
        for d in DOMAINS
        for name, data_type in d.fields.items()
        if name != "status"
    },
    "status": TEXT,
}

PAYLOADS = ("data", "set")
