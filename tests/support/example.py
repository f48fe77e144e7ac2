"""Sample events for a fictional customer's first three weeks, small enough to verify by hand."""

from __future__ import annotations

import json
from pathlib import Path

from tests.support.building import ms

# Each entry is (event time in UTC during 2020, domain, record ID, op, payload).
EVENTS = (
    (
        "01-01 07:30",
        "accounts",
        "A1",
        "c",
        {
            "account_id": "a1",
            "name": "Ona Brel",
            "address": "Old Quay",
            "phone_number": "0100",
            "email": "ona@first.example",
        },
    ),
    ("01-01 08:00", "accounts", "A1", "u", {"phone_number": "0200"}),
    ("01-01 15:00", "accounts", "A1", "u", {"savings_account_id": "sa1"}),
    (
        "01-01 15:00",
        "savings_accounts",
        "S1",
        "c",
        {
            "savings_account_id": "sa1",
            "balance": 0,
            "interest_rate_percent": 1.5,
            "status": "ACTIVE",
        },
    ),
    (
        "01-01 16:00",
        "accounts",
        "A1",
        "u",
        {"address": "New Lane", "email": "ona@next.example"},
    ),
    ("01-02 01:00", "accounts", "A1", "u", {"card_id": "c1"}),
    (
        "01-02 01:00",
        "cards",
        "C1",
        "c",
        {
            "card_id": "c1",
            "card_number": "0001",
            "credit_used": 0,
            "monthly_limit": 30000,
            "status": "PENDING",
        },
    ),
    ("01-02 09:00", "savings_accounts", "S1", "u", {"balance": 15000}),
    ("01-04 17:30", "cards", "C1", "u", {"status": "ACTIVE"}),
    ("01-04 17:31", "savings_accounts", "S1", "u", {"interest_rate_percent": 3.0}),
    ("01-06 12:30", "cards", "C1", "u", {"credit_used": 12000}),
    ("01-07 18:00", "cards", "C1", "u", {"credit_used": 19000}),
    ("01-10 09:30", "savings_accounts", "S1", "u", {"balance": 40000}),
    ("01-10 11:00", "cards", "C1", "u", {"credit_used": 0}),
    ("01-10 11:00", "savings_accounts", "S1", "u", {"balance": 21000}),
    ("01-15 09:00", "cards", "C1", "u", {"status": "CLOSED"}),
    ("01-15 09:01", "accounts", "A1", "u", {"card_id": ""}),
    ("01-15 09:01", "savings_accounts", "S1", "u", {"interest_rate_percent": 1.5}),
    ("01-16 08:30", "accounts", "A1", "u", {"card_id": "c2"}),
    (
        "01-16 08:30",
        "cards",
        "C2",
        "c",
        {
            "card_id": "c2",
            "card_number": "0002",
            "credit_used": 0,
            "monthly_limit": 70000,
            "status": "PENDING",
        },
    ),
    ("01-17 22:00", "cards", "C2", "u", {"status": "ACTIVE"}),
    ("01-17 22:01", "savings_accounts", "S1", "u", {"interest_rate_percent": 4.0}),
    ("01-18 15:30", "cards", "C2", "u", {"credit_used": 37000}),
    ("01-20 07:30", "savings_accounts", "S1", "u", {"balance": 33000}),
)


def example_time_ms(time: str) -> int:
    """Convert a sample event time (UTC, 2020) to epoch milliseconds."""
    return ms(f"2020-{time}")


def write_example(root: Path) -> str:
    """Write one JSON file per event, without a sequence number or landing time."""
    for time, domain, record_id, op, payload in EVENTS:
        event = {
            "id": record_id,
            "op": op,
            "ts": example_time_ms(time),
            "data" if op == "c" else "set": payload,
        }
        (root / domain).mkdir(parents=True, exist_ok=True)
        (root / domain / f"{example_time_ms(time)}.json").write_text(
            json.dumps(event, indent=2)
        )
    return str(root)
