"""Generate small random input tables with many edge cases.

All data is synthetic, including contact details and corrupt files. Timestamps cluster around month
boundaries and exact report thresholds, and keys can be shared or missing. Events include timestamp
ties, duplicates and late arrivals, and one hot key accounts for about a third of each log.
"""

from __future__ import annotations

import json
from random import Random

from chronoledger.domains import DOMAINS, Domain
from chronoledger.functions.times import DAY, HOUR, MINUTE
from tests.support.building import ms, utc_datetime

_ANCHOR_TIMES_MS = [
    ms(day)
    for day in (
        "2024-03-10T02:30",
        "2024-06-30",
        "2024-07-01",
        "2024-09-29",
        "2024-10-01",
        "2024-11-01",
        "2024-11-03T05:30",
        "2024-12-01",
        "2024-12-30",
    )
]
_OFFSETS_MS = (
    -MINUTE,
    -1,
    0,
    0,
    1,
    400,
    999,
    1000,
    MINUTE,
    MINUTE + 1,
    2 * MINUTE,
    HOUR,
    DAY,
)
_JITTER_MS = (0, -0.001)
_ARRIVAL_LAGS_MS = (
    -5,
    0,
    0,
    0,
    0.5,
    1000,
    HOUR,
    HOUR + 1,
    DAY,
    DAY + 1,
    35 * DAY,
    150 * DAY,
)

_KEYS = ("k1", "k1", "k2", "k3", "k4", "k5", "K1", " k1", "")
_FIELD_VALUES = {
    "account_id": _KEYS,
    "card_id": _KEYS,
    "savings_account_id": _KEYS,
    "name": ("Ona Brel", 'Ty "Q" \\ Ost', ""),
    "address": ("1 Quay", "1 QUAY", "2 Lane\r\n\tŁódź 𠮷", "[${x}]"),
    "email": (
        *(f"user{n}@mail.example" for n in range(150)),
        " USER1@mail.example ",
        "",
    ),
    "phone_number": (*(f"00{n}" for n in range(150)), "+0 0-1", "none"),
    "card_number": ("0001", "0002"),
    "credit_used": (0, 10, 10, 20, 30, -10, 41, 5_000_000_000),
    "monthly_limit": (0, 20, 25, 100),
    "balance": (0, 10, 10, 20, 30, -10, 41, 47, 7_000_000_000),
    "interest_rate_percent": (0.0, 1.5, 3.0),
    "status": (
        "PENDING",
        "ACTIVE",
        "ACTIVE",
        "ACTIVE",
        "CLOSED",
        "BLOCKED",
        "active",
        "",
    ),
}

_UNEXPECTED_VALUES = (
    None,
    True,
    "7",
    7,
    6183423994.5,
    [],
    [1, "a:"],
    {"z": 1.0, "a": {"b": None}},
    "",
)
_UNEXPECTED_FIELD_NAMES = (
    "memo",
    "Status",
    "terminal.code",
    "it's",
    "balance",
    "card_id",
    "credit_used",
)
_MALFORMED_BODIES = (
    None,
    "",
    "null",
    "[]",
    "try again",
    '{"id": "x", "ts": 1',
    '{"id":"x","ts":1} x',
)


def _random_time_ms(rng: Random, anchors: list[int] = _ANCHOR_TIMES_MS) -> int:
    return rng.choice(anchors) + rng.choice(_OFFSETS_MS)


def _random_payload(
    rng: Random, field_names: tuple[str, ...], fill_rate: float
) -> dict:
    return {
        name: rng.choice(_FIELD_VALUES[name])
        for name in field_names
        if rng.random() < fill_rate
    }


def _random_events(
    rng: Random, domain: Domain, num_records: int, num_updates: int
) -> list[dict]:
    ids = [
        "busy",
        "",
        "é",
        "𠮷",
        "ｚ",
        *(f"{domain.prefix}{n}" for n in range(num_records)),
    ]
    anchors_by_id = {
        record_id: _ANCHOR_TIMES_MS[rng.randrange(8) :][: rng.randint(1, 9)]
        for record_id in ids
    }
    anchors_by_id["busy"] = _ANCHOR_TIMES_MS
    events = [
        {
            "id": record_id,
            "op": "c",
            "ts": anchors_by_id[record_id][0]
            - rng.choice((MINUTE, MINUTE, MINUTE + 1, 0)),
            "data": _random_payload(rng, domain.created, 0.9),
        }
        for record_id in ids
    ]
    events[0].update(
        ts=_ANCHOR_TIMES_MS[0] - HOUR, data={**events[0]["data"], domain.key: "k1"}
    )
    for _ in range(num_updates):
        record_id = "busy" if rng.random() < 0.4 else rng.choice(ids)
        event = {
            "id": record_id,
            "op": "u",
            "ts": _random_time_ms(rng, anchors_by_id[record_id]),
        }
        event["set"] = _random_payload(
            rng, domain.updated, 0.5 if record_id == "busy" else 0.35
        )
        faults = (
            {"id": None},
            {"ts": None},
            {"op": rng.choice((None, "C", "d"))},
            {"set": None},
            {"op": "c", "data": _random_payload(rng, domain.created, 0.7)},
            {"op": "c", "data": _random_payload(rng, domain.created, 0.7), "set": None},
        )
        events.append({**event, **(rng.choice(faults) if rng.random() < 0.2 else {})})
    events += rng.sample(events, 8)
    rng.shuffle(events)
    return events


def _random_landing_time(rng: Random, event: dict):
    return utc_datetime(
        (event["ts"] or _ANCHOR_TIMES_MS[0]) + rng.choice(_ARRIVAL_LAGS_MS)
    )


def _log(rng: Random, domain: Domain, num_hot_row_copies: int) -> list[dict]:
    rows = [
        {**event, "seq": 3 * index, "landed_at": _random_landing_time(rng, event)}
        for index, event in enumerate(_random_events(rng, domain, 14, 170))
    ]
    return rows + rng.sample(rows, 10) + [rng.choice(rows)] * num_hot_row_copies


def _random_body(rng: Random, event: dict) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_MALFORMED_BODIES)
    document = dict(event)
    for payload in ("data", "set"):
        if document.get(payload) and rng.random() < 0.3:
            unexpected_field = {
                rng.choice(_UNEXPECTED_FIELD_NAMES): rng.choice(_UNEXPECTED_VALUES)
            }
            document[payload] = {**document[payload], **unexpected_field}
    if rng.random() < 0.08:
        document[rng.choice(("id", "op", "ts", "set"))] = rng.choice(("1", 1.5, [1]))
    return json.dumps(
        document, indent=rng.choice((None, 2)), ensure_ascii=rng.random() < 0.5
    )


def _random_files(rng: Random) -> list[dict]:
    return [
        {
            "folder": domain.name if rng.random() < 0.9 else "Cards/old 100%",
            "file_name": f"{event['ts']}.json",
            "landed_at": utc_datetime(_random_time_ms(rng, _ANCHOR_TIMES_MS[-4:])),
            "body": _random_body(rng, event),
        }
        for domain in DOMAINS
        for event in _random_events(rng, domain, 2, 50)
    ]


def _random_requests(rng: Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "account_id": rng.choice((*_KEYS, "unknown", None)),
            "as_of": (
                utc_datetime(_random_time_ms(rng) + rng.choice(_JITTER_MS))
                if request_id % 20
                else None
            ),
        }
        for request_id in range(150)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the input tables. One log also contains a heavily duplicated row."""
    rng = Random(seed)
    hot_row_domain = rng.choice(DOMAINS)
    logs = {
        domain.table: _log(rng, domain, 60 * (domain is hot_row_domain))
        for domain in DOMAINS
    }
    return {
        **logs,
        "log_files": _random_files(rng),
        "state_requests": _random_requests(rng),
    }
