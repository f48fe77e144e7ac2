"""Test each report on a small input against manually computed results."""

from datetime import date
from itertools import accumulate

import pytest

from chronoledger.catalog import QUERIES
from chronoledger.functions.times import DAY, HOUR, MINUTE
from tests.support.ahead import precompute_cases
from tests.support.building import create, ms, make_raw_file, update, write_tables
from tests.support.comparing import values

JAN, FEB, MAR, JUL = (ms(f"2024-{month:02}-01") for month in (1, 2, 3, 7))
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_savings_events(*amounts, gap=1):
    """Build a zero-balance savings create event followed by one balance change per amount."""
    balances = enumerate(accumulate(amounts), 1)
    return [
        create("s", 0, balance=0),
        *(update("s", n * gap, balance=b) for n, b in balances),
    ]


# Query name -> (input tables, columns to compare, expected values in sorted order).
CASES = {
    "monthly_statements": (
        {
            "savings_log": [
                create("s", JAN, balance=100),
                update("s", FEB - 1, balance=130),
                update("s", MAR, balance=80),
                update("s", MAR, balance=85),
            ]
        },
        "month, opening, increases, decreases, transactions, closing",
        [
            (JANUARY, None, 30, 0, 1, 130),
            (FEBRUARY, 130, 0, 0, 0, 130),
            (MARCH, 130, 5, 50, 2, 85),
        ],
    ),
    "daily_book_totals": (
        {
            "savings_log": [
                create("s", JAN, balance=100, status="ACTIVE"),
                update("s", JAN + 2 * DAY, status="CLOSED"),
            ],
            "card_log": [
                create("c", JAN + DAY - 1, credit_used=7, status="active"),
                create("d", JAN + 2 * DAY, status="ACTIVE"),
            ],
        },
        "day(day), total_balance, total_credit_used, active_savings, active_cards",
        [(1, 100, 7, 1, 0), (2, 100, 7, 1, 0), (3, 100, 7, 0, 1)],
    ),
    "savings_interest_accrual": (
        {
            "savings_log": [
                create("s", FEB - 2 * DAY, balance=100),
                update("s", FEB - DAY, balance=3650, interest_rate_percent=10.0),
                update("s", FEB + 9 * DAY, interest_rate_percent=20.0),
            ]
        },
        "month, covered_ms, average_balance, round(interest,9)",
        [(JANUARY, 2 * DAY, 1875, 1), (FEBRUARY, 29 * DAY, 3650, 9 + 2 * 20)],
    ),
    "late_event_restatement": (
        {
            "savings_log": [
                create("s", JAN, balance=1),
                update("s", FEB - 1, landed=FEB, balance=2),
                create("unseen", FEB, landed=MAR, balance=5),
            ]
        },
        "id, month, reported_balance, restated_balance, late_events",
        [("s", JANUARY, 1, 2, 1), ("unseen", FEBRUARY, None, 5, 1)],
    ),
    "dormant_products": (
        {
            "savings_log": [
                create("idle", 0, balance=1, status="ACTIVE"),
                update("idle", 10 * DAY, balance=2),
                update("idle", 50 * DAY, balance=2),
                create("nearly", 10 * DAY + 1, status="ACTIVE"),
            ],
            "card_log": [create("unused", 0, status="ACTIVE"), update("x", 100 * DAY)],
        },
        "id, idle_since_ts, idle_days, current_value",
        [("idle", 10 * DAY, 90, 2), ("unused", 0, 100, None)],
    ),
    "card_status_transitions": (
        {
            "card_log": [
                create("c", 0, status="PENDING"),
                update("c", 10, status="ACTIVE"),
                update("c", 15, status="ACTIVE"),
                update("c", 40, status="PENDING"),
                update("c", 40, status="ACTIVE"),
            ]
        },
        "from_status, to_status, transitions, cards, mean_wait_ms, max_wait_ms, expected",
        [
            ("ACTIVE", "PENDING", 1, 1, 30, 30, False),
            ("PENDING", "ACTIVE", 2, 1, 5, 10, True),
        ],
    ),
    "card_lifecycle_cohorts": (
        {
            "card_log": [
                create("a", JAN, status="ACTIVE"),
                update("a", JAN + 90 * DAY, status="CLOSED"),
                create("b", JAN),
                update("b", JAN + 5, status="ACTIVE"),
                update("b", JAN + 90 * DAY + 1, status="CLOSED"),
                create("c", FEB, status="PENDING"),
            ]
        },
        "month, opened, activated, closed, closed_in_90_days, median_activation_ms",
        [(JANUARY, 2, 2, 2, 1, 2.5), (FEBRUARY, 1, 0, 0, 0, None)],
    ),
    "card_over_limit_periods": (
        {
            "card_log": [
                create("c", 1, credit_used=10, monthly_limit=10),
                update("c", 2, credit_used=19),
                update("c", 3, credit_used=12),
                update("c", 4, monthly_limit=12),
                update("c", 5, monthly_limit=0),
            ]
        },
        "from_ts, to_ts, peak_excess",
        [(2, 4, 9), (5, None, 12)],
    ),
    "card_status_outlook": (
        {
            "card_log": [
                create("a", JAN, status="ACTIVE"),
                create("b", JAN, status="ACTIVE"),
                update("b", FEB, status="CLOSED"),
            ]
        },
        "status, months_ahead, expected_cards",
        [("ACTIVE", n, 0.5**n) for n in range(1, 13)]
        + [("CLOSED", n, 2 - 0.5**n) for n in range(1, 13)],
    ),
    "snapshot_diff": (
        {
            "account_log": [
                create("undone", JAN, email="a"),
                update("undone", JUL, email="b"),
                update("undone", JUL + 1, email="a"),
                create("moved", JUL - 1, email="a"),
                update("moved", JUL, email="b", address=""),
                create("new", JUL, name="N"),
                create("future", ms("2024-10-01"), name="F"),
            ]
        },
        "id, change_type, changed_fields, events",
        [("moved", "changed", "address,email", 1), ("new", "added", "name", 1)],
    ),
    "envelope_audit": (
        {
            "card_log": [
                update("c", 1),
                create("c", 1),
                {**update(None, None), "op": "d"},
                {**update("d", 1), "op": "c"},
                *[{**create("e", 1), "seq": 5}] * 2,
            ]
        },
        "seq, issue",
        [
            *[(1, "no_create_first"), (2, "later_create"), (2, "tied_ts")],
            *[(3, "null_id"), (3, "null_ts"), (3, "unknown_op")],
            *[(4, "payload_mismatch"), (5, "repeated_row")],
        ],
    ),
    "late_arrival_report": (
        {
            "card_log": [
                update("c", JAN + 2, landed=JAN + 2 + HOUR),
                update("c", JAN + 1, landed=JAN + 2 + HOUR),
                update("c", JAN, landed=JAN + DAY + 1),
            ]
        },
        "day(landed_day), events, over_hour, over_day, out_of_order, max_lag_ms",
        [(1, 2, 1, 0, 0, HOUR + 1), (2, 1, 1, 1, 1, DAY + 1)],
    ),
    "link_integrity": (
        {
            "account_log": [
                *(update(account, 1, card_id="K") for account in "aab"),
                update("c", 1, card_id="ok"),
            ],
            "card_log": [
                *(create(c, 1, card_id="k") for c in "xy"),
                create("z", 1, card_id="ok"),
            ],
        },
        "link_key, problem, linkers, holders",
        [
            *[("K", "dangling", 2, 0), ("K", "shared", 2, 0)],
            *[("k", "duplicate_key", 0, 2), ("k", "never_linked", 0, 2)],
        ],
    ),
    "schema_drift_report": (
        {
            "log_files": [
                make_raw_file(body, "savings_accounts")
                for body in (
                    {
                        "data": {
                            "balance": "1",
                            "interest_rate_percent": 2,
                            "status": None,
                        }
                    },
                    *[{"set": {"savings_account_id": None}}] * 2,
                )
            ]
        },
        "payload, field_name, problem, files",
        [
            ("data", "balance", "wrong_type", 1),
            ("data", "savings_account_id", "missing", 1),
            ("data", "status", "explicit_null", 1),
            ("set", "savings_account_id", "undeclared", 2),
        ],
    ),
    "field_change_audit": (
        {
            "savings_log": [
                create("s", 1, balance=5),
                update("s", 2, balance=5, status=""),
            ]
        },
        "seq, field_name, old_text, new_text, old_number, new_number",
        [(1, "balance", None, None, None, 5), (2, "status", None, "", None, None)],
    ),
    "compacted_account_history": (
        {
            "account_log": [
                create("a", 1000, email="x"),
                update("a", 2000, card_id="k", email="x"),
                update("a", 3100, email="y"),
                update("a", 3900, email="x"),
            ]
        },
        "seq, email, events, right(eff_from,2), right(eff_to,2), is_current",
        [
            (1, "x", 2, "01", "03", 0),
            (3, "y", 1, "03", "03", 0),
            (4, "x", 1, "03", "00", 1),
        ],
    ),
    "resent_event_dedup": (
        {
            "card_log": [
                *[{**update("c", 1, landed=9), "seq": 1}] * 2,
                update("c", 1, landed=5),
                {**update("c", 1), "set": None},
            ]
        },
        "seq, copies, sends, unix_millis(first_landed_at)",
        [(1, 3, 2, 5), (4, 1, 1, 1)],
    ),
    "largest_transactions": (
        {"savings_log": make_savings_events(5, -9, 0, 9, 7, -7)},
        "place, ts, amount",
        [(1, 2, -9), (2, 4, 9), (3, 5, 7)],
    ),
    "transaction_velocity": (
        {
            "savings_log": [
                *make_savings_events(1, -2, 4, gap=DAY // 2),
                update("s", 3 * DAY // 2, balance=11),
            ]
        },
        "amount, count_24h, turnover_24h, net_24h",
        [(-2, 2, 3, -1), (1, 1, 1, 1), (4, 3, 14, 10), (8, 3, 14, 10)],
    ),
    "transaction_outliers": (
        {"savings_log": make_savings_events(1, 2, 3, 4, 5, 6, 7, 8, 30, -31)},
        "amount, median_size, spread",
        [(-31, 5.5, 2.5)],
    ),
    "card_repayments_from_savings": (
        {
            "account_log": [update("a", 0, card_id="k", savings_account_id="k")],
            "card_log": [
                create("c", 0, card_id="k", credit_used=30),
                *(update("c", n * HOUR, credit_used=30 - 10 * n) for n in (1, 2)),
            ],
            "savings_log": [
                create("s", 0, savings_account_id="k", balance=100),
                update("s", HOUR - MINUTE, balance=90),
                update("s", HOUR + 5, balance=80),
                update("s", 2 * HOUR + MINUTE + 1, balance=70),
            ],
        },
        "owner, card_ts, savings_ts, repaid",
        [("a", HOUR, HOUR + 5, 10)],
    ),
    "concurrent_active": (
        {
            "account_log": [update("a", 0, card_id=key) for key in "xyz"],
            "card_log": [
                *(
                    create(key, n, card_id=key, status="ACTIVE")
                    for n, key in enumerate("xyz", 1)
                ),
                update("x", 4, status="BLOCKED"),
                update("x", 5, status="ACTIVE"),
                update("y", 5, status="CLOSED"),
            ],
        },
        "owner, from_ts, to_ts, active_count",
        [("a", 2, 3, 2), ("a", 3, 4, 3), ("a", 4, None, 2)],
    ),
    "bitemporal_history_job": (
        {
            "savings_log": [
                update("s", 3000, landed=10, balance=3),
                create("s", 1000, landed=20, balance=1, status="new"),
                update("s", 2000, landed=30, balance=2),
            ]
        },
        "seq, unix_millis(known_from), unix_millis(known_to), right(eff_to,2), balance, status",
        [
            *[(1, 10, 20, "00", 3, None), (1, 20, None, "00", 3, "new")],
            *[(2, 20, 30, "03", 1, "new"), (2, 30, None, "02", 1, "new")],
            (3, 30, None, "03", 2, "new"),
        ],
    ),
    "star_schema_job": (
        {
            "account_log": [
                update("b", 2, card_id="k"),
                update("a", 3, card_id="k", address="Z"),
            ],
            "card_log": [
                create("c", 0, card_id="k", credit_used=0),
                update("c", 1, credit_used=1),
                update("c", 2, credit_used=3, status="ACTIVE"),
                update("c", 3, credit_used=0, status="ACTIVE"),
            ],
        },
        "seq, amount, product_seq, status, account_seq, address",
        [
            (2, 1, 1, None, None, None),
            (3, 2, 3, "ACTIVE", 1, None),
            (4, -3, 3, "ACTIVE", 2, "Z"),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    cases_dir = tmp_path_factory.mktemp("cases")

    def run_case(name):
        tables, columns, _ = CASES[name]
        result_df = QUERIES[name](spark, write_tables(cases_dir / name, tables))
        return values(result_df, *columns.split(", "))

    yield from precompute_cases(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_manually_computed_result(request, outcomes, name):
    assert outcomes[request.node.nodeid].result() == CASES[name][2]
