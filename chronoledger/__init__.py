"""Rebuild tables, histories and ledgers from create/update change logs with Spark."""

from chronoledger.changelog import BankLogs, ChangeLog
from chronoledger.domains import ACCOUNTS, CARDS, SAVINGS, Domain
from chronoledger.operators.replay import current_state, history
from chronoledger.sources.store import TableStore

__all__ = [
    "ACCOUNTS",
    "CARDS",
    "SAVINGS",
    "BankLogs",
    "ChangeLog",
    "Domain",
    "TableStore",
    "current_state",
    "history",
]
