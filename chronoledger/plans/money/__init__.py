"""Transactions derived from changes in savings balances and used card credit."""
