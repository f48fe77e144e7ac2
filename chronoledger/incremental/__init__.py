"""Incremental merges that match a full replay while recomputing only the affected rows.

Each merge takes a ``StoreTransaction`` and the new events. ``landing.merge_pending_rows`` supplies
batches from tables by landing time, and ``chronoledger.streaming`` supplies them from streams.
"""
