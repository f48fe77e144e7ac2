"""Run a job: parse the JSON logs once, write every table, then publish them all in one commit.

A failed run publishes nothing, and the next run overwrites the output of the last successful one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from chronoledger.changelog import BankLogs
from chronoledger.jobs import steps
from chronoledger.sources.json_logs import load_json_logs
from chronoledger.sources.scratch import scratch_scope
from chronoledger.sources.store import TableStore, StoreTransaction

Step = Callable[[StoreTransaction, BankLogs], None]

JOBS: dict[str, tuple[Step, ...]] = {
    "discovery": (steps.write_discovery,),
    "type1": (steps.write_quarantine, steps.write_type1),
    "type2": (steps.write_quarantine, steps.write_type2),
    "timeline": (steps.write_quarantine, steps.write_timeline),
    "transactions": (steps.write_quarantine, steps.write_transactions),
    "activities": (steps.write_quarantine, steps.write_activities),
}

WAREHOUSE_MODES = ("type1", "type2")


@scratch_scope()
def _run(
    spark: SparkSession,
    job: Sequence[Step],
    root: str,
    output: str,
    **read_options: bool,
) -> TableStore:
    if not root or not output:
        raise ValueError(
            "Both the root folder of the logs and an output folder are required"
        )
    logs = load_json_logs(spark, root, **read_options)
    store = TableStore(spark, output)
    with store.update() as txn:
        for step in job:
            step(txn, logs)
    return store


def run_job(
    spark: SparkSession, name: str, root: str, output: str, **read_options: bool
) -> TableStore:
    """Run one of ``JOBS``, passing ``read_options`` to ``load_json_logs``."""
    if name not in JOBS:
        raise ValueError(f"Unknown job {name!r}; choose one of {', '.join(JOBS)}")
    return _run(spark, JOBS[name], root, output, **read_options)


def run_warehouse(
    spark: SparkSession, mode: str, root: str, output: str, **read_options: bool
) -> TableStore:
    """Run discovery followed by the SCD Type 1 or Type 2 rebuild as a single job."""
    if mode not in WAREHOUSE_MODES:
        raise ValueError(
            f"Unknown mode {mode!r}; choose one of {', '.join(WAREHOUSE_MODES)}"
        )
    return _run(spark, JOBS["discovery"] + JOBS[mode], root, output, **read_options)
