"""Customer-level sampling that preserves full event histories and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoledger.changelog import BankLogs
from chronoledger.functions.expressions import quoted
from chronoledger.operators.frames import union_domains
from chronoledger.plans.customers.links import (
    get_events_with_owner,
    resolve_record_owners,
)
from chronoledger.sources.scratch import materialize
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_logs


def sample_events_by_owner(logs: BankLogs, fraction: float) -> dict[str, DataFrame]:
    """Return each domain's deduplicated events, with their ``owner``, for a fraction of the owners.

    Sampling hashes only the owner, so the selection is stable across reruns and new events.
    """
    sample_filter = f"shiftrightunsigned(xxhash64(owner), 11) < {int(fraction * 2**53)}"
    events = get_events_with_owner(logs, resolve_record_owners(logs))
    return {name: df.where(sample_filter).distinct() for name, df in events.items()}


def whole_customer_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Publish the three logs for a fraction of the customers, and return the sampled events."""
    logs = read_logs(spark, data_dir)
    samples = {
        name: materialize(df)
        for name, df in sample_events_by_owner(logs, fraction).items()
    }
    TableStore(spark, output_dir).publish(
        {
            log.domain.name: samples[log.domain.name].selectExpr(
                *map(quoted, log.rows.columns)
            )
            for log in logs
        }
    )
    return union_domains(
        {
            name: df.selectExpr("seq", "id", "ts", "owner")
            for name, df in samples.items()
        }
    )
