"""Registry of the queries that run on a directory of input tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chronoledger.incremental.current import scd1_incremental_upsert
from chronoledger.incremental.daily_totals import daily_transactions_backfill
from chronoledger.incremental.history import scd2_incremental_merge
from chronoledger.incremental.timeline import timeline_incremental_refresh
from chronoledger.models import balance_forecast, card_closure, segments, status_outlook
from chronoledger.plans.cards import lifecycle
from chronoledger.plans.customers import (
    activities,
    checks,
    current,
    households,
    links,
    sampling,
    timeline,
    versions,
)
from chronoledger.plans.history import bitemporal, changes, dimensions, snapshots
from chronoledger.plans.money import patterns, star_schema, statements, transactions
from chronoledger.plans.upkeep import audits, discovery, estimates, rewrites
from chronoledger.raw import archive, evolution, ingest, schemaless, schemas, validation

_QUERIES = (
    bitemporal.bitemporal_history_job,
    changes.field_change_audit,
    changes.compacted_account_history,
    dimensions.scd1_accounts,
    dimensions.scd1_cards,
    dimensions.scd1_savings,
    dimensions.current_state_json,
    dimensions.scd2_accounts,
    dimensions.scd2_cards,
    dimensions.scd2_savings,
    dimensions.history_json_export,
    snapshots.snapshot_at_time,
    snapshots.snapshot_diff,
    activities.activities_same_instant,
    activities.activities_within_minute,
    activities.activity_kinds,
    checks.link_timing,
    checks.detach_lag,
    checks.concurrent_active,
    checks.link_integrity,
    current.current_account_cards,
    current.current_denormalized,
    current.current_customer_view,
    households.related_account_clusters,
    links.link_periods,
    sampling.whole_customer_sample,
    timeline.account_timeline,
    timeline.as_of_lookup,
    versions.same_instant_pairs,
    versions.overlap_cards,
    versions.overlap_savings,
    patterns.largest_transactions,
    patterns.transaction_velocity,
    patterns.transaction_outliers,
    patterns.card_repayments_from_savings,
    patterns.approx_transaction_quantiles,
    star_schema.star_schema_job,
    statements.monthly_statements,
    statements.daily_book_totals,
    statements.savings_interest_accrual,
    statements.late_event_restatement,
    statements.dormant_products,
    transactions.value_transactions,
    transactions.customer_transactions,
    transactions.transaction_summary,
    lifecycle.card_status_transitions,
    lifecycle.card_lifecycle_cohorts,
    lifecycle.card_over_limit_periods,
    audits.record_counts,
    audits.envelope_audit,
    audits.late_arrival_report,
    discovery.discovery_preview,
    estimates.approx_active_entities,
    estimates.approx_busiest_entities,
    rewrites.unified_event_log,
    rewrites.sorted_log_export,
    rewrites.resent_event_dedup,
    rewrites.log_retention_compaction,
    archive.small_file_compaction,
    evolution.schema_evolution_merge,
    ingest.raw_ingest_job,
    schemaless.scd1_schemaless_job,
    schemaless.scd2_schemaless_job,
    schemas.json_schema_inference,
    schemas.inferred_schema_discovery,
    validation.raw_file_quarantine,
    validation.schema_drift_report,
    scd1_incremental_upsert,
    daily_transactions_backfill,
    scd2_incremental_merge,
    timeline_incremental_refresh,
    balance_forecast.savings_balance_forecast,
    card_closure.card_closure_model,
    segments.customer_segments,
    status_outlook.card_status_outlook,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _QUERIES
}


def requires_output_dir(query: Callable[..., DataFrame]) -> bool:
    """Return whether a query takes an ``output_dir`` to write its own tables or models."""
    return "output_dir" in inspect.signature(query).parameters
