"""Property tests for change log invariants, run on random logs with slicing forced on."""

import pytest

from chronoledger.changelog import REPLAYABLE_FILTER, ChangeLog
from chronoledger.domains import CARDS, SAVINGS
from chronoledger.incremental.repair import find_invalid_intervals
from chronoledger.operators.replay import current_state, history
from chronoledger.plans.history.dimensions import with_json_state
from chronoledger.plans.money.transactions import transactions
from chronoledger.raw.parsing import parse_files
from chronoledger.raw.schemaless import document_history
from chronoledger.sources.scratch import materialize
from tests.support.building import make_change_log
from tests.support.comparing import assert_same_rows, values
from tests.support.odd_tables import generate_edge_case_tables


@pytest.fixture(
    scope="module", params=[(CARDS, 11), (SAVINGS, 12)], ids=["cards", "savings"]
)
def log(request, spark_at_scale):
    domain, seed = request.param
    return make_change_log(
        spark_at_scale, domain, *generate_edge_case_tables(seed)[domain.table]
    )


@pytest.fixture(scope="module")
def versions(log):
    return materialize(history(log))


def test_history_has_one_version_per_event_and_contiguous_intervals(log, versions):
    assert values(versions, "seq") == sorted(set(values(log.events, "seq")))
    assert find_invalid_intervals(versions).isEmpty()


def test_history_is_invariant_to_row_order_partitioning_and_duplicates(log, versions):
    shuffled_df = (
        log.rows.union(log.rows).repartition(5, "op").sortWithinPartitions("landed_at")
    )
    assert_same_rows(history(ChangeLog(log.domain, shuffled_df)), versions)


def test_opening_value_plus_transactions_equals_current_value(log, versions):
    measure = log.domain.measure
    not_null_filter = f"{measure} IS NOT NULL"
    totals = {}
    for _, _, record_id, value in values(
        versions.where(not_null_filter), "ts", "seq", "id", measure
    ):
        totals.setdefault(record_id, value)
    for record_id, amount in values(transactions(log), "id", "amount"):
        totals[record_id] += amount
    assert totals == dict(
        values(current_state(log).where(not_null_filter), "id", measure)
    )


def test_schemaless_replay_matches_typed_replay(log, versions):
    files_df = log.rows.distinct().selectExpr(
        "seq",
        "'any' AS folder",
        "'any' AS file_name",
        "landed_at",
        "to_json(struct(*)) AS body",
    )
    schemaless_df = document_history(
        materialize(parse_files(files_df).where(REPLAYABLE_FILTER))
    ).drop("folder")
    assert_same_rows(
        schemaless_df, with_json_state(versions, log).select(schemaless_df.columns)
    )
