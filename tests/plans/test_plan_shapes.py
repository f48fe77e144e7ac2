"""Check physical plans for scalability regressions."""

import re

import pytest

from chronoledger.catalog import QUERIES, requires_output_dir
from chronoledger.domains import CARDS
from chronoledger.operators.replay import states_at
from chronoledger.sources.tables import read_log
from tests.support.ahead import precompute_cases
from tests.support.comparing import values

# These queries' unpartitioned windows are bounded: one row per day, or a count set by a parameter.
GLOBAL_WINDOW_ALLOWLIST = {
    "daily_book_totals",
    "discovery_preview",
    "approx_busiest_entities",
}


def get_executed_plan(spark, data_dir, name):
    return (
        QUERIES[name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture(scope="module")
def plans(request, spark, odd_dir):
    yield from precompute_cases(
        request, lambda name: get_executed_plan(spark, odd_dir, name)
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not requires_output_dir(query)]
)
def test_no_cross_join_row_udf_or_global_window(request, plans, name):
    plan = plans[request.node.nodeid].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    global_window = re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    )
    assert not global_window or name in GLOBAL_WINDOW_ALLOWLIST


@pytest.mark.parametrize(
    "name",
    [
        "scd1_savings",
        "scd2_savings",
        "compacted_account_history",
        "card_over_limit_periods",
    ],
)
def test_replay_and_downstream_transforms_share_one_shuffle(spark, odd_dir, name):
    assert get_executed_plan(spark, odd_dir, name).count("Exchange ") == 1


def test_large_log_is_partitioned_by_id_and_slice(spark_at_scale, odd_dir):
    plan = get_executed_plan(spark_at_scale, odd_dir, "scd2_cards")
    assert re.search(r"hashpartitioning\(id#\d+, _slice_", plan)


def test_hot_key_filter_is_pushed_down_to_scan(spark_at_scale, odd_dir, capsys):
    QUERIES["scd2_cards"](spark_at_scale, odd_dir).explain("formatted")
    assert re.search(r"PushedFilters: .*\(id, ?\[?[^)]*busy", capsys.readouterr().out)


def test_timeline_replays_accounts_once_without_materializing_product_versions(
    spark, odd_dir
):
    files = QUERIES["account_timeline"](spark, odd_dir).inputFiles()
    log_names = {
        file.rpartition("/")[2] for file in files if file.endswith("_log.parquet")
    }
    assert log_names == {"card_log.parquet", "savings_log.parquet"}


def test_lookup_sorts_only_events_for_requested_ids(spark, odd_dir):
    log = read_log(spark, odd_dir, CARDS)
    probes_df = spark.sql("SELECT 'card3' AS id, 0L AS ts, 1L AS seq")
    sorted_events_df = spark.read.parquet(
        *states_at(log, probes_df, ["status"]).inputFiles()
    )
    assert set(values(sorted_events_df, "id")) == {"card3"}


def test_scans_prune_unused_columns(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    scans = " ".join(
        re.findall(
            "PushedFilters.*", get_executed_plan(session, odd_dir, "value_transactions")
        )
    )
    assert "IsNotNull(id)" in scans
    assert "balance" in scans
    assert not re.search("status|monthly_limit|landed_at", scans)
