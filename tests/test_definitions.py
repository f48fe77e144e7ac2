"""Tests that every query expressible in SQL exactly matches its SQL definition."""

import pytest

from chronoledger.catalog import QUERIES
from chronoledger.definitions import get_definition_sql
from tests.support.ahead import precompute_cases
from tests.support.comparing import assert_same_rows, run_sql

# These queries have no unique correct result. They are tested against brute force or on held-out data.
QUERIES_WITHOUT_SQL = {
    "approx_active_entities",
    "approx_busiest_entities",
    "approx_transaction_quantiles",
    "card_closure_model",
    "customer_segments",
    "inferred_schema_discovery",
    "savings_balance_forecast",
    "whole_customer_sample",
}


@pytest.fixture(scope="module")
def outcomes(request, spark, spark_at_scale, sample_dir, odd_dir):
    scenarios = {
        "sample": (spark, sample_dir),
        "odd_at_scale": (spark_at_scale, odd_dir),
    }

    def run_query_and_sql(name, tables):
        session, data_dir = scenarios[tables]
        return QUERIES[name](session, data_dir).toArrow(), run_sql(
            get_definition_sql(name), data_dir
        )

    yield from precompute_cases(request, run_query_and_sql)


@pytest.mark.parametrize("tables", ["sample", "odd_at_scale"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_sql_definition(request, outcomes, name, tables):
    actual, expected = outcomes[request.node.nodeid].result()
    assert (
        expected.num_rows > 0 or tables == "sample"
    ), "the odd tables should exercise every query"
    assert_same_rows(actual, expected)
