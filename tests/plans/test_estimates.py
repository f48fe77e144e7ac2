"""Test approximate aggregates and sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from chronoledger.definitions import with_dependencies
from chronoledger.domains import DOMAINS
from chronoledger.plans.customers.sampling import whole_customer_sample
from chronoledger.plans.money.patterns import approx_transaction_quantiles
from chronoledger.plans.upkeep.estimates import (
    approx_active_entities,
    approx_busiest_entities,
)
from chronoledger.sources.store import TableStore
from tests.support.comparing import run_sql, values


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(sql, data_dir):
    return sorted(zip(*run_sql(with_dependencies(sql), data_dir).to_pydict().values()))


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = run_exact_query(
        """WITH seen AS (SELECT DISTINCT domain, id, epoch_ms(ts)::DATE AS day FROM log_events)
           SELECT domain, days.day, count(*) FILTER (seen.day = days.day), count(DISTINCT id)
           FROM (SELECT DISTINCT domain, day FROM seen) days JOIN seen USING (domain)
           WHERE days.day - seen.day BETWEEN 0 AND 29 GROUP BY ALL""",
        data_dir,
    )
    actual = sorted(approx_active_entities(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_heavy_hitters_are_found_with_exact_counts(spark, data_dir):
    expected = run_exact_query(
        """SELECT domain, id, count(*) AS own, sum(count(*)) OVER (PARTITION BY domain) AS total
           FROM log_rows WHERE id IS NOT NULL GROUP BY domain, id QUALIFY own * 100 >= total""",
        data_dir,
    )
    heavy_hitters_df = approx_busiest_entities(spark, data_dir)
    assert values(heavy_hitters_df, *heavy_hitters_df.columns) == expected


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_group = defaultdict(list)
    select_sql = "SELECT domain, date_trunc('month', epoch_ms(ts))::DATE, abs(amount)"
    for domain, month, amount in run_exact_query(
        f"{select_sql} FROM value_transactions", data_dir
    ):
        amounts_by_group[domain, month].append(amount)
    actual = approx_transaction_quantiles(spark, data_dir).collect()
    assert len(actual) == 3 * len(amounts_by_group)
    for domain, month, percentile, count, amount in actual:
        sorted_amounts = amounts_by_group[domain, month]
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        tolerance = 0.002 * count + 1
        assert count == len(sorted_amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_sample_contains_all_events_for_about_ten_percent_of_owners(
    spark, data_dir, tmp_path
):
    events = run_exact_query(
        "SELECT domain, seq, id, ts, owner FROM events_by_owner", data_dir
    )
    sample_df = whole_customer_sample(spark, data_dir, str(tmp_path))
    actual = values(sample_df, *sample_df.columns)
    sampled_owners = {row[-1] for row in actual}
    owner_count = len({row[-1] for row in events})
    assert actual == [row for row in events if row[-1] in sampled_owners]
    assert abs(len(sampled_owners) - owner_count / 10) <= 1.5 * owner_count**0.5 + 1
    store = TableStore(spark, str(tmp_path))
    assert [store.read(d.name).schema for d in DOMAINS] == [
        d.log_schema for d in DOMAINS
    ]
    assert sum(store.read(domain.name).count() for domain in DOMAINS) == len(actual)
