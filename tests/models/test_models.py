"""Tests that models beat baselines on held-out data, avoid data leakage and handle tiny inputs."""

from datetime import date

import numpy as np
import pytest

from chronoledger.definitions import with_dependencies
from chronoledger.models.balance_forecast import savings_balance_forecast
from chronoledger.models.card_closure import card_closure_model
from chronoledger.models.segments import USAGE_METRICS, customer_segments
from tests.support.building import create, ms, update, write_tables
from tests.support.comparing import assert_same_rows, run_sql, values
from tests.support.odd_tables import generate_edge_case_tables


def roc_auc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def write_table_before_cutoff(cutoff, table_name, output_dir):
    rows = [
        row
        for row in generate_edge_case_tables(seed=0)[table_name]
        if (row["ts"] or 0) < ms(cutoff)
    ]
    return write_tables(output_dir, {table_name: rows})


def test_closure_model_auc_beats_idle_time_baseline(spark, large_sample_dir, tmp_path):
    scored = card_closure_model(spark, large_sample_dir, str(tmp_path)).toPandas()
    last_seen_sql = f"SELECT id, max(ts) AS ts FROM card_log WHERE ts < {ms('2024-10-01')} GROUP BY id"
    eval_df = scored.merge(run_sql(last_seen_sql, large_sample_dir).to_pandas())
    assert eval_df.score.between(0, 1).all()
    baseline_auc = roc_auc(-eval_df.ts, eval_df.closed)
    assert roc_auc(eval_df.score, eval_df.closed) > baseline_auc + 0.02
    assert len(list(tmp_path.glob("models/*/metadata"))) == 1


def test_closure_labels_match_reference_sql_and_scores_have_no_leakage(
    spark, odd_dir, tmp_path
):
    cutoff = ms("2024-10-01")
    horizon = ms("2024-12-30")
    labels_sql = f"""SELECT id, (id IN (SELECT id FROM log_events WHERE domain = 'cards'
                    AND set_status = 'CLOSED' AND ts >= {cutoff} AND ts < {horizon}))::INT AS closed
                FROM card_states WHERE status = 'ACTIVE' AND ts < {cutoff}
                    AND (next_ts IS NULL OR next_ts >= {cutoff})"""
    scored = card_closure_model(spark, odd_dir)
    assert_same_rows(
        scored.drop("score"), run_sql(with_dependencies(labels_sql), odd_dir)
    )
    scored_at_cutoff = card_closure_model(
        spark, write_table_before_cutoff("2024-10-01", "card_log", tmp_path)
    )
    assert dict(values(scored_at_cutoff, "id", "score")) == pytest.approx(
        dict(values(scored, "id", "score"))
    )


def test_cards_are_scored_without_training_examples(spark, tmp_path):
    tables = {"card_log": [create("c", ms("2024-09-01"), status="ACTIVE")]}
    assert card_closure_model(spark, write_tables(tmp_path, tables)).collect() == [
        ("c", 0, 0.5)
    ]


def test_training_labels_must_be_known_at_scoring_date(spark, odd_dir):
    with pytest.raises(ValueError):
        card_closure_model(spark, odd_dir, train_at=date(2024, 9, 1))


def test_forecasts_beat_last_balance_baseline_on_held_out_month(
    spark, large_sample_dir
):
    forecasts = savings_balance_forecast(spark, large_sample_dir).toPandas()
    changed = forecasts[forecasts.last_balance != forecasts.actual_balance]
    error = (changed.forecast - changed.actual_balance).abs()
    naive_error = (changed.last_balance - changed.actual_balance).abs()
    assert len(changed) >= 1000
    assert (error < naive_error).mean() > 0.52
    assert error.median() < 0.9 * naive_error.median()


def test_balances_match_reference_sql_and_forecasts_have_no_leakage(
    spark, odd_dir, tmp_path
):
    balances_sql = f"""SELECT id, last(balance ORDER BY ts, seq) FILTER (ts < {ms("2024-12-01")})
                          AS last_balance, last(balance ORDER BY ts, seq) AS actual_balance
                   FROM savings_states GROUP BY id HAVING last_balance IS NOT NULL"""
    result = savings_balance_forecast(spark, odd_dir)
    assert_same_rows(
        result.drop("forecast"), run_sql(with_dependencies(balances_sql), odd_dir)
    )
    result_at_cutoff = savings_balance_forecast(
        spark, write_table_before_cutoff("2024-12-01", "savings_log", tmp_path)
    )
    forecasts = [
        dict(values(df, "id", "forecast")) for df in (result, result_at_cutoff)
    ]
    assert forecasts[0] == pytest.approx(forecasts[1])


def test_forecast_falls_back_to_last_balance_without_history(spark, tmp_path):
    tables = {"savings_log": [create("s", ms("2024-11-30"), balance=7)]}
    forecasts = savings_balance_forecast(spark, write_tables(tmp_path, tables))
    assert values(forecasts, "forecast") == [7]


@pytest.mark.parametrize("tables", ["odd_dir", "large_sample_dir"])
def test_segment_features_match_reference_sql_and_form_four_tight_clusters(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    usage_sql = """SELECT id, sum(IF(domain = 'cards', transactions, 0))::BIGINT AS card_transactions,
                   sum(IF(domain <> 'cards', transactions, 0))::BIGINT AS savings_transactions,
                   coalesce(sum(increases + decreases), 0)::BIGINT AS turnover
               FROM scd1_accounts LEFT JOIN transaction_summary ON owner = id GROUP BY id"""
    segmented = customer_segments(spark, data_dir)
    assert_same_rows(
        segmented.drop("segment"), run_sql(with_dependencies(usage_sql), data_dir)
    )
    customers = segmented.toPandas()
    features = np.log1p(customers[list(USAGE_METRICS)])
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95


def test_identical_customers_share_one_segment(spark, tmp_path):
    tables = {"account_log": [update(account_id, 0) for account_id in "abcde"]}
    assert (
        values(customer_segments(spark, write_tables(tmp_path, tables)), "segment")
        == [0] * 5
    )
