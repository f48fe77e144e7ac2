"""Tests that pruned top-k search matches brute-force search exactly."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronoledger.llm import top_k as search
from chronoledger.llm.top_k import quantize, segment_statistics, top_k
from tests.llm.support import table, with_conflicting_columns
from tests.support.comparing import values

VECTOR_SCHEMA = "vec_id long, vector array<long>"
HIT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_k(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("width", [2, 7, 64, 100])
def test_segment_statistics_give_upper_bound_on_dot_product(width):
    vectors = np.random.default_rng(width).integers(-(10**8), 10**8, (40, width))
    resolutions = segment_statistics(vectors)
    assert resolutions
    assert all((stats @ stats.T >= vectors @ vectors.T).all() for stats in resolutions)


def test_prunes_most_pairs_of_smooth_vectors(monkeypatch):
    random_walks = np.random.default_rng(0).integers(-9, 10, (3000, 64)).cumsum(axis=1)
    rows = list(enumerate(random_walks.tolist()))
    candidates = pa.table(
        {"row": range(3000), "vec_id": range(3000), "vector": random_walks.tolist()}
    )
    original_pair_products = search._pair_products
    scored_pair_counts = []

    def spy_pair_products(left, right, i, j):
        scored_pair_counts.append(len(i) * (left.dtype == np.int64))
        return original_pair_products(left, right, i, j)

    monkeypatch.setattr(search, "_pair_products", spy_pair_products)
    hits = search._search_tile(candidates[:10], candidates, 5)
    assert hits["vec_id"].to_pylist() == [
        hit[2] for hit in brute_force_top_k(rows[:10], rows, 5)
    ]
    assert sum(scored_pair_counts) < 0.05 * 10 * 3000


def test_matches_brute_force_with_multiple_blocks_ties_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, rng.integers(-2, 3, 9).tolist() if n % 3 else [2] * 9)
        for n in range(-20, 400)
    ]
    vectors = table(spark, VECTOR_SCHEMA, rows)
    hits = top_k(vectors.where("vec_id % 10 = 0"), vectors, 7, 16, 50)
    assert values(hits, *HIT_COLUMNS) == brute_force_top_k(rows[::10], rows, 7)


def test_skips_invalid_rows_and_ranks_all_valid_rows(spark):
    large = 2**30 + 1
    valid_rows = [
        (1, [large, 1]),
        (2, [large, 0]),
        (3, [large, 1, 5]),
        (4, []),
        (5, [-1, 0]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None]), (8, [2**31, 0])]
    vectors = table(spark, VECTOR_SCHEMA, valid_rows + invalid_rows)
    vectors = with_conflicting_columns(vectors, "score", "rank", "query_block", "row")
    assert values(top_k(vectors, vectors, 20), *HIT_COLUMNS) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )


def test_includes_all_rows_with_duplicate_ids(spark):
    rows = [
        (1, [3, 1]),
        (2, [0, 2]),
        (2, [0, 2]),
        (3, [1, 1]),
        *((5, [n, -n]) for n in range(12)),
    ]
    vectors = table(spark, VECTOR_SCHEMA, rows)
    assert values(top_k(vectors, vectors, 4, 5, 5), *HIT_COLUMNS) == sorted(
        brute_force_top_k(rows, rows, 4)
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_or_overflowing_values(
    spark,
):
    df = table(
        spark, "v array<float>", [([0.5, -0.01, math.nan, -math.inf, 1e38, None],)]
    )
    assert df.select(quantize(F.col("v"), 64)).first()[0] == [32, -1, *[None] * 4]


def test_empty_queries_or_candidates_return_no_hits(spark):
    vectors = table(spark, VECTOR_SCHEMA, [(1, [1]), (2, [2])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert (
        top_k(vectors, empty_df, 3).collect()
        == top_k(empty_df, vectors, 3).collect()
        == []
    )
