"""Exact top-k search by inner product, pruned with segment means and standard deviations.

See Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", CVPR
2012. Over a segment of n components, n((mean q - mean x)^2 + (sd q - sd x)^2) is a lower bound on
the squared distance. These statistics preserve a vector's norm, so by 2 q.x = |q|^2 + |x|^2 - d^2
the inner product of the statistics is an upper bound on q.x. Candidates are pruned using
progressively shorter segments, and only those that remain are scored exactly.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is searched
independently.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoledger.llm.workers import prepare_workers
from chronoledger.sources.scratch import materialize

QUERIES_PER_BLOCK = 2048
CANDIDATES_PER_BLOCK = 8192

# Segment length shrinks by this factor at each resolution, down to two components.
SEGMENT_RATIO = 4

# Limits on the number of pairs and vector components that a task holds in memory at once.
_PAIRS_PER_BATCH = 1 << 18
_COMPONENTS_PER_BATCH = 1 << 16

# Below this squared norm no inner product can overflow 64 bits.
_MAX_SQUARED_NORM = 2.0**62

# Bounds are raised by this fraction of the product of the norms, well above any rounding error.
_FLOAT_TOLERANCE = 1e-9

_NO_SCORE = np.iinfo(np.int64).min
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("query_row", "query_id", "vec_id", "score"), pa.int64())
)


def quantize(vector: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` largest inner products per query.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the smaller id. A row is dropped if its id, its vector or any component is null, or
    if its norm is at least 2 ** 31, where scores could overflow. Ids are not deduplicated: each
    row is a separate candidate, and each query row gets its own ranking. Shorter vectors are
    zero-padded, other columns are ignored, and empty input produces empty output.
    """
    prepare_workers(queries.sparkSession)
    queries, num_query_blocks = _assign_blocks(
        queries, "query_block", queries_per_block
    )
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidates_per_block
    )
    tile_keys = ["query_block", "candidate_block"]
    # Fix the partition count: AQE would coalesce by data size, a poor proxy for compute cost here.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def replicate_to_tiles(rows: DataFrame, block_column: str, num_blocks: int):
        replicated = rows.withColumn(
            block_column, F.expr(f"explode(sequence(0L, {num_blocks - 1}L))")
        )
        return replicated.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_tile(left, right.sort_by("vec_id"), k)

    hits = (
        replicate_to_tiles(queries, "candidate_block", num_candidate_blocks)
        .cogroup(replicate_to_tiles(candidates, "query_block", num_query_blocks))
        .applyInArrow(search, "query_row long, query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _assign_blocks(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Return the valid rows, each with a ``row`` id and block number, and the number of blocks."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_rows = materialize(
        rows.where(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .select(F.col("vec_id").cast("long"), "vector")
        .withColumn("row", F.monotonically_increasing_id())
    )
    num_blocks = max(1, math.ceil(valid_rows.count() / size))
    return (
        valid_rows.withColumn(name, F.pmod(F.xxhash64("row"), F.lit(num_blocks))),
        num_blocks,
    )


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return coarse-to-fine statistics whose inner products upper-bound those of the vectors."""
    num_vectors, dim = vectors.shape
    tolerance = math.sqrt(_FLOAT_TOLERANCE) * np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    resolutions, length = [], 2
    while length <= dim:
        segments = np.pad(vectors, [(0, 0), (0, -dim % length)]).reshape(
            num_vectors, -1, length
        )
        stats = np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        resolutions.append(np.hstack([math.sqrt(length) * stats, tolerance]))
        length *= SEGMENT_RATIO
    return resolutions[::-1]


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` hits for each query. ``candidates`` must be sorted by id.

    Candidates are processed in batches of increasing size. A query's pruning threshold is its
    k-th best score from previous batches, and ties go to the earlier candidate.
    """
    if not queries.num_rows or not candidates.num_rows:
        return _HITS_SCHEMA.empty_table()
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(
        pa.concat_arrays(queries["vector"].chunks + candidates["vector"].chunks)
    )
    resolutions = [
        np.split(stats, [len(query_ids)]) for stats in segment_statistics(vectors)
    ]
    query_vectors, vectors = np.split(vectors, [len(query_ids)])

    thresholds = np.full(len(query_ids), _NO_SCORE)
    top_hits = np.empty((3, 0), np.int64)
    start = 0
    while start < len(candidate_ids):
        batch = slice(
            start,
            start + max(1, min(max(k, start), _PAIRS_PER_BATCH // len(query_ids))),
        )
        query_idx, candidate_idx = np.nonzero(
            query_ids[:, None] != candidate_ids[batch]
        )
        for query_stats, candidate_stats in resolutions:
            can_qualify = (
                _score_upper_bounds(
                    query_stats, candidate_stats[batch], query_idx, candidate_idx
                )
                >= thresholds[query_idx]
            )
            query_idx = query_idx[can_qualify]
            candidate_idx = candidate_idx[can_qualify]
        scores = _pair_products(query_vectors, vectors[batch], query_idx, candidate_idx)
        new_hits = np.stack([query_idx, candidate_idx + start, scores])[
            :, scores > thresholds[query_idx]
        ]

        top_hits = np.hstack([top_hits, new_hits])
        top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
        rank = np.arange(top_hits.shape[1]) - np.searchsorted(top_hits[0], top_hits[0])
        thresholds[top_hits[0, rank == k - 1]] = top_hits[2, rank == k - 1]
        top_hits = top_hits[:, rank < k]
        start = batch.stop
    query_idx, candidate_idx, scores = top_hits
    hits = [
        queries["row"].take(query_idx),
        query_ids[query_idx],
        candidate_ids[candidate_idx],
        scores,
    ]
    return pa.table(hits, schema=_HITS_SCHEMA)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _score_upper_bounds(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute ``_pair_products``, using a full matrix product when cheaper than gathering rows."""
    if 16 * len(i) > len(left) * len(right):
        return (left @ right.T)[i, j]
    return _pair_products(left, right, i, j)


def _pair_products(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the inner product of ``left[i]`` and ``right[j]`` for each pair of indices."""
    products = np.empty(len(i), left.dtype)
    batch_size = max(1, _COMPONENTS_PER_BATCH // left.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum("ij,ij->i", left[i[batch]], right[j[batch]])
    return products
