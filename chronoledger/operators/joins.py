"""Skew-tolerant equi-joins, as-of joins and interval joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from chronoledger.functions.expressions import (
    exprs,
    floor_div,
    only_if,
    quoted,
    struct_of,
)
from chronoledger.operators.frames import union_by_name
from chronoledger.operators.running import Running
from chronoledger.operators.slices import Slices
from chronoledger.sources.scratch import materialize

# Keys with more intervals than this use a grid join instead of pairwise comparison.
HOT_KEY_INTERVALS = 64

# Log2 of each grid's cell width. The coarsest grid covers all positive timestamps with one cell.
_GRID_SHIFTS = (6, 12, 18, 24, 30, 36, 63)
_UNBOUNDED_END = 2**62

# Sentinel cell id for all intervals of a non-hot key. It never collides with a real grid cell.
_ONLY_CELL = 15

# Log2 of the maximum number of 64-bit words in a Bloom filter, regardless of key count.
_BLOOM_WORDS_POWER = 19


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. A side that was just grouped by the join key breaks that
    rule. Adding a hash of the keys to the join gives it its own partitioning. Spark still decides
    whether to broadcast based on size.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))}) AS _spread"
    joined_df = left.selectExpr("*", key_hash).join(
        right.selectExpr("*", key_hash), [*keys, "_spread"], how
    )
    return joined_df.drop("_spread")


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in ``keys_df``, using a left semi join.

    The distinct keys are materialized first so Spark knows their actual size. If they are small
    enough, it broadcasts them and avoids shuffling ``rows``.
    """
    matched_df = skew_join(
        rows, materialize(keys_df.selectExpr(*keys).distinct()), keys, "left_semi"
    )
    return matched_df.selectExpr(*map(quoted, rows.columns))


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` with a broadcast Bloom filter of ``keys_df``, without shuffling ``rows``.

    Use this to shrink the large side of a selective join. Key types must match on both sides.
    Matching rows are never dropped; a saturated filter only produces more false positives.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _BLOOM_WORDS_POWER}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6)
    )
    bloom_df = keys_df.groupBy(*exprs(word_index)).agg(
        *exprs(f"bit_or({bitmask}) AS _bits")
    )
    candidates_df = rows.selectExpr("*", word_index).join(
        bloom_df.hint("broadcast"), "_word"
    )
    return candidates_df.where(f"(~_bits & ({bitmask})) = 0").selectExpr(
        *map(quoted, rows.columns)
    )


def not_among(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``rows``, whose keys are unique, against the much larger ``known`` table.

    A plain anti-join would shuffle all of ``known``, so it is first reduced to the shared keys.
    """
    shared_keys_df = materialize(filter_by_keys(known.selectExpr(*keys), rows, keys))
    return rows.join(shared_keys_df, list(keys), "left_anti").selectExpr(
        *map(quoted, rows.columns)
    )


def as_of_join(
    probes_df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    """Add running aggregates over same-key facts to each probe row, as of its timestamp.

    Both sides need the keys, a timestamp ``ts`` and a tie-breaker ``seq``. A probe sorts after
    facts with the same timestamp, or before all facts if its timestamp is null. Key matching is
    null-safe, and facts with the same keys, ``ts`` and ``seq`` must be exact duplicates.

    The inputs are unioned and sorted rather than joined, so the work is linear in the row count.
    They are read more than once, so ``materialize`` any that are expensive to compute.
    """
    packed_probes_df = probes_df.selectExpr(
        *keys,
        "ts",
        "seq",
        "1 AS _is_probe",
        f"{struct_of(probes_df.columns)} AS _probe",
    )
    facts_df = facts_df.selectExpr("*", "0 AS _is_probe")
    combined_df = union_by_name([facts_df, packed_probes_df])
    slices = Slices.measure(combined_df, keys, ["ts", "_is_probe", "seq"])
    if slices.has_heavy_copies:
        combined_df = union_by_name(
            [facts_df.dropDuplicates([*keys, "ts", "seq"]), packed_probes_df]
        )
    return (
        slices.scan(combined_df, aggregates)
        .where("_is_probe = 1")
        .selectExpr("_probe.*", *aggregates)
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: int,
) -> DataFrame:
    """Join rows with equal keys whose timestamps differ by at most ``tolerance``.

    Timestamps are bucketed into cells, and rows are compared only in the same or adjacent cells.
    """
    cell_width = tolerance + 1
    cell = floor_div(left_time, cell_width)
    left_cells_df = left.selectExpr(
        "*", f"explode(sequence({cell} - 1, {cell} + 1)) AS _cell"
    )
    right_cells_df = right.selectExpr(
        "*", f"{floor_div(right_time, cell_width)} AS _cell"
    )
    pairs_df = skew_join(left_cells_df, right_cells_df, [key, "_cell"])
    return pairs_df.where(f"abs({left_time} - {right_time}) <= {tolerance}").drop(
        "_cell"
    )


class Intervals:
    """Rows with a key and an interval ``[since, until)``, materialized for overlap joins.

    Bounds are integers, and a null ``until`` means the interval is open-ended.

    Keys with few intervals are joined by pairwise comparison. That would be quadratic for hot
    keys, so each of their intervals is indexed in the finest grid whose cells are at least as wide
    as the interval. When two intervals overlap, one starts inside the other, so looking up every
    start in the other side's grids finds each pair exactly once.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._rows = materialize(_normalize_intervals(rows, "left"))
        grid_mask = f"bit_or(shiftleft(1, {_grid('left')})) AS _grids"
        key_stats_df = self._rows.groupBy(key).agg(
            *exprs("count(*) AS _intervals", grid_mask)
        )
        hot_keys_df = key_stats_df.where(f"_intervals > {HOT_KEY_INTERVALS}").drop(
            "_intervals"
        )
        self._crowded = None if hot_keys_df.isEmpty() else materialize(hot_keys_df)

    def overlapping(self, right: DataFrame) -> DataFrame:
        """Join to the rows in ``right`` that have the same key and an overlapping interval.

        The output ``since`` and ``until`` bound the overlap. Other non-key columns must not clash.
        """
        right = _normalize_intervals(right, "right")
        if self._crowded is None:
            pairs_df = skew_join(self._rows, right, [self._key])
        else:
            pairs_df = _grid_join(self._rows, right, self._key, self._crowded)
        start = "greatest(_left_since, _right_since)"
        end = "least(_left_until, _right_until)"
        return pairs_df.where(f"{start} < {end}").selectExpr(
            "* EXCEPT (_left_since, _left_until, _right_since, _right_until)",
            f"{start} AS since",
            f"nullif({end}, {_UNBOUNDED_END}) AS until",
        )


def overlap_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on key and interval overlap (see ``Intervals``). ``left`` should be the smaller side."""
    return Intervals(left, key).overlapping(right)


def _normalize_intervals(rows: DataFrame, side: str) -> DataFrame:
    """Drop empty intervals, fill open ends with a sentinel and prefix the bounds with ``side``."""
    return rows.where("until IS NULL OR since < until").selectExpr(
        "* EXCEPT (since, until)",
        f"CAST(since AS BIGINT) AS _{side}_since",
        f"coalesce(until, {_UNBOUNDED_END}) AS _{side}_until",
    )


def _grid(side: str) -> str:
    """Return SQL for the index of the finest grid in which an interval spans at most two cells."""
    length = f"_{side}_until - _{side}_since"
    branches = (
        f"WHEN {length} <= {2**shift} THEN {n}"
        for n, shift in enumerate(_GRID_SHIFTS[:-1])
    )
    return f"CASE {' '.join(branches)} ELSE {len(_GRID_SHIFTS) - 1} END"


def _grid_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys_df: DataFrame
) -> DataFrame:
    """Generate candidate pairs that include each overlapping pair exactly once.

    Left intervals are indexed in even cells and right ones in odd cells. A pair is kept only in the
    cell of the interval that starts first. Right-side lookups skip grids with no left intervals.
    """
    left, right = (skew_join(df, hot_keys_df, [key], "left") for df in (left, right))
    pairs_df = skew_join(
        _explode_to_cells(left, "left", parity=0, searched_grids="-1"),
        _explode_to_cells(right, "right", parity=1, searched_grids="_grids"),
        [key, "_cell"],
    )
    earlier_parity = "IF(_left_since <= _right_since, 0, 1)"
    return pairs_df.where(f"_cell = {_ONLY_CELL} OR _cell & 1 = {earlier_parity}").drop(
        "_cell"
    )


def _explode_to_cells(
    rows: DataFrame, side: str, parity: int, searched_grids: str
) -> DataFrame:
    """Explode each interval into the cells it spans and the lookup cells for its start."""

    def build_cell_id(ts: str, grid: int | str, parity: int) -> str:
        return f"shiftright({ts}, get(array{_GRID_SHIFTS}, {grid})) * 16 + {grid} * 2 + {parity}"

    first_cell = build_cell_id(f"_{side}_since", "_grid", parity)
    last_cell = build_cell_id(f"_{side}_until - 1", "_grid", parity)
    lookup_cells = (
        only_if(
            f"getbit({searched_grids}, {grid}) = 1",
            build_cell_id(f"_{side}_since", grid, 1 - parity),
        )
        for grid in range(len(_GRID_SHIFTS))
    )
    cells = f"array({first_cell}, nullif({last_cell}, {first_cell}), {', '.join(lookup_cells)})"
    return (
        rows.selectExpr("*", f"{_grid(side)} AS _grid")
        .selectExpr(
            "* EXCEPT (_grid, _grids)",
            f"explode(IF(_grids IS NULL, array({_ONLY_CELL}L), {cells})) AS _cell",
        )
        .where("_cell IS NOT NULL")
    )
