"""Ordered window functions that stay parallel under data skew.

A Spark window sends all rows of a key to one task. This module detects hot keys by sampling,
range-partitions each into slices of consecutive rows, and evaluates the window per key and slice.
Values needed from other slices, such as the last preceding balance, come from a table with one row
per slice, so the results match a standard window exactly. Other keys are not split, and when there
are no hot keys the query plan is that of a standard window.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.functions.expressions import exprs, literal, only_if, struct_of
from chronoledger.operators.running import Running
from chronoledger.sources.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.chronoledger.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Slices are hash-partitioned, so they must be smaller than a shuffle partition to spread evenly.
SLICES_PER_PARTITION = 4

# Maximum number of slice boundaries; slices grow to stay within it. This bounds the sample, the
# boundary list and the broadcast table of carry-over values, regardless of input size.
MAX_CUTS = 20_000
SAMPLED_ROWS_PER_SLICE = 32


@dataclass(frozen=True)
class Slices:
    """Range boundaries that split a DataFrame's hot keys into slices.

    Attributes:
        keys: The partition key columns.
        order: The integer columns to sort by within a key. Only duplicates may tie on all of them.
        cuts: Slice boundaries in ascending order, each a key hash followed by ``order`` values.
        prefilter: A predicate that matches all hot-key rows and can be pushed down to a file scan.

    Boundaries affect only load balancing, never results. They can therefore be computed once for a
    log and reused for any DataFrame derived from it.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int | None, ...], ...] = ()
    prefilter: str = "true"

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> Slices:
        """Compute slice boundaries from a row count and a bounded sample."""
        sample_fn = partial(rows.sample, seed=0)
        return cls.estimate(
            rows.sparkSession, rows.count(), sample_fn, keys, order_cols
        )

    @classmethod
    def estimate(
        cls,
        spark: SparkSession,
        row_count: int,
        sample_fn: Callable[[float], DataFrame],
        keys: Sequence[str],
        order_cols: Sequence[str],
    ) -> Slices:
        """Estimate slice boundaries for about ``row_count`` rows using ``sample_fn(fraction)``.

        A key is hot if it has more rows than both an average shuffle partition and a slice.
        """
        unsliced = cls(tuple(keys), tuple(order_cols))
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        if row_count <= min_slice_rows:
            return unsliced
        partition_rows = row_count // int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        slice_rows = max(
            min_slice_rows,
            partition_rows // SLICES_PER_PARTITION,
            row_count // MAX_CUTS,
        )
        stride = min(SAMPLED_ROWS_PER_SLICE, slice_rows)
        fraction = stride / slice_rows
        sort_key_exprs = (f"{expr} AS {name}" for name, expr in unsliced._point.items())
        sample_df = sample_fn(fraction).selectExpr(*keys, *sort_key_exprs)
        ranked_df = sample_df.selectExpr(
            *keys,
            f"{struct_of(list(unsliced._point))} AS point",
            f"row_number() OVER (PARTITION BY _key ORDER BY {', '.join(order_cols)}) AS _rank",
            "count(*) OVER (PARTITION BY _key) AS _sampled",
        )
        hot_rows_df = ranked_df.where(f"_sampled > {int(partition_rows * fraction)}")
        boundaries_df = hot_rows_df.where(f"pmod(_rank, {stride}) = 0")
        # If row_count was far too low, a random subset of boundaries gives fewer, larger slices.
        boundaries = (
            boundaries_df.orderBy(F.xxhash64("point")).limit(MAX_CUTS).collect()
        )
        if not boundaries:
            return unsliced
        string_cols = (name for name, dtype in sample_df.dtypes if dtype == "string")
        return replace(
            unsliced,
            cuts=tuple(
                sorted((tuple(row.point) for row in boundaries), key=_nulls_first_key)
            ),
            prefilter=" AND ".join(
                _in_predicate(c, {row[c] for row in boundaries}) for c in string_cols
            )
            or "true",
        )

    @property
    def has_heavy_copies(self) -> bool:
        """Whether duplicates of a single row fill a slice, so that no boundary can split them."""
        return len(set(self.cuts)) < len(self.cuts)

    def scan(
        self,
        rows: DataFrame,
        window_cols: Mapping[str, Running],
        drop_copies: bool = False,
    ) -> DataFrame:
        """Add window columns using a single shuffle.

        With ``drop_copies``, rows are deduplicated on the key and order columns. Rescanning the
        result, even after filtering or adding columns, needs no further shuffle.
        """
        if drop_copies and self.has_heavy_copies:
            rows = rows.dropDuplicates([*self.keys, *self.order])
            drop_copies = False
        rows = self._labelled(rows)
        if not drop_copies:
            windowed_df = self._within_slices(rows, window_cols)
        elif keep_copy := _select_duplicate_to_keep(window_cols.values()):
            windowed_df = self._within_slices(rows, window_cols, keep_copy)
        else:
            deduped_df = self._within_slices(rows, {}, keep_copy="first")
            windowed_df = self._within_slices(deduped_df, window_cols)
            if any(spec.fold.counts_rows for spec in window_cols.values()):
                rows = deduped_df
        return (
            self._across_slices(windowed_df, rows, window_cols)
            if self.cuts
            else windowed_df
        )

    def scan_by(
        self,
        rows: DataFrame,
        order_cols: Sequence[str],
        window_cols: Mapping[str, Running],
        drop_copies: bool = False,
        subkeys: Sequence[str] = (),
    ) -> DataFrame:
        """Scan a derived DataFrame with a different sort order or additional partition keys.

        Boundaries are recomputed only if the original data had hot keys.
        """
        keys = (*self.keys, *subkeys)
        if self.cuts:
            return scan(rows, keys, order_cols, window_cols, drop_copies)
        return Slices(keys, tuple(order_cols)).scan(rows, window_cols, drop_copies)

    @property
    def _point(self) -> dict[str, str]:
        """The sort key expressions used to compare a row with the slice boundaries."""
        order_exprs = {name: f"CAST({name} AS BIGINT)" for name in self.order}
        return {"_key": f"xxhash64({', '.join(self.keys)})", **order_exprs}

    @cached_property
    def _label(self) -> str:
        """The slice ID column name, with a checksum that identifies the boundaries used."""
        return f"_slice_{zlib.crc32(repr(self).encode()):08x}"

    @property
    def _groups(self) -> tuple[str, ...]:
        return (*self.keys, self._label) if self.cuts else self.keys

    @property
    def _is_busy(self) -> str:
        hot_key_hashes = ", ".join(
            f"{key}L" for key in dict.fromkeys(cut[0] for cut in self.cuts)
        )
        return f"{self._point['_key']} IN ({hot_key_hashes})"

    def _labelled(self, rows: DataFrame) -> DataFrame:
        """Assign each hot-key row a slice ID: the number of boundaries at or before it.

        Uses a binary search with one projection per step to stay within Spark codegen. Each step
        appends one bit to the ID and embeds only the boundaries it may compare against.
        """
        if not self.cuts or self._label in rows.columns:
            return rows
        boundary_schema = ", ".join(f"{name}: bigint" for name in self._point)
        rows = rows.selectExpr(
            "*",
            f"{only_if(self._is_busy, struct_of(self._point))} AS _point",
            "0 AS _passed",
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            pivots_json = json.dumps(
                [dict(zip(self._point, pivot)) for pivot in pivots]
            )
            pivots_expr = (
                f"from_json({literal(pivots_json)}, 'array<struct<{boundary_schema}>>')"
            )
            step_expr = f"2 * _passed + IF(_point >= get({pivots_expr}, _passed), 1, 0)"
            rows = rows.selectExpr("* EXCEPT (_passed)", f"{step_expr} AS _passed")
        return rows.selectExpr(
            "* EXCEPT (_point, _passed)", f"_passed AS {self._label}"
        )

    def _within_slices(
        self,
        rows: DataFrame,
        window_cols: Mapping[str, Running],
        keep_copy: Literal["all", "first", "last"] = "all",
    ) -> DataFrame:
        """Evaluate the window columns within each slice.

        Duplicates are adjacent after sorting, so the same window can also deduplicate rows.
        """
        window_exprs = [
            f"{_window_expr(spec, spec.value, self._groups, self.order, spec.frame.rows)}"
            f" AS {name}"
            for name, spec in window_cols.items()
        ]
        if keep_copy == "all":
            return rows.selectExpr("*", *window_exprs)
        offset_fn = "lag" if keep_copy == "first" else "lead"
        window = (
            f"PARTITION BY {', '.join(self._groups)} ORDER BY {', '.join(self.order)}"
        )
        is_duplicate = " AND ".join(
            f"{offset_fn}({name}) OVER ({window}) = {name}" for name in self.order
        )
        flagged_df = rows.selectExpr("*", *window_exprs, f"{is_duplicate} AS _is_copy")
        return flagged_df.where("_is_copy IS NOT TRUE").drop("_is_copy")

    def _across_slices(
        self,
        windowed_df: DataFrame,
        rows: DataFrame,
        window_cols: Mapping[str, Running],
    ) -> DataFrame:
        """Merge each slice's window results with carry-over values from the key's other slices."""
        carryover_df = self._carried(rows, window_cols)
        join_condition = " AND ".join(f"{name} <=> _of_{name}" for name in self._groups)
        merged_cols = {
            name: F.expr(spec.fold.merge.format(own=name, rest=f"_carried_{name}"))
            for name, spec in window_cols.items()
        }
        joined_df = windowed_df.join(
            F.broadcast(carryover_df), F.expr(join_condition), "left"
        )
        return joined_df.withColumns(merged_cols).drop(*carryover_df.columns)

    def _carried(
        self, rows: DataFrame, window_cols: Mapping[str, Running]
    ) -> DataFrame:
        """Compute carry-over values for each hot-key slice, at most two rows per boundary."""
        sort_key = struct_of(self.order)
        agg_exprs = (
            f"{spec.fold.summary.format(value=spec.value, position=sort_key)} AS {name}"
            for name, spec in window_cols.items()
        )
        hot_rows_df = rows.where(self.prefilter).where(self._is_busy)
        slice_aggs_df = hot_rows_df.groupBy(*self._groups).agg(*exprs(*agg_exprs))
        return slice_aggs_df.selectExpr(
            *(f"{name} AS _of_{name}" for name in self._groups),
            *(
                f"{_window_expr(spec, name, self.keys, [self._label], spec.frame.slices)}"
                f" AS _carried_{name}"
                for name, spec in window_cols.items()
            ),
        )


def _select_duplicate_to_keep(
    specs: Collection[Running],
) -> Literal["first", "last"] | None:
    """Choose the duplicate whose window results match those of a deduplicated input.

    This is the last duplicate for forward-looking frames and the first otherwise. Returns None if
    frames look in both directions, an aggregate is sensitive to duplicates, or a second sort could
    reorder the duplicates.
    """
    sides = {spec.frame.side for spec in specs} - {None}
    if len(sides) > 1 or any(
        spec.fold.counts_rows or spec.frame.backwards for spec in specs
    ):
        return None
    return "last" if "after" in sides else "first"


def _in_predicate(column: str, values: set[str | None]) -> str:
    predicates = [f"{column} IS NULL"] if None in values else []
    if non_null_values := sorted(values - {None}):
        predicates.append(f"{column} IN ({', '.join(map(literal, non_null_values))})")
    return f"({' OR '.join(predicates)})"


def _nulls_first_key(cut: tuple[int | None, ...]) -> list[tuple[bool, int | None]]:
    return [(value is not None, value) for value in cut]


def _window_expr(
    spec: Running,
    value: str,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    frame: str,
) -> str:
    direction = " DESC" if spec.frame.backwards else ""
    order_by = ", ".join(name + direction for name in order_cols)
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by} {frame}"
    return f"{spec.fold.window.format(value=value)} OVER ({window})"


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    window_cols: Mapping[str, Running],
    drop_copies: bool = False,
) -> DataFrame:
    """Materialize a derived DataFrame, detect its hot keys and add window columns."""
    rows = materialize(rows)
    return Slices.measure(rows, keys, order_cols).scan(rows, window_cols, drop_copies)
