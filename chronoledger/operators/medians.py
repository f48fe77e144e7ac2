"""Compute exact medians for arbitrarily large groups.

Spark's built-in exact median holds an entire group in one task's memory. This module instead ranks
rows in a sliced window and selects the middle values by rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronoledger.operators.running import running_sum, total
from chronoledger.operators.slices import Slices
from chronoledger.sources.scratch import materialize


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tie_breaker: str,
    output_col: str,
) -> DataFrame:
    """Add ``group_size`` and ``output_col``, which holds twice the group's median, to each row.

    ``value_col`` must contain non-null integers. The median of an even-sized group is the mean of
    the two middle values, so doubling it keeps the result an exact integer.
    """
    df = materialize(df.drop("group_size"))
    slices = Slices.measure(df, keys, [value_col, tie_breaker])
    ranked_df = slices.scan(df, {"_place": running_sum("1"), "group_size": total("1")})
    lower_median = f"IF(_place = (group_size + 1) DIV 2, {value_col}, 0)"
    upper_median = f"IF(_place = group_size DIV 2 + 1, {value_col}, 0)"
    median_df = slices.scan(
        ranked_df, {output_col: total(f"{lower_median} + {upper_median}")}
    )
    return median_df.selectExpr(*df.columns, "group_size", output_col)
