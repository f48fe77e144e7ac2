"""Distributed prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoledger.operators.joins import skew_join
from chronoledger.sources.scratch import materialize


def with_prefix_sum(
    df: DataFrame, group_key: Column, order_by: Sequence[Column], amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group.

    Rows are range-partitioned by group and sort order, so a large group spans many partitions. Each
    partition computes a local prefix sum and adds the totals of the preceding partitions. Null is
    treated as its own group. The input is read twice, once to sample the partition boundaries, so
    it should be cheap to compute.
    """
    partitioned = materialize(
        df.withColumn("_group", F.struct(group_key.alias("value")))
        .repartitionByRange("_group", *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    keys = ["_group", "_range"]
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*frame_bounds)
    )
    preceding_partitions = (
        Window.partitionBy("_group").orderBy("_range").rowsBetween(*frame_bounds)
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(F.sum(amount).alias("total"))
        .select(*keys, F.sum("total").over(preceding_partitions).alias("_offset"))
    )
    local_sums = partitioned.withColumn("before", F.sum(amount).over(preceding_rows))
    return (
        skew_join(local_sums, offsets, keys)
        .withColumn("before", F.zeroifnull("_offset") + F.zeroifnull("before"))
        .drop(*keys, "_offset")
    )
