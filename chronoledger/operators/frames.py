"""Helpers for creating, combining and formatting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronoledger.functions.expressions import literal, quoted
from chronoledger.functions.times import utc_text


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` and filling missing columns with null."""
    present_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), present_dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any union."""
    return spark.createDataFrame([], schema).limit(0)


def union_domains(dfs_by_domain: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-domain DataFrames, adding the domain name as the first column."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS domain", "*")
        for name, df in dfs_by_domain.items()
    )


def with_text_bounds(df: DataFrame) -> DataFrame:
    """Format validity bounds as UTC strings for clients that overflow on the open-end sentinel."""
    return df.selectExpr(
        *(
            (
                f"{utc_text(name)} AS {name}"
                if name.endswith(("eff_from", "eff_to"))
                else quoted(name)
            )
            for name in df.columns
        )
    )
