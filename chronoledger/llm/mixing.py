"""Sample sources according to target weights, with exact token budgets.

Every document gets a pseudorandom hash key. Each source's keys are range-partitioned and sorted,
and a prefix sum of their sizes locates the cutoff key at which the source's budget is exhausted.
Documents are then selected by comparing their key with that cutoff, so texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoledger.llm.columns import unique_column_name
from chronoledger.llm.prefix_sums import with_prefix_sum
from chronoledger.sources.scratch import materialize

_WORD_END = r"(?<=\S)(?=\s)"


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_prefix_sum(sources, F.lit(0), [F.asc_nulls_last("source")], F.lit(1))
    index = (F.col("before") % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), index).alias("weight")
    )


def with_source_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to rows of ``source_size, weight``.

    A fraction ``share`` of the total size is allocated by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed among the other
    sources until no target exceeds its cap.
    """
    weight = F.col("weight")
    cap = (F.col("source_size") * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each document for a weighted mix.

    ``docs`` has ``doc_id, source, size`` and ``weights`` has ``source, weight``. The result adds
    ``source_size``, the source's ``target`` and ``taken``, which includes repeats. Per source,
    ``taken`` sums to the rounded target: full epochs first, then documents in random order, with
    the last one truncated. The mix is deterministic for a given seed, regardless of partitioning.

    Null is treated as its own source, a null size counts as 0, and a source without a weight is
    not sampled. Rows with the same id and size share a key. If that key is the cutoff, the
    remaining budget is split evenly among them, rounded down. Empty input yields empty output.
    """
    size = F.zeroifnull("size").cast("long")
    source = F.struct("source")
    key = F.xxhash64(F.lit(seed), "doc_id", size)
    keys = materialize(
        docs.groupBy(source.alias("source"), key.alias("key")).agg(
            F.sum(size).alias("size"), F.count("*").alias("ties")
        )
    )
    sizes = keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(source.alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = sizes.join(weights, "source", "left").withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )
    targets = with_source_targets(materialize(sources), share, max_epochs)

    temp_name = unique_column_name(docs, "cut")
    cutoff = F.col(temp_name)
    cutoffs = materialize(
        _find_source_cutoffs(keys, targets).select(F.struct("*").alias(temp_name))
    )
    last_epoch = F.when(key < cutoff["key"], size).when(
        key == cutoff["key"], F.least(size, cutoff["part"])
    )
    new_columns = {
        "source_size": cutoff["source_size"],
        "target": cutoff["target"],
        "taken": cutoff["epochs"] * size + last_epoch.otherwise(0),
    }
    return (
        docs.join(cutoffs, source == cutoff["source"])
        .withColumns(new_columns)
        .drop(temp_name)
    )


def _find_source_cutoffs(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's full ``epochs``, cutoff ``key`` and the ``part`` sampled at that key."""
    budgets = targets.withColumn("budget", F.round("target").cast("long")).selectExpr(
        "source",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
    cutoffs = (
        with_prefix_sum(keys, F.col("source"), [F.col("key")], F.col("size"))
        .join(budgets, "source")
        .where("before <= rest AND rest < before + size")
        .selectExpr("source", "key", "(rest - before) DIV ties AS part")
    )
    return budgets.join(cutoffs, "source", "left")


def apply_mix(mix_plan: DataFrame) -> DataFrame:
    """Expand a mix plan whose sizes are word counts to one row per sampled document and ``epoch``.

    ``taken`` becomes the word count of each output row, and a partially sampled ``text`` is
    truncated to that many words. Unsampled documents, including those without words, are dropped.
    """
    epochs = F.expr("sequence(0, (taken - 1) DIV size)")
    first_words = F.slice(F.split("text", _WORD_END), 1, F.col("taken").cast("int"))
    is_partial = F.col("taken") < F.col("size")
    return (
        mix_plan.where("taken > 0")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("taken", F.expr("least(size, taken - epoch * size)"))
        .withColumn(
            "text",
            F.when(is_partial, F.array_join(first_words, "")).otherwise(F.col("text")),
        )
    )
