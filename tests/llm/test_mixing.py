"""Tests that data mixing meets each source's budget exactly, regardless of partitioning."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chronoledger.llm.columns import word_count
from chronoledger.llm.mixing import (
    assign_round_robin_weights,
    plan_mix,
    apply_mix,
    with_source_targets,
)
from chronoledger.llm.prefix_sums import with_prefix_sum
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support.comparing import values

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"
WEIGHT_SCHEMA = "source string, weight double"


def test_prefix_sum_range_partitions_large_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(600).selectExpr("id", "IF(id < 500, NULL, id % 2) AS part")
    result = with_prefix_sum(df, F.col("part"), [F.col("id")], F.col("id"))
    assert len(result.inputFiles()) > 4
    assert values(result, "id", "before") == [
        (n, sum(range(n) if n < 500 else range(500 + n % 2, n, 2))) for n in range(600)
    ]


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = table(
        spark, "source string", [(s,) for s in ("é", None, "a", "Z", "a", "😀", "ｚ")]
    )
    assert dict(assign_round_robin_weights(docs, (5, 2, 1)).collect()) == {
        "Z": 5,
        "a": 2,
        "é": 1,
        "ｚ": 5,
        "😀": 2,
        None: 1,
    }


@pytest.mark.parametrize(
    ("share", "expected"), [(1, [0, 30, 300, 335, 335]), (9, [0, 30, 300, 1170, 1500])]
)
def test_excess_budget_is_redistributed_until_no_target_exceeds_cap(
    spark, share, expected
):
    rows = [(0, 5.0), (10, 5.0), (100, 2.0), (390, 1.0), (500, 1.0)]
    sources = table(spark, "source_size long, weight double", rows)
    assert values(with_source_targets(sources, share, 3), "target") == expected


def test_plan_meets_budgets_exactly_and_is_independent_of_partitioning(
    spark, spark_at_scale
):
    rows = [
        (n, "hot" if n % 8 else (None, "tiny")[n % 80 == 0], n % 37) for n in range(900)
    ]
    rows += [
        (900, "hot", 20_000),
        (901, "hot", None),
        (None, "hot", 9),
        (902, "blank", 0),
    ]
    rows += [(903, "unweighted", 50)]
    weights = [
        ("hot", 1.0),
        (None, 1.0),
        ("tiny", 0.01),
        ("blank", 3.0),
        ("absent", 9.0),
    ]
    plan = plan_mix(
        table(spark, DOC_SIZE_SCHEMA, rows), table(spark, WEIGHT_SCHEMA, weights)
    ).collect()

    assert len(plan) == len(rows)
    for source in ("hot", None, "tiny", "blank", "unweighted"):
        source_rows = [row for row in plan if row.source == source]
        assert source_rows[0].source_size == sum(row.size or 0 for row in source_rows)
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert sum(not count.is_integer() for count in epochs) <= 1
        assert max(epochs, default=0) <= min(3, min(epochs, default=0) + 1)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(size or 0 for *_, size in rows))
    assert targets["hot"] == pytest.approx(100 * targets["tiny"])
    assert targets["blank"] == targets["unweighted"] == 0

    repartitioned_docs = table(spark_at_scale, DOC_SIZE_SCHEMA, rows[::-1]).repartition(
        5
    )
    repartitioned_plan = plan_mix(
        repartitioned_docs, table(spark_at_scale, WEIGHT_SCHEMA, weights)
    )
    assert Counter(repartitioned_plan.collect()) == Counter(plan)


def test_duplicate_rows_split_partial_epoch_and_keep_extra_columns(spark):
    docs = with_conflicting_columns(
        table(spark, DOC_SIZE_SCHEMA, [(1, "a", 10)] * 4),
        "cut",
        "key",
        "weight",
        "TAKEN",
    )
    plan = plan_mix(docs, table(spark, WEIGHT_SCHEMA, [("a", 1.0)]), share=1.5)
    assert (
        values(plan, "taken", "cut", "key", "weight", "`a.b`")
        == [(15, *["mine"] * 4)] * 4
    )


def test_apply_mix_repeats_documents_and_truncates_last_copy_at_word_boundary(spark):
    long_text = prose(0, 100_000)
    rows = [
        (1, " a\tb\n c ", 8),
        (2, "left out", 0),
        (3, None, 0),
        (4, long_text, 99_999),
    ]
    plan = table(spark, "doc_id long, text string, taken long", rows)
    mixed = apply_mix(plan.withColumn("size", word_count("text")))
    assert values(mixed, "doc_id", "epoch", "taken", "text") == [
        (1, 0, 3, " a\tb\n c "),
        (1, 1, 3, " a\tb\n c "),
        (1, 2, 2, " a\tb"),
        (4, 0, 99_999, long_text.rsplit(maxsplit=1)[0]),
    ]


def test_empty_input_returns_empty_plan(spark):
    docs = table(spark, DOC_SIZE_SCHEMA, [])
    assert plan_mix(docs, assign_round_robin_weights(docs, (1,))).collect() == []
