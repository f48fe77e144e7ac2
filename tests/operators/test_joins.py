"""Test join operators against brute-force results and under key skew."""

from random import Random

import pyarrow as pa
import pytest

from chronoledger.operators import joins
from chronoledger.operators.joins import as_of_join, band_join, overlap_join, skew_join
from chronoledger.operators.running import latest
from tests.support.comparing import values


def table(spark, names, rows):
    return spark.createDataFrame(pa.table(dict(zip(names.split(), zip(*rows)))))


def random_intervals(rng, count):
    intervals = []
    for interval_id in range(count):
        start = rng.randrange(-(8 ** rng.randrange(14)), 8 ** rng.randrange(14))
        length = rng.choice((None, 0, 1, 64, 65, rng.randrange(8 ** rng.randrange(14))))
        key = rng.choice(("crowded",) * 7 + ("quiet", None))
        intervals.append(
            (interval_id, key, start, None if length is None else start + length)
        )
    return intervals


@pytest.mark.parametrize("left_count", [40, 300])
def test_overlap_join_finds_each_overlapping_pair_once(spark, left_count):
    rng = Random(left_count)
    left = random_intervals(rng, left_count)
    right = random_intervals(rng, 300)
    expected = []
    for left_id, left_key, left_start, left_end in left:
        for right_id, right_key, right_start, right_end in right:
            start = max(left_start, right_start)
            end = min(
                (bound for bound in (left_end, right_end) if bound is not None),
                default=None,
            )
            if left_key and left_key == right_key and (end is None or start < end):
                expected.append((left_id, right_id, start, end))
    joined_df = overlap_join(
        table(spark, "a key since until", left),
        table(spark, "b key since until", right),
        "key",
    )
    assert values(joined_df, "a", "b", "since", "until") == expected


def test_overlap_join_avoids_quadratic_comparisons_on_hot_key(spark):
    # Comparing all ten billion pairs would not finish; only about 200,000 of them overlap.
    def make_versions(id_col, offset):
        bounds = (f"10 * id + {offset} AS since", f"10 * id + {offset + 10} AS until")
        return spark.range(100_000).selectExpr(f"id AS {id_col}", "'k' AS key", *bounds)

    assert (
        overlap_join(make_versions("a", 0), make_versions("b", 5), "key").count()
        == 199_999
    )


def test_as_of_join_matches_latest_fact_at_or_before_each_probe(spark_at_scale):
    rng = Random(3)
    facts = [(rng.choice("aab"), rng.randrange(30), seq) for seq in range(80)]
    probes = [(rng.choice("aabc"), rng.randrange(-2, 32), seq) for seq in range(120)]
    expected = [
        (
            seq,
            max(
                (fact for fact in facts if fact[0] == key and fact[1] <= ts),
                default=[None],
            )[-1],
        )
        for key, ts, seq in probes
    ]
    joined_df = as_of_join(
        table(spark_at_scale, "key ts seq", [*probes, ("a", None, 999)]),
        table(spark_at_scale, "key ts seq", facts + facts[:1] * 50).selectExpr(
            "*", "seq AS own"
        ),
        ["key"],
        {"fact": latest("own")},
    )
    assert values(joined_df, "seq", "fact") == [*expected, (999, None)]


def test_band_join_bounds_are_inclusive(spark):
    left_df = table(spark, "key a", [("k", ts) for ts in range(-9, 9)])
    right_df = table(spark, "key b", [("k", -4), ("k", 3), ("other", 0)])
    expected = [(a, b) for a in range(-9, 9) for b in (-4, 3) if abs(a - b) <= 3]
    assert (
        values(band_join(left_df, right_df, "key", "a", "b", 3), "a", "b") == expected
    )


def test_skew_join_allows_aqe_skew_split_with_aggregated_side(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(50_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "id"
    )
    counts_df = df.groupBy("key").count()

    def has_skew_split(joined_df):
        joined_df.collect()
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert has_skew_split(skew_join(df, counts_df, ["key"]))
    assert not has_skew_split(df.join(counts_df, "key"))


@pytest.mark.parametrize(("words_power", "most"), [(19, 110), (1, 10_000)])
def test_bloom_prefilter_keeps_all_matches_even_if_saturated(
    spark, monkeypatch, words_power, most
):
    monkeypatch.setattr(joins, "_BLOOM_WORDS_POWER", words_power)
    filtered_df = joins.prefilter_by_keys(
        spark.range(10_000), spark.range(0, 10_000, 100), ["id"]
    )
    assert values(filtered_df.where("id % 100 = 0"), "id") == list(
        range(0, 10_000, 100)
    )
    assert filtered_df.count() <= most
