"""Test that sliced windows match regular windows and produce balanced partitions."""

from itertools import groupby
from random import Random

import pyarrow as pa
import pytest

from chronoledger.operators import running
from chronoledger.operators.slices import Slices


def drop_nulls(values):
    return [value for value in values if value is not None]


def last_non_null(values):
    return (drop_nulls(values) or [None])[-1]


def sum_non_null(values):
    return sum(drop_nulls(values)) if drop_nulls(values) else None


# Expected result of each running aggregate at index ``i`` of a key's ordered values.
REFERENCE_AGGREGATES = {
    "latest": lambda values, i: last_non_null(values[: i + 1]),
    "previous": lambda values, i: last_non_null(values[:i]),
    "earliest": lambda values, i: last_non_null(values[i::-1]),
    "upcoming": lambda values, i: last_non_null(values[:i:-1]),
    "running_sum": lambda values, i: sum_non_null(values[: i + 1]),
    "running_max": lambda values, i: max(drop_nulls(values[: i + 1]), default=None),
    "running_min": lambda values, i: min(drop_nulls(values[: i + 1]), default=None),
    "max_before": lambda values, i: max(drop_nulls(values[:i]), default=None),
    "min_before": lambda values, i: min(drop_nulls(values[:i]), default=None),
    "total": lambda values, i: sum_non_null(values),
}


@pytest.mark.parametrize(
    "names",
    [
        [*REFERENCE_AGGREGATES, "following"],
        ["latest", "earliest", "following", "upcoming"],
        ["latest", "previous", "max_before"],
        ["previous", "following"],
    ],
    ids=["all", "looking ahead", "looking back", "both ways"],
)
def test_running_aggregates_match_deduplicated_sequential_scan(spark_at_scale, names):
    rng = Random(1)
    rows = [
        {
            "key": rng.choice(("busy", "busy", None, f"quiet{rng.randrange(60)}")),
            "ts": rng.randrange(-20, 20),
            "seq": seq,
            "value": rng.randrange(-50, 50) if rng.random() < 0.08 else None,
        }
        for seq in range(600)
    ]
    df = spark_at_scale.createDataFrame(
        pa.Table.from_pylist(rows + rng.sample(rows, 80))
    )
    slices = Slices.measure(df, ["key"], ["ts", "seq"])
    assert len(slices.cuts) > 15
    aggregates = {
        n: getattr(running, n)("seq" if n == "following" else "value") for n in names
    }
    result_df = slices.scan(df, aggregates, drop_copies=True)
    actual = sorted(result_df.collect(), key=lambda row: row.seq)

    assert len(actual) == len(rows)
    rows.sort(key=lambda row: (str(row["key"]), row["ts"], row["seq"]))
    for _, group in groupby(rows, lambda row: row["key"]):
        seqs, values = zip(*((row["seq"], row["value"]) for row in group))
        expected = {"following": [*seqs[1:], None]}
        for name, reference_fn in REFERENCE_AGGREGATES.items():
            expected[name] = [reference_fn(values, i) for i in range(len(values))]
        for name in names:
            assert [actual[seq][name] for seq in seqs] == expected[name], name


def largest_task_share(df):
    by_task = (
        df.selectExpr("spark_partition_id() AS task", "n")
        .where("n > 0")
        .groupBy("task")
    )
    counts = [row["count"] for row in by_task.count().collect()]
    return max(counts) / sum(counts)


def test_hot_key_with_single_timestamp_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.chronoledger.minSliceRows", "100")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(60_000).selectExpr("'busy' AS key", "7L AS ts", "id AS seq")
    slices = Slices.measure(df, ["key"], ["ts", "seq"])
    numbered_df = slices.scan(df, {"n": running.running_sum("1")})
    assert numbered_df.where("n <> seq + 1").isEmpty()
    assert largest_task_share(numbered_df) < 0.12


def test_heavy_duplicates_are_removed_before_windowing(spark_at_scale):
    df = spark_at_scale.range(3000).selectExpr(
        "'k' AS key", "IF(id < 1000, 5, id) AS seq"
    )
    slices = Slices.measure(df, ["key"], ["seq"])
    assert slices.has_heavy_copies
    counted_df = slices.scan(df, {"n": running.total("1")}, drop_copies=True)
    assert counted_df.groupBy("n").count().collect() == [(2001, 2001)]


def test_non_skewed_keys_are_not_sliced(spark_at_scale):
    df = spark_at_scale.range(5000).selectExpr("id DIV 3 AS key", "id AS seq")
    assert Slices.measure(df, ["key"], ["seq"]).cuts == ()
