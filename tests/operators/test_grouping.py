"""Test medians, sessionization and connected components against plain Python results."""

from random import Random
from statistics import median

import pyarrow as pa

from chronoledger.operators.components import connected_components
from chronoledger.operators.medians import with_median
from chronoledger.operators.sessions import sessionize
from tests.support.comparing import values


def test_medians_are_exact_for_odd_even_and_sliced_groups(spark_at_scale):
    rng = Random(5)
    groups = {
        size: [rng.randrange(-40, 40) for _ in range(size)] for size in (1, 2, 101, 200)
    }
    rows = [
        {"key": key, "value": value, "seq": seq}
        for key, group_values in groups.items()
        for seq, value in enumerate(group_values)
    ]
    df = spark_at_scale.createDataFrame(pa.Table.from_pylist(rows))
    result_df = (
        with_median(df, ["key"], "value", "seq", "twice")
        .drop("value", "seq")
        .distinct()
    )
    assert values(result_df, "group_size", "twice") == [
        (size, 2 * median(group_values)) for size, group_values in groups.items()
    ]


def test_session_spans_slices_until_gap_is_exceeded(spark_at_scale):
    timestamps = [*range(0, 1000, 10), 1001, 1011, 1022]
    df = spark_at_scale.createDataFrame(
        pa.table({"key": ["k"] * len(timestamps), "ts": timestamps})
    )
    sessions_df = sessionize(df, "key", ["ts"], gap=10).groupBy("session_start").count()
    assert values(sessions_df, "session_start", "count") == [
        (0, 100),
        (1001, 2),
        (1022, 1),
    ]


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1000, node) for node in range(1001, 1200)]
    src, dst = zip(*chain_edges, *star_edges, (5000, 5001))
    labels_df = connected_components(
        spark.createDataFrame(pa.table({"a": src, "b": dst}))
    )
    result_df = labels_df.groupBy("component").agg({"node": "min", "*": "count"})
    assert values(result_df, "`min(node)`", "`count(1)`") == [
        (0, 151),
        (1000, 200),
        (5000, 2),
    ]


def test_last_session_row_has_totals_across_slices(spark_at_scale):
    timestamps = [*range(0, 1000, 10), 1001, 1011, 1011, 1022, 1041]
    end_times = [1030 if ts == 1001 else ts for ts in timestamps]
    df = spark_at_scale.createDataFrame(
        pa.table({"ts": timestamps, "until": end_times})
    )
    events_df = df.selectExpr("*", "'k' AS key", "2L AS size")
    last_rows_df = sessionize(events_df, "key", ["ts"], 10, "until", "size").where(
        "session IS NOT NULL"
    )
    totals = values(last_rows_df, "session_start", "session.end", "session.weight")
    assert totals == [(0, 990, 200), (1001, 1030, 6), (1041, 1041, 2)]
