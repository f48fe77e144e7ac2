"""Tests that sharding matches a reference that splits hash buckets one bit at a time."""

from collections import Counter

import pytest

from chronoledger.llm.sharding import HASH_BITS, assign_shards, write_shards
from tests.llm.support import make_documents, prose, table, with_conflicting_columns
from tests.support.comparing import values

MAX_SHARD_SIZE = 2000
HASH_EXPR = f"shiftrightunsigned(xxhash64(doc_id, text), {64 - HASH_BITS})"


def reference_shards(rows, depth=0, prefix=0):
    """Map each hash to (shard_id, depth, shard_bytes, oversized), given (hash, size) pairs."""
    hashes = {key for key, _ in rows}
    size = sum(size for _, size in rows)
    if size <= MAX_SHARD_SIZE or len(hashes) == 1:
        return dict.fromkeys(
            hashes, (2**depth + prefix, depth, size, size > MAX_SHARD_SIZE)
        )
    shards = {}
    for child_prefix in (2 * prefix, 2 * prefix + 1):
        child_rows = [
            row for row in rows if row[0] >> (HASH_BITS - depth - 1) == child_prefix
        ]
        shards |= reference_shards(child_rows, depth + 1, child_prefix)
    return shards


@pytest.mark.parametrize("bits_per_pass", [4, 12])
def test_splits_only_oversized_buckets(spark_at_scale, bits_per_pass):
    rows = [(n, prose(n, n % 40 + 1) if n % 3 else "é" * 50) for n in range(300)]
    rows += [(None, prose(n)) for n in range(10)] + [
        (301, None),
        (302, ""),
        (303, "x" * MAX_SHARD_SIZE),
    ]
    rows += [(304, prose(0, 100_000))] + [(305, "x" * 900)] * 3
    docs = table(spark_at_scale, "doc_id long, text string", rows)
    shard_expr = "struct(shard_id, depth, shard_bytes, oversized)"
    actual = values(
        assign_shards(docs, MAX_SHARD_SIZE, bits_per_pass),
        HASH_EXPR,
        "n_bytes",
        "doc_id",
        shard_expr,
    )

    expected_sizes = Counter(
        (len((text or "").encode()), doc_id) for doc_id, text in rows
    )
    assert Counter(row[1:3] for row in actual) == expected_sizes
    assert {row[0]: row[3] for row in actual} == reference_shards(
        [row[:2] for row in actual]
    )
    assert {row[2] for row in actual if row[3].oversized} == {304, 305}


def test_writes_one_file_per_shard_and_keeps_input_columns(spark, tmp_path):
    docs = with_conflicting_columns(
        make_documents(spark, map(prose, range(30))), "entry", "hash", "slot", "DEPTH"
    )
    result = write_shards(docs, str(tmp_path / "out"), MAX_SHARD_SIZE)
    columns = ("doc_id", "text", "entry", "hash", "slot")
    assert values(result, *columns) == values(docs, *columns)
    assert len(result.inputFiles()) == len(set(values(result, "shard_id"))) > 5


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert (
        write_shards(
            make_documents(spark, []), str(tmp_path / "out"), MAX_SHARD_SIZE
        ).collect()
        == []
    )
