"""Size-bounded sharding with extendible hashing, using only DataFrame operations.

See Fagin et al., "Extendible Hashing", TODS 1979. A shard contains the rows that share a hash
prefix. A bucket is split on the next bit only while it exceeds the size limit, so when a corpus
grows, shards that are still within the limit keep their ids and their existing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoledger.llm.columns import or_empty, unique_column_name
from chronoledger.operators.frames import union_by_name
from chronoledger.sources.scratch import materialize

HASH_BITS = 60

# Number of split levels resolved by a single aggregation pass.
BITS_PER_PASS = 12


def assign_shards(
    docs: DataFrame, max_bytes: int, bits_per_pass: int = BITS_PER_PASS
) -> DataFrame:
    """Add ``n_bytes, shard_id, depth, shard_bytes, oversized`` to rows with ``doc_id, text``.

    ``n_bytes`` is the UTF-8 size of the text, or 0 if it is null. Rows in a shard share the first
    ``depth`` bits of their hash, and ``shard_id`` is a 1 bit followed by that prefix. Both id and
    text are hashed, so neither duplicate texts nor null ids cause skew.

    A shard exceeds ``max_bytes`` only if all its rows have the same hash: a single text over the
    limit, or rows with identical id and text. Such a shard contains no other rows and is flagged
    as ``oversized``. Empty input produces empty output.
    """
    n_bytes = F.octet_length(or_empty("text")).cast("long")
    row_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    hashes = materialize(docs.select(row_hash.alias("hash"), n_bytes.alias("bytes")))
    shards = _plan_shards(hashes, max_bytes, bits_per_pass)

    slot_bits = shards.count().bit_length()
    entry_name = unique_column_name(docs, "entry")
    entry = F.col(entry_name)
    lookup = materialize(
        _build_shard_lookup(shards, slot_bits).select(F.struct("*").alias(entry_name))
    )
    join_condition = (_hash_prefix(row_hash, F.lit(slot_bits)) == entry["slot"]) & (
        _hash_prefix(row_hash, entry["depth"]) == entry["prefix"]
    )
    shard_columns = {
        "n_bytes": n_bytes,
        "shard_id": entry["shard_id"],
        "depth": entry["depth"],
        "shard_bytes": entry["bytes"],
        "oversized": entry["bytes"] > max_bytes,
    }
    return docs.join(lookup, join_condition).withColumns(shard_columns).drop(entry_name)


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Write each shard as one Parquet file in ``path/shard_id=N``, and read them all back.

    The path must not exist yet. The result has the same rows and columns as ``assign_shards``.
    """
    sharded = assign_shards(docs, max_bytes)
    # Shard ids at each depth are consecutive, so modulo partitioning balances better than hashing.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = sharded.repartitionById(
        num_partitions, (F.col("shard_id") % num_partitions).cast("int")
    )
    partitioned.write.parquet(path, partitionBy="shard_id", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _hash_prefix(row_hash: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", row_hash, HASH_BITS - num_bits)


def _plan_shards(hashes: DataFrame, max_bytes: int, bits_per_pass: int) -> DataFrame:
    """Return ``depth, prefix, bytes`` for each non-empty bucket that needs no further split."""
    needs_split = (F.col("bytes") > max_bytes) & (F.col("least") < F.col("greatest"))
    leaf_buckets = []
    for min_depth in range(0, HASH_BITS + 1, bits_per_pass):
        max_depth = min(min_depth + bits_per_pass - 1, HASH_BITS)
        buckets = materialize(_aggregate_by_prefix(hashes, min_depth, max_depth))
        child_buckets = buckets.where(needs_split).selectExpr(
            "depth + 1 AS depth", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
        )
        leaf_candidates = buckets.where(~needs_split).select("depth", "prefix", "bytes")
        leaf_buckets.append(leaf_candidates.where(F.col("depth") == min_depth))
        leaf_buckets.append(
            leaf_candidates.join(child_buckets, ["depth", "prefix"], "left_semi")
        )
        pending_prefixes = buckets.where(
            needs_split & (F.col("depth") == max_depth)
        ).select("prefix")
        if pending_prefixes.isEmpty():
            break
        matches_prefix = _hash_prefix(F.col("hash"), F.lit(max_depth)) == F.col(
            "prefix"
        )
        hashes = materialize(hashes.join(pending_prefixes, matches_prefix, "left_semi"))
    return materialize(union_by_name(leaf_buckets))


def _aggregate_by_prefix(
    hashes: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Compute total bytes and the min and max hash for every prefix in a range of depths."""
    aggregations = (
        F.sum("bytes").alias("bytes"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
    return (
        hashes.selectExpr("bytes", "hash AS least", "hash AS greatest")
        .groupBy(_hash_prefix(F.col("least"), F.lit(max_depth)))
        .agg(*aggregations)
        .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth))))
        .groupBy("depth", _hash_prefix(F.col("least"), F.col("depth")).alias("prefix"))
        .agg(*aggregations)
    )


def _build_shard_lookup(shards: DataFrame, slot_bits: int) -> DataFrame:
    """Build a lookup table from ``slot``, a fixed-length hash prefix, to each matching shard.

    A shard with a shorter prefix spans several slots. The few with longer prefixes share a slot,
    so that two large texts with similar hashes cannot repeatedly double the size of the table.
    """
    free_bits = f"greatest({slot_bits} - depth, 0)"
    first_slot = (
        f"shiftleft(shiftright(prefix, greatest(depth - {slot_bits}, 0)), {free_bits})"
    )
    return shards.selectExpr(
        "*",
        "shiftleft(1L, depth) + prefix AS shard_id",
        f"explode(sequence({first_slot}, {first_slot} + shiftleft(1L, {free_bits}) - 1)) AS slot",
    )
