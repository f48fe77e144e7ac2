"""Pack document pieces into fixed-size context windows using best-fit decreasing.

See Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024. Only documents longer
than a window are split, by ``tokenizing.token_pieces``. Pieces are hash-partitioned into groups of
bounded size that are packed independently, which costs about one window of padding per group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chronoledger.domains import struct_type
from chronoledger.llm.tokenizing import TOKEN
from chronoledger.llm.workers import prepare_workers
from chronoledger.sources.scratch import materialize

PIECES_PER_GROUP = 16_384

# Low bits of a sequence id that hold its index within the group; the high bits hold the group id.
_SEQUENCE_BITS = 32

_PIECE_SORT_KEYS = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("start", "ascending"),
]


class OpenWindows:
    """Segment tree of partially filled windows, indexed by remaining capacity.

    A leaf stores its own index while some window has that remaining capacity, and each internal
    node stores the maximum of its children.
    """

    def __init__(self, window_size: int):
        self._leaves = 1 << window_size.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def add(self, window_id: int, capacity: int) -> None:
        """Register a window with its remaining capacity."""
        self._with_room.setdefault(capacity, []).append(window_id)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return its id and capacity, or ``None``."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set_leaf(capacity, 0)
        return window_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])


def best_fit(lengths: list[int], window_size: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to its best-fit window and return ``(window_id, offset)``."""
    windows = OpenWindows(window_size)
    num_windows = 0
    placements = []
    for length in lengths:
        if length > window_size:
            raise ValueError(
                f"A piece of {length} tokens does not fit a window of {window_size}"
            )
        window_id, capacity = windows.take_tightest(length) or (
            num_windows,
            window_size,
        )
        num_windows = max(num_windows, window_id + 1)
        placements.append((window_id, window_size - capacity))
        if capacity > length:
            windows.add(window_id, capacity - length)
    return placements


def pack(
    pieces: DataFrame, window_size: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, start, length``.

    A sequence's pieces are contiguous from offset 0 and fill at most one window. Other columns are
    shuffled with their piece, so drop unneeded ones first. Pieces with null or zero length are
    dropped. Ties in length are broken by id and start, nulls first. Duplicate rows are all packed,
    and heavily duplicated pieces are salted across groups. Empty input yields empty output.
    """
    prepare_workers(pieces.sparkSession)
    pieces = materialize(pieces.drop("sequence_id", "offset").where("length > 0"))
    num_groups = max(1, math.ceil(pieces.count() / pieces_per_group))

    def pack_group(group_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by(_PIECE_SORT_KEYS, null_placement="at_start")
        window_ids, offsets = np.array(
            best_fit(table["length"].to_pylist(), window_size)
        ).T
        sequence_ids = (group_key[0].as_py() << _SEQUENCE_BITS) + window_ids
        return pa.table(
            {"piece": table["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    file_metadata = pieces.metadataColumn("_metadata")
    row_hash = F.xxhash64(file_metadata["file_name"], file_metadata["row_index"]).alias(
        "row"
    )
    keyed = pieces.select(
        "doc_id", "start", "length", row_hash, F.struct("*").alias("piece")
    )
    assigned = _assign_groups(
        keyed, num_groups, max_copies=max(1, pieces_per_group // 16)
    )
    schema = struct_type(piece=pieces.schema, sequence_id=LongType(), offset=LongType())
    packed = assigned.groupBy("group").applyInArrow(pack_group, schema)
    return packed.select("piece.*", "sequence_id", "offset")


def _assign_groups(pieces: DataFrame, num_groups: int, max_copies: int) -> DataFrame:
    """Add ``group`` by hashing each piece's key, salting keys with over ``max_copies`` rows."""
    pieces = pieces.withColumn("identity", F.xxhash64("doc_id", "start", "length"))
    hot_keys = materialize(
        pieces.groupBy("identity").count().where(F.col("count") > max_copies)
    )
    salt = F.when(F.col("count").isNotNull(), F.col("row"))
    return (
        pieces.join(hot_keys, "identity", "left")
        .withColumn("group", F.pmod(F.xxhash64("identity", salt), F.lit(num_groups)))
        .drop("identity", "count", "row")
    )


def build_sequences(packed: DataFrame, window_size: int, pad_id: int = 0) -> DataFrame:
    """Concatenate packed pieces with ``ids`` into ``sequence_id, n_tokens, offsets, ids``.

    ``offsets`` holds each piece's start position, for attention masks. ``ids`` is padded to the
    window size, unless its length is a power of two and so can be batched by length.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids,
        window_size * TOKEN.itemsize,
        F.lit(np.array(pad_id, TOKEN).tobytes()),
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.offset").alias("offsets"),
            F.when(F.bit_count("n_tokens") == 1, token_ids)
            .otherwise(padded)
            .alias("ids"),
        )
    )
