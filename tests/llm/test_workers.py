"""Tests for the size limits on text batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from chronoledger.llm.workers import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    BLOCK_BYTES,
    blocks,
    prepare_workers,
)


def test_arrow_batches_respect_byte_limit(spark):
    prepare_workers(session := spark.newSession())
    texts = session.range(300, numPartitions=1).selectExpr(
        "repeat(id % 10, 100000) AS text"
    )
    batch_bytes = F.arrow_udf(
        lambda batch: pa.array([batch.nbytes] * len(batch)), "long"
    )
    assert max(texts.select(batch_bytes("text")).collect())[0] < 1.1 * BATCH_BYTES


def test_existing_session_batch_limit_is_not_overridden(spark):
    (session := spark.newSession()).conf.set(BATCH_BYTES_SETTING, "1000")
    prepare_workers(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "1000"


def test_blocks_cover_each_row_once_without_splitting_rows():
    texts = pa.array([None, "a", "b" * 3 * BLOCK_BYTES, "c", "d" * BLOCK_BYTES])
    assert list(blocks(texts)) == [slice(0, 2), slice(2, 4), slice(4, 5)]
    assert list(blocks(texts[:0])) == []
