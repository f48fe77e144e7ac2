"""Utilities for code that runs in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from chronoledger.sources.files import TemporaryFolder
from chronoledger.sources.scratch import get_scratch_root

# Target block size for vectorized text processing. Each row adds ROW_BYTES of overhead.
BLOCK_BYTES = 1 << 20
ROW_BYTES = 512

# Several copies of each batch are held off-heap and in Python, so Spark's default is too large.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * BLOCK_BYTES

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip and ship this package once per SparkContext, unless it was imported from an archive."""
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        temp_dir = TemporaryFolder(spark, get_scratch_root(spark))
        zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        temp_dir.create(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(quote(f"{temp_dir.uri()}/{zip_name}", safe=":/@"))
        _shipped_contexts.add(spark.sparkContext)


def blocks(*columns: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``BLOCK_BYTES`` across the columns, never splitting a value."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() for column in columns
    )
    block_ids = np.cumsum(row_sizes + ROW_BYTES, dtype=np.int64) // BLOCK_BYTES
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(block_ids)]))


def iter_texts(texts: pa.Array) -> Iterator[str | bytes | None]:
    """Yield a column's values, converting them to Python objects one block at a time."""
    for block in blocks(texts):
        yield from texts[block].to_pylist()
