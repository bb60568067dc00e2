"""Helpers that limit off-heap memory use (Arrow batches and Python workers) during text processing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_BYTES = 2**22
_SPARK_DEFAULT_BATCH_BYTES = 2**26


@contextmanager
def small_batches(spark: SparkSession, max_bytes: int = _BATCH_BYTES) -> Iterator[None]:
    """Limit Arrow batches to about `max_bytes` for jobs run inside this context. Rows are never split.

    Spark's default limit is 64 MiB, and the JVM and the Python worker each hold multiple copies of a batch.
    A limit already configured on the session is left unchanged.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES_KEY, min(max_bytes, _SPARK_DEFAULT_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def release_freed_memory() -> None:
    """Return freed buffers to the OS. A reused Python worker would otherwise retain them, even while idle."""
    # The system pool is the C library's allocator, which NumPy and the tokenizer use.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        # release_unused() acts on the active pool, whichever pool it is called on.
        # The default pool goes last so that it remains active.
        pa.set_memory_pool(pool)
        pool.release_unused()
