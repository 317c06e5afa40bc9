"""Helpers to limit executor memory overhead from in-flight Arrow batches and Python workers."""

import gc
from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from tillhouse.llm.words import BATCH_BYTES

Batch = TypeVar("Batch")

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit.

    Each batch is held twice off-heap and once more in the Python worker, and ten thousand documents take tens
    of megabytes. The setting is not restored afterwards, because Spark only reads it when an action runs.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Release unused memory held by the Arrow and C library allocators to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def release_memory_after(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield a task's batches, then release memory so that the reused worker doesn't stay at its peak usage."""
    yield from batches
    gc.collect()
    release_memory()
