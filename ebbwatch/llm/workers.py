"""Release memory retained by Python workers after a memory-intensive stage."""

from __future__ import annotations

import ctypes
import gc
import platform
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

_TASKS_PER_CORE = 2


def release_worker_memory(spark: SparkSession) -> None:
    """Free memory in idle Python workers so that it does not add to later stages' peak usage.

    Spark reuses workers. Each retains its last task's broadcasts until the next task, and its
    allocators retain freed memory, so cleanup tasks are sent to every core to release both.
    This is best effort: a worker that gets no task is unchanged, and results are unaffected.
    """
    n_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        _release_memory, "id long"
    ).collect()


def _release_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
    yield from batches
