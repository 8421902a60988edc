"""Session helpers for the text operators: Python worker setup and DataFrame materialisation."""

import ctypes
import functools
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession

from farelake.session import session_settings
from farelake.sources.scratch import materialize, materialize_with_metrics
from farelake.sources.shipping import ship_library

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# The arrays derived from a batch of text use about twenty times its size in memory.
BATCH_BYTES = 4 * 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_KEPT = []


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors, and limit the Arrow batch size unless it is already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    ship_library(spark)


def release_memory() -> None:
    """Return this worker's freed memory to the operating system.

    Arrow and NumPy retain freed memory in separate allocators, and workers are reused across tasks.
    Without this, a worker holds the sum of both peaks through all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(0)


def kept_between_tasks(build: Callable) -> Callable:
    """Cache the latest result of `build` on a worker until it runs a `with_memory_cleanup` task."""
    _KEPT.append(functools.lru_cache(maxsize=1)(build))
    return _KEPT[-1]


def with_memory_cleanup(task: Task) -> Task:
    """Wrap a task to clear worker caches first and release memory before and after it runs."""
    return functools.partial(_run_with_memory_cleanup, task)


def _run_with_memory_cleanup(
    task: Task, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cached_fn in _KEPT:
        cached_fn.cache_clear()
    release_memory()
    yield from task(batches)
    release_memory()


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared scratch storage and delete its shuffle files immediately.

    Otherwise they remain until garbage collection, and each shuffle holds a copy of the corpus.
    Joining a materialised DataFrame rather than a fresh aggregate also lets adaptive query
    execution split hot keys.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialise_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise a DataFrame like `stored`, computing the named aggregates during the write."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_with_metrics(df, **metrics)


def task_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group for expensive work. Sizing by bytes alone would give too few tasks."""
    return df.repartition(task_count(df.sparkSession), *keys).groupBy(*keys)


def parts_needed(total: int | None, part_size: int) -> int:
    """Return `total / part_size` rounded up, with a minimum of one."""
    return max(1, -(-(total or 0) // part_size))
