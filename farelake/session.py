"""Spark session setup and helpers for running independent jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SETTINGS_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_SETTINGS_LOCK = threading.Lock()


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session that takes its master and resources from `spark-submit` or `settings`.

    No result depends on the session's time zone or ANSI mode, so neither is set here.
    """
    builder = SparkSession.builder.appName("farelake").config(
        "spark.ui.enabled", "false"
    )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, skipping any that the user has already set.

    Settings are reference-counted. When contexts overlap, as in concurrent jobs, the first value
    stays in effect until the last context exits.
    """
    with _SETTINGS_LOCK:
        managed_keys = [
            key
            for key in settings
            if _SETTINGS_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _SETTINGS_REF_COUNTS[spark, key]:
                spark.conf.set(key, settings[key])
            _SETTINGS_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in managed_keys:
                _SETTINGS_REF_COUNTS[spark, key] -= 1
                if not _SETTINGS_REF_COUNTS[spark, key]:
                    del _SETTINGS_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


@contextmanager
def started_jobs(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[list[Future[Result]]]:
    """Submit `job` for each item to a thread pool, so that small jobs don't leave cores idle.

    The Spark jobs inherit the caller's job group. Jobs not yet started are cancelled on exit.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `job` to each item concurrently and return the results in input order."""
    with started_jobs(spark, job, items) as futures:
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently and return their results."""
    return map_concurrently(spark, lambda job: job(), jobs)
