"""Working space in the shared folder named by `spark.checkpoint.dir`.

What is written here outlives any executor. Each application makes a folder of its own, which is
removed when the application ends.
"""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelake.sources.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, tuple[FileSystem, str]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


@functools.cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return FileSystem(spark, parent).make_temporary_folder(parent, "farelake")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch space."""
    return f"{_get_application_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back.

    This truncates its lineage, keeps its rows stable across later actions and gives Spark accurate
    size statistics.
    """
    spark = frame.sparkSession
    parent = _get_application_folder(spark, get_shared_folder(spark))
    fs = FileSystem(spark, parent)
    folder = fs.new_folder(parent, "step")
    frame.write.parquet(folder)
    materialized_df = spark.read.schema(frame.schema).parquet(folder)
    _MATERIALIZED_PATHS[materialized_df] = fs, folder
    return materialized_df


def release(*frames: DataFrame) -> None:
    """Delete the files backing results of `materialize`. The DataFrames must not be read again."""
    for frame in frames:
        fs, folder = _MATERIALIZED_PATHS.pop(frame)
        fs.remove_own([folder])


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregate metrics during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get


def materialize_iteration(
    previous_frame: DataFrame, frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialize_with_metrics` for one iteration, then release the previous iteration."""
    result = materialize_with_metrics(frame, **metrics)
    release(previous_frame)
    return result


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Preserves lineage and leaves no files behind."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
