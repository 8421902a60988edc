"""Running sums, exact percentiles and row numbers that never put a whole group in one task.

A window partitioned by group sorts each group in a single task. These operators instead split the
sort order into buckets, compute within each bucket, and add an offset for the preceding buckets.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.sizing import broadcast_if_small
from farelake.sources.records import create_dataframe
from farelake.sources.scratch import materialize
from farelake.sources.shipping import ship_library

STRETCH_ROWS = 250_000


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<column>` and `total_<column>` per group.

    `bucket` must be non-decreasing along `order_by`. Neither it nor the keys may be null.
    """
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucketed = df.withColumn("_bucket", bucket)
    offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *keys,
            "_bucket",
            *(
                F.zeroifnull(F.sum(name).over(offset_window)).alias(f"running_{name}")
                for name in columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in columns
            ),
        )
    )
    return bucketed.join(offsets, [*keys, "_bucket"]).withColumns(
        {
            f"running_{name}": F.col(f"running_{name}")
            + F.sum(name).over(running_window)
            for name in columns
        }
    )


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    width: int,
) -> DataFrame:
    """Return each group's `total_count` and, per percentile P, the value at rank ceil(n * P / 100).

    `counts` has the `count` of each value, so the cost scales with distinct values rather than
    rows. P = 50 gives the lower median. Values are bucketed by `width`.
    """
    bucket = F.expr(f"floor({value_column} / {width})")
    return (
        with_running_sums(counts, keys, bucket, [value_column], ["count"])
        .groupBy(*keys, "total_count")
        .agg(
            *(
                F.expr(
                    f"min({value_column}) filter (where running_count * 100 >= total_count * {percentile})"
                ).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )


def with_range_partitions(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition rows evenly, adding the ordered `range_no` and a sequential `position` in it.

    Ties are broken by source partition id, so heavily duplicated rows spread over many ranges.
    Spark picks the boundaries by sampling, so the result is materialized to keep them stable.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    return materialize(
        sorted_df.drop("_origin").withColumns(
            {
                "range_no": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1 in the given order, using one shuffle."""
    partitioned = with_range_partitions(df, order_by)
    range_stats = (
        partitioned.groupBy("range_no").agg(F.min("position"), F.count("*")).collect()
    )
    offsets, next_number = [], 1
    for range_no, first_position, row_count in sorted(range_stats):
        offsets.append((range_no, next_number - first_position))
        next_number += row_count
    offsets_df = broadcast_if_small(
        create_dataframe(df.sparkSession, offsets, "range_no int, shift bigint")
    )
    return partitioned.join(offsets_df, "range_no").selectExpr(
        f"position + shift as {name}", *df.columns
    )


def map_sorted_chunks(
    df: DataFrame,
    sort_keys: Mapping[str, Column],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to chunks of consecutive rows in sort order, using one shuffle.

    Chunks are capped at roughly `STRETCH_ROWS` rows and may end at any row. The sort keys are added
    as named columns only after the shuffle, to keep them out of the shuffled data.
    """
    ship_library(df.sparkSession)
    chunk_size = STRETCH_ROWS

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, chunk_size):
            yield from func(chunk).to_batches()

    partitioned = df.repartitionByRange(*sort_keys.values()).withColumns(
        dict(sort_keys)
    )
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        process_chunks, schema
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
