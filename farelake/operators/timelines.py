"""Sessionization and time bucketing for relating nearby events without a self-join.

Input DataFrames must have a `second` column, as produced by `clock.to_seconds`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import DAY


def sessionize_events(
    events_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Group each key's events into sessions with at most `gap_seconds` between consecutive events.

    Returns the keys, `first_second`, `last_second` and `row_count` of each session with a nonzero
    duration. Events in the same `gap_seconds` bucket always share a session and are pre-aggregated,
    so a key's window holds at most one row per bucket regardless of its event count.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_second")
    gap_before = F.col("first_second") - F.lag("last_second").over(key_window)
    gap_after = F.lead("first_second").over(key_window) - F.col("last_second")
    return (
        events_df.groupBy(*keys, F.expr(f"second div {gap_seconds}"))
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.count("*").alias("row_count"),
        )
        .withColumns(
            {
                "starts_run": gap_before > gap_seconds,
                "ends_run": gap_after > gap_seconds,
            }
        )
        .filter("last_second > first_second or not starts_run or not ends_run")
        .withColumn("run", F.count_if("starts_run").over(key_window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("run")
    )


def bucket_by_day_with_overlap(
    events_df: DataFrame, before: int, after: int
) -> DataFrame:
    """Bucket events by `day`, replicating them into adjacent days whose windows need them.

    `is_own` is true for the original row and false for replicas. A window partitioned by day can
    then look `before` seconds back and `after` seconds ahead (each at most a day) from every
    original row, while no partition spans more than three days.
    """
    days_sql = f"sequence((second - {after}) div {DAY}, (second + {before}) div {DAY})"
    exploded_df = events_df.withColumn("day", F.expr(f"explode({days_sql})"))
    return exploded_df.withColumn("is_own", F.expr(f"day = second div {DAY}"))
