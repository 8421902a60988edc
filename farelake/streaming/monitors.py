"""Streaming aggregations that maintain small reporting tables.

State size grows with the number of time windows and grid cells, not with the number of trips.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import clock, exact, grid
from farelake.operators.sizing import broadcast_if_small
from farelake.schema import PICKUP
from farelake.sources.code_lists import CodeLists
from farelake.sources.scratch import persisted
from farelake.sources.store import Partitioning, Snapshot, Transaction
from farelake.sources.tables import read_codes, read_table
from farelake.streaming.jobs import StreamJob, replace_table, upsert_into
from farelake.streaming.replay import create_load_feed, create_shuffled_feed, replay
from farelake.warehouse.rules import valid_trips, with_rule_results

HOURLY_REVENUE_TABLE = "hourly_revenue"
SLIDING_DEMAND_TABLE = "sliding_demand"
SESSION_TABLE = "daily_pickup_sessions"
ALERT_TABLE = "quality_alerts"

_SESSION_COLUMNS = (*grid.CELL_COLUMNS, "first_pickup", "last_pickup", "trip_count")
_SESSION_GAP_METADATA_KEY = "session_gap_seconds"
_BY_FIRST_DAY = Partitioning("first_pickup", "day")


def hourly_revenue(records: DataFrame, codes: CodeLists) -> StreamJob:
    """Build a job that aggregates valid trips, revenue and tips by hour and payment type."""
    payment_types = broadcast_if_small(codes.payment_types)
    totals = (
        valid_trips(records, codes)
        .join(payment_types, F.expr("payment_type = payment_type_id"))
        .groupBy(clock.hour_start(PICKUP).alias("hour_start"), "payment_name")
        .agg(
            F.count("*").alias("trip_count"),
            exact.total("total_amount").alias("revenue"),
            exact.total("tip_amount").alias("tips"),
        )
    )
    return StreamJob(
        "hourly_revenue", totals, replace_table(HOURLY_REVENUE_TABLE), "complete"
    )


def sliding_demand(records: DataFrame, codes: CodeLists) -> StreamJob:
    """Build a job that counts valid pickups and passengers per grid cell and sliding window.

    Windows are 60 minutes long and slide every 15 minutes.
    """
    demand = (
        valid_trips(records, codes)
        .groupBy(F.window(PICKUP, "60 minutes", "15 minutes"), *grid.cell("pickup"))
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passengers"),
        )
        .selectExpr(
            "window.start as window_start",
            *grid.CELL_COLUMNS,
            "trip_count",
            "passengers",
        )
    )
    by_month = Partitioning("window_start", "month")
    upsert = upsert_into(
        SLIDING_DEMAND_TABLE, ["window_start", *grid.CELL_COLUMNS], by_month
    )
    return StreamJob("sliding_demand", demand, upsert, "update")


def pickup_sessions(
    records: DataFrame, codes: CodeLists, gap_seconds: int = 600
) -> StreamJob:
    """Build a job that sessionizes valid pickups per grid cell with a maximum gap of `gap_seconds`.

    A late pickup can merge two sessions, and a session in a busy cell may never end. Sessions are
    therefore split at midnight for storage, so each batch rewrites only its own day partitions.
    `read_sessions` merges them across days.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        # Pickups in one time bucket always share a session, so pre-aggregate before the shuffle.
        time_bucket = F.floor(clock.to_seconds(PICKUP) / max(gap_seconds, 1))
        bucket_stats = batch.groupBy(
            *grid.CELL_COLUMNS, F.to_date(PICKUP), time_bucket
        ).agg(
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            F.count("*").alias("trip_count"),
        )
        with persisted(bucket_stats.select(*_SESSION_COLUMNS)) as new_segments:
            txn.create(SESSION_TABLE, new_segments, _BY_FIRST_DAY)
            partitions = _BY_FIRST_DAY.found_in(new_segments)
            segments = txn.read(SESSION_TABLE, partitions).union(new_segments)
            segments = segments.withColumn("date", F.to_date("first_pickup"))
            txn.replace_partitions(
                SESSION_TABLE, _joined(segments, gap_seconds, "date"), partitions
            )
        txn.notes[_SESSION_GAP_METADATA_KEY] = gap_seconds

    pickups = valid_trips(records, codes).select(PICKUP, *grid.cell("pickup"))
    return StreamJob("pickup_sessions", pickups, process_batch)


def read_sessions(snapshot: Snapshot) -> DataFrame:
    """Read the sessions written by `pickup_sessions`, merged across day boundaries."""
    return _joined(
        snapshot.read(SESSION_TABLE), snapshot.notes[_SESSION_GAP_METADATA_KEY]
    )


def _joined(segments: DataFrame, gap_seconds: int, *group_columns: str) -> DataFrame:
    """Merge each grid cell's session segments that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy(*grid.CELL_COLUMNS, *group_columns).orderBy(
        "first_pickup"
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    gap = clock.to_seconds("first_pickup") - F.max(
        clock.to_seconds("last_pickup")
    ).over(preceding)
    return (
        segments.withColumn("starts_session", gap > gap_seconds)
        .withColumn("session", F.count_if("starts_session").over(window))
        .groupBy(*grid.CELL_COLUMNS, *group_columns, "session")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
        )
        .select(*_SESSION_COLUMNS)
    )


def quality_alerts(
    loads: DataFrame, codes: CodeLists, max_invalid_percent: int = 5
) -> StreamJob:
    """Build a job that counts invalid and store-and-forward rows per load and vendor.

    `alert` is true when the percentage of invalid rows exceeds `max_invalid_percent`.
    """
    alerts = (
        with_rule_results(loads, codes)
        .groupBy("load_no", "vendor_id")
        .agg(
            F.expr("count(*) as row_count"),
            F.expr("count_if(not is_valid) as invalid_rows"),
            F.expr("count_if(store_and_fwd_flag = 'Y') as held_rows"),
        )
        .withColumn(
            "alert", F.expr(f"invalid_rows * 100 > row_count * {max_invalid_percent}")
        )
    )
    return StreamJob("quality_alerts", alerts, replace_table(ALERT_TABLE), "complete")


def run_stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged trips and return trip count, revenue and tips by hour and payment type."""
    feed = create_shuffled_feed(read_table(spark, data_dir, "staged_trips"))
    job = hourly_revenue(feed.stream, read_codes(spark, data_dir))
    return replay(job, feed).read(HOURLY_REVENUE_TABLE)


def run_stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental loads and return pickups per grid cell and one-hour sliding window."""
    feed = create_load_feed(spark, data_dir)
    job = sliding_demand(feed.stream, read_codes(spark, data_dir))
    return replay(job, feed).read(SLIDING_DEMAND_TABLE)


def run_stream_pickup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental loads and return the pickup sessions for each grid cell."""
    feed = create_load_feed(spark, data_dir)
    job = pickup_sessions(feed.stream, read_codes(spark, data_dir))
    return read_sessions(replay(job, feed))


def run_stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental loads and return data quality alerts per load and vendor."""
    feed = create_load_feed(spark, data_dir)
    return replay(quality_alerts(feed.stream, read_codes(spark, data_dir)), feed).read(
        ALERT_TABLE
    )
