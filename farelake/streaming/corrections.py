"""Streaming jobs that handle late-arriving records and corrections to earlier records."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock, exact
from farelake.operators.sizing import broadcast_if_small
from farelake.schema import PICKUP, TRIP_KEY, TRIP_KEY_BY_TIME
from farelake.session import run_concurrently
from farelake.sources.code_lists import CodeLists
from farelake.sources.records import create_dataframe
from farelake.sources.scratch import persisted
from farelake.sources.store import Snapshot, Transaction
from farelake.sources.tables import read_codes, read_table
from farelake.streaming.history import BY_PICKUP_DAY, read_batch_history
from farelake.streaming.jobs import StreamJob
from farelake.streaming.replay import create_load_feed, create_shuffled_feed, replay
from farelake.warehouse.rules import valid_trips

AMOUNT_LOG_TABLE = "trip_amounts"
CORRECTED_REVENUE_TABLE = "corrected_revenue"
TOTAL_LOG_TABLE = "trip_totals"
CORRECTION_TABLE = "corrections"
ON_TIME_TABLE = "on_time_totals"
LATE_TABLE = "late_trips"

_TOTAL_LOG_COLUMNS = (*TRIP_KEY_BY_TIME, "load_no", "total_amount")


def _add_to_daily_totals(change: Transaction, table: str, deltas: DataFrame) -> None:
    """Add the numeric columns of `deltas` to the stored totals for each `pickup_date`."""
    change.create(table, deltas)
    sums = (
        F.expr(f"cast(coalesce(sum({name}), 0) as {dtype}) as {name}")
        for name, dtype in deltas.drop("pickup_date").dtypes
    )
    change.replace(
        table, change.read(table).unionByName(deltas).groupBy("pickup_date").agg(*sums)
    )


@contextmanager
def _append_log_with_history(
    change: Transaction, table: str, lines: DataFrame
) -> Iterator[DataFrame]:
    """Append rows to a trip log and yield them with their trips' history, flagged by `is_new`.

    Only the day partitions of the new rows are read. The history may include unrelated trips.
    """
    change.create(table, lines, BY_PICKUP_DAY)
    with persisted(lines):
        history = read_batch_history(lines, change, table)
        change.append(table, lines)
        yield lines.withColumn("is_new", F.lit(True)).union(
            history.select("*", F.lit(False))
        )


def corrected_revenue(loads: DataFrame) -> StreamJob:
    """Build a job that maintains daily revenue using the latest amount for each trip.

    Each batch appends its amounts to a log, compares each trip's state before and after the batch,
    and adds the deltas to the daily totals. Trip-level data is never rewritten.
    """

    def process_batch(change: Transaction, batch: DataFrame) -> None:
        with _append_log_with_history(change, AMOUNT_LOG_TABLE, batch) as log_rows:
            _add_to_daily_totals(
                change, CORRECTED_REVENUE_TABLE, _compute_trip_deltas(log_rows)
            )

    amounts = loads.select(*TRIP_KEY, "load_no", "total_amount").dropna()
    return StreamJob("corrected_revenue", amounts, process_batch)


def _compute_trip_deltas(lines: DataFrame) -> DataFrame:
    """Compute per-trip deltas to daily trip count, revenue and corrected trips from new log rows."""

    def latest_amount_sql(condition: str) -> str:
        return f"coalesce(max(if({condition}, struct(load_no, total_amount), null)).total_amount, 0)"

    def is_corrected_sql(condition: str) -> str:
        filtered_amount = f"if({condition}, total_amount, null)"
        return f"if(min({filtered_amount}) < max({filtered_amount}), 1L, 0L)"

    after, before = "true", "not is_new"
    return (
        lines.groupBy(*TRIP_KEY_BY_TIME)
        .agg(
            F.expr("bigint(bool_and(is_new)) as trip_count"),
            F.expr(
                f"cast({latest_amount_sql(after)} - {latest_amount_sql(before)} as {exact.SUM_TYPE}) as revenue"
            ),
            F.expr(
                f"{is_corrected_sql(after)} - {is_corrected_sql(before)} as corrected_trips"
            ),
        )
        .selectExpr(
            f"to_date({PICKUP}) as pickup_date",
            "trip_count",
            "revenue",
            "corrected_trips",
        )
    )


def correction_join(originals: DataFrame, loads: DataFrame) -> StreamJob:
    """Build a job that reports totals that differ from the original, regardless of arrival order.

    Both streams append to one log table, and each batch emits the pairs it completes. Without a
    watermark, Spark's stream-stream join would keep every record in state, and it would shuffle
    all duplicates of a record to a single task.
    """

    def process_batch(change: Transaction, batch: DataFrame) -> None:
        with _append_log_with_history(change, TOTAL_LOG_TABLE, batch) as log_rows:
            change.append(CORRECTION_TABLE, _find_new_correction_pairs(log_rows))

    original_totals = originals.select(*TRIP_KEY, "total_amount").dropna()
    all_totals = (
        loads.select(*_TOTAL_LOG_COLUMNS)
        .dropna()
        .unionByName(original_totals, allowMissingColumns=True)
    )
    return StreamJob("correction_join", all_totals, process_batch)


def _find_new_correction_pairs(lines: DataFrame) -> DataFrame:
    """Join original totals to differing later totals, keeping pairs where either side is new."""
    totals = lines.groupBy(*_TOTAL_LOG_COLUMNS).agg(
        F.bool_and("is_new").alias("is_new")
    )
    originals = totals.filter("load_no is null").selectExpr(
        *TRIP_KEY, "total_amount as original_total", "is_new as original_is_new"
    )
    return (
        totals.filter("load_no is not null")
        .join(originals, list(TRIP_KEY_BY_TIME))
        .filter("total_amount <> original_total and (is_new or original_is_new)")
        .selectExpr(
            *TRIP_KEY,
            "load_no",
            "original_total",
            "total_amount as corrected_total",
            "cast(total_amount - original_total as decimal(12,2)) as difference",
        )
    )


def late_routing(
    loads: DataFrame, codes: CodeLists, grace_seconds: int = clock.DAY
) -> StreamJob:
    """Build a job that adds valid on-time trips to daily totals and routes late ones to a table.

    A load's cutoff is `grace_seconds` before the latest pickup across all earlier loads. Loads must
    arrive in order, but a batch may contain multiple loads or a partial load. A watermark is not
    suitable here because it would drop late rows instead of emitting them.
    """

    def process_batch(change: Transaction, batch: DataFrame) -> None:
        latest_by_load = dict(change.notes.get("latest_pickup_by_load", ()))
        batch_max_pickups = (
            batch.groupBy("load_no").agg(F.max(clock.to_seconds(PICKUP))).collect()
        )
        cutoffs = []
        for load_no, max_pickup in sorted(batch_max_pickups):
            prior_pickups = [
                ts for other_load, ts in latest_by_load.items() if other_load < load_no
            ]
            cutoffs.append((load_no, max(prior_pickups, default=0) - grace_seconds))
            latest_by_load[load_no] = max(
                max_pickup, latest_by_load.get(load_no, max_pickup)
            )
        change.notes["latest_pickup_by_load"] = sorted(latest_by_load.items())

        cutoffs_df = create_dataframe(
            batch.sparkSession, cutoffs, "load_no int, cutoff bigint"
        )
        with_cutoff = batch.join(broadcast_if_small(cutoffs_df), "load_no")
        is_late = clock.to_seconds(PICKUP) < F.col("cutoff")
        on_time = _select_revenue_measures(with_cutoff.filter(~is_late), "on_time")
        run_concurrently(
            batch.sparkSession,
            lambda: _add_to_daily_totals(change, ON_TIME_TABLE, on_time),
            lambda: change.append(
                LATE_TABLE, with_cutoff.filter(is_late).drop("cutoff")
            ),
        )

    return StreamJob("late_routing", valid_trips(loads, codes), process_batch)


def _select_revenue_measures(trips: DataFrame, prefix: str) -> DataFrame:
    return trips.selectExpr(
        f"to_date({PICKUP}) as pickup_date",
        f"1L as {prefix}_trips",
        f"cast(total_amount as {exact.SUM_TYPE}) as {prefix}_revenue",
    )


def build_lateness_report(snapshot: Snapshot) -> DataFrame:
    """Return totals per pickup date for on-time trips and for late trips awaiting backfill."""
    late = _select_revenue_measures(snapshot.read(LATE_TABLE), "late")
    return (
        snapshot.read(ON_TIME_TABLE)
        .unionByName(late, allowMissingColumns=True)
        .groupBy("pickup_date")
        .agg(
            F.expr("coalesce(sum(on_time_trips), 0) as on_time_trips"),
            F.expr("coalesce(sum(late_trips), 0) as late_trips"),
            exact.grand_total("on_time_revenue").alias("on_time_revenue"),
            exact.total("late_revenue").alias("late_revenue"),
        )
    )


def run_stream_corrected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental loads and return daily revenue using each trip's latest amount."""
    feed = create_load_feed(spark, data_dir)
    return replay(corrected_revenue(feed.stream), feed).read(CORRECTED_REVENUE_TABLE)


def run_stream_correction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged trips and incremental loads together and return the corrected totals."""
    staged = read_table(spark, data_dir, "staged_trips").select(
        *TRIP_KEY, "total_amount"
    )
    original_feed = create_shuffled_feed(staged)
    load_feed = create_load_feed(spark, data_dir)
    job = correction_join(original_feed.stream, load_feed.stream)
    return replay(job, original_feed, load_feed).read(CORRECTION_TABLE)


def run_stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental loads in order and return daily on-time and late trip totals."""
    feed = create_load_feed(spark, data_dir)
    return build_lateness_report(
        replay(late_routing(feed.stream, read_codes(spark, data_dir)), feed)
    )
