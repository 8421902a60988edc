"""Small tables updated incrementally from each load: the date dimension and the daily summary."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import exact
from farelake.operators.checksum import ReconciliationError
from farelake.operators.sizing import coalesce_if_small
from farelake.schema import PICKUP
from farelake.sources.code_lists import CodeLists
from farelake.sources.records import create_dataframe
from farelake.sources.store import Store
from farelake.sources.tables import read_codes, read_each_load
from farelake.warehouse.dimensions import calendar, get_date_range
from farelake.warehouse.rules import valid_trips

log = logging.getLogger(__name__)

CALENDAR_TABLE = "dim_date_by_load"
SUMMARY_TABLE = "daily_summary"


def extend_calendar(store: Store, load_no: int, load_df: DataFrame) -> None:
    """Extend the date dimension to cover a load's date range, leaving existing rows unchanged.

    The minimum and maximum dates loaded so far are committed with the table. The transaction
    commits only if the table has a row for every date in that range.
    """
    with store.transaction() as txn:
        old_range = [
            date.fromisoformat(day) for day in txn.notes.get("loaded_dates", ())
        ]
        dates = [day for day in (*old_range, *get_date_range(load_df).first()) if day]
        new_range = [min(dates), max(dates)] if dates else []
        bounds_df = create_dataframe(
            store.spark,
            [new_range] if new_range else [],
            "first_day date, last_day date",
        )
        days_df = calendar(bounds_df).withColumn("added_by_load", F.lit(load_no))
        txn.create(CALENDAR_TABLE, days_df)
        if new_range != old_range:
            txn.append(
                CALENDAR_TABLE,
                days_df.filter(~_is_within(*old_range)) if old_range else days_df,
            )
            txn.notes["loaded_dates"] = [day.isoformat() for day in new_range]
        if new_range:
            _validate_date_coverage(txn.read(CALENDAR_TABLE), *new_range)


def _is_within(start: date, end: date) -> Column:
    return F.expr(f"full_date between date'{start}' and date'{end}'")


def _validate_date_coverage(calendar_df: DataFrame, start: date, end: date) -> None:
    in_range_df = coalesce_if_small(calendar_df).filter(_is_within(start, end))
    if (
        missing_days := (end - start).days
        + 1
        - in_range_df.select("full_date").distinct().count()
    ):
        raise ReconciliationError(
            f"the date dimension lacks {missing_days} days from {start} to {end}"
        )


def merge_into_summary(
    store: Store, load_no: int, load_df: DataFrame, codes: CodeLists
) -> bool:
    """Merge a load's valid trips into the daily summary. Return False if it was already applied.

    The table stores sums and counts rather than averages, so merging is exact. The load number is
    committed in the same transaction as the data.
    """
    with store.transaction() as txn:
        applied_loads = txn.notes.setdefault("summarized_loads", [])
        if load_no in applied_loads:
            log.info("load %d is already in the daily summary", load_no)
            return False
        summary_df = _summarize(valid_trips(load_df, codes), load_no)
        if SUMMARY_TABLE in txn:
            summary_df = _merge_summaries(
                summary_df.unionByName(txn.read(SUMMARY_TABLE))
            )
        txn.replace(SUMMARY_TABLE, summary_df)
        applied_loads.append(load_no)
    return True


def _summarize(trips_df: DataFrame, load_no: int) -> DataFrame:
    return trips_df.groupBy(F.to_date(PICKUP).alias("pickup_date"), "payment_type").agg(
        F.count("*").alias("trip_count"),
        exact.total("total_amount").alias("revenue"),
        exact.total("tip_amount").alias("tips"),
        F.count("tip_amount").alias("tip_count"),
        F.max("fare_amount").alias("max_fare"),
        F.lit(load_no).alias("last_load_no"),
    )


def _merge_summaries(summaries_df: DataFrame) -> DataFrame:
    return summaries_df.groupBy("pickup_date", "payment_type").agg(
        F.sum("trip_count").alias("trip_count"),
        exact.grand_total("revenue").alias("revenue"),
        exact.grand_total("tips").alias("tips"),
        F.sum("tip_count").alias("tip_count"),
        F.max("max_fare").alias("max_fare"),
        F.max("last_load_no").alias("last_load_no"),
    )


def read_summary(store: Store) -> DataFrame:
    """Read the daily summary for dashboards, deriving the average tip."""
    return store.read(SUMMARY_TABLE).select(
        "pickup_date",
        "payment_type",
        "trip_count",
        "revenue",
        exact.ratio("tips", "tip_count").alias("avg_tip"),
        "max_fare",
        "last_load_no",
    )


def run_dim_date_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new date dimension one load at a time, recording which load added each date."""
    store = Store.temporary(spark, "calendar")
    for load_no, load_df in read_each_load(spark, data_dir).items():
        extend_calendar(store, load_no, load_df)
    calendar_df = store.read(CALENDAR_TABLE)
    return calendar_df.select(
        "date_id", "full_date", "day_of_week", "is_weekend", "added_by_load"
    )


def run_daily_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load in order into a new daily summary and return it."""
    store = Store.temporary(spark, "summary")
    codes = read_codes(spark, data_dir)
    for load_no, load_df in read_each_load(spark, data_dir).items():
        merge_into_summary(store, load_no, load_df, codes)
    return read_summary(store)
