"""Build the fact table from staging: rename columns, add dimension keys and drop invalid rows."""

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock
from farelake.operators.spans import within_spans
from farelake.schema import (
    CALENDAR_KEYS,
    CHARGES,
    CODE_KEYS,
    COORDINATES,
    DROPOFF,
    FACT_COLUMNS,
    PICKUP,
)
from farelake.sources.code_lists import CodeLists
from farelake.sources.tables import read_codes, read_table
from farelake.warehouse.rules import valid_trips

FACT_TABLE = "fact_trips"

KEYED_COLUMNS = (
    *CALENDAR_KEYS,
    "trip_duration_min",
    *CODE_KEYS,
    PICKUP,
    DROPOFF,
    *COORDINATES,
    "passenger_count",
    "trip_distance",
    *CHARGES,
    "total_amount",
)


def stg_trips(staged: DataFrame) -> DataFrame:
    """Rename staging columns to their warehouse names without filtering any rows."""
    return staged.withColumnRenamed("payment_type", "payment_type_id")


def _with_keys(staged: DataFrame) -> DataFrame:
    return stg_trips(staged).withColumns(
        {
            "pickup_date_id": clock.date_id(PICKUP),
            "pickup_time_id": clock.time_id(PICKUP),
            "dropoff_date_id": clock.date_id(DROPOFF),
            "dropoff_time_id": clock.time_id(DROPOFF),
            "trip_duration_min": clock.trip_minutes(),
        }
    )


def keyed_trips(staged: DataFrame) -> DataFrame:
    """Return all staged rows, including invalid ones, with date keys, time keys and duration."""
    return _with_keys(staged).select(*KEYED_COLUMNS)


def to_fact_rows(cleaned_trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Project cleaned staged rows to `passthrough_columns` followed by the fact table columns."""
    return _with_keys(cleaned_trips).select(*passthrough_columns, *FACT_COLUMNS)


def fact_trips(staged: DataFrame, codes: CodeLists) -> DataFrame:
    """Build the fact table, with one row per staged trip that passes the cleaning rules."""
    return to_fact_rows(valid_trips(staged, codes))


def day_of(date_id: int) -> date:
    """Convert a yyyymmdd date key to a date."""
    return date(date_id // 10000, date_id // 100 % 100, date_id % 100)


def picked_up_on_or_after(date_id: int) -> Column:
    """Return a predicate matching pickups on or after the given date.

    Filters on the stored timestamp rather than the date key to allow Parquet predicate pushdown.
    """
    return F.expr(f"{PICKUP} >= timestamp_ntz'{day_of(date_id)}'")


def picked_up_after(date_id: int) -> Column:
    """Return a predicate matching pickups after the given date. Supports Parquet pushdown."""
    return F.expr(f"{PICKUP} >= timestamp_ntz'{day_of(date_id)}' + interval 1 day")


def picked_up_within(date_ranges: Iterable[tuple[date, date]]) -> Column:
    """Return a Parquet pushdown predicate covering pickups in the given inclusive date ranges."""
    time_ranges = (
        (datetime.combine(start, time.min), datetime.combine(end, time.max))
        for start, end in date_ranges
    )
    return within_spans(PICKUP, time_ranges)


def split_at_day(staged: DataFrame, date_id: int) -> tuple[DataFrame, DataFrame]:
    """Split rows into pickups before the given date and pickups on or after it."""
    return staged.filter(~picked_up_on_or_after(date_id)), staged.filter(
        picked_up_on_or_after(date_id)
    )


def run_stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trips with warehouse column names."""
    return stg_trips(read_table(spark, data_dir, "staged_trips"))


def run_keyed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged trip with its dimension keys and duration."""
    return keyed_trips(read_table(spark, data_dir, "staged_trips"))


def run_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the staged trips."""
    return fact_trips(
        read_table(spark, data_dir, "staged_trips"), read_codes(spark, data_dir)
    )
