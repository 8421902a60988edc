"""Generated date and time-of-day dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock
from farelake.schema import DROPOFF, PICKUP
from farelake.sources.tables import read_table

MINUTES_PER_DAY = 1440
DAY_NAME_WIDTH = 9

# Time-of-day periods as (first hour, last hour, Vietnamese dashboard label). The labels mean
# early morning, morning, noon, afternoon and evening. All other hours are late night.
TIME_PERIODS = (
    (5, 8, "Sáng sớm"),
    (9, 11, "Sáng"),
    (12, 13, "Trưa"),
    (14, 17, "Chiều"),
    (18, 21, "Tối"),
)
LATE_NIGHT = "Đêm khuya"


def _get_time_period(hour: int) -> str:
    return next(
        (label for first, last, label in TIME_PERIODS if first <= hour <= last),
        LATE_NIGHT,
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension: one row per minute of the day, with period and rush hour flag."""
    labels = ", ".join(f"'{_get_time_period(hour)}'" for hour in range(24))
    return (
        spark.range(0, MINUTES_PER_DAY, numPartitions=1)
        .selectExpr(
            "cast(id as int) as time_id",
            "cast(id div 60 as smallint) as hour",
            "cast(id % 60 as smallint) as minute",
        )
        .selectExpr(
            "*",
            f"array({labels})[hour] as time_period",
            f"hour in {clock.RUSH_HOURS} as is_rush_hour",
        )
    )


def get_date_range(staged: DataFrame) -> DataFrame:
    """Return a single row with the `first_day` and `last_day` across all pickups and dropoffs.

    Both are null if there are no timestamps. Invalid rows are included so that every date key in
    `keyed_trips` has a matching dimension row.
    """
    return staged.selectExpr(
        f"to_date(least(min({PICKUP}), min({DROPOFF}))) as first_day",
        f"to_date(greatest(max({PICKUP}), max({DROPOFF}))) as last_day",
    )


def build_date_attributes(dates: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns` followed by the date attributes derived from `full_date`."""
    date_parts = ("day", "month", "quarter", "year")
    return dates.select(
        *passthrough_columns,
        clock.date_id("full_date").alias("date_id"),
        "full_date",
        *(
            F.expr(f"cast({part}(full_date) as smallint) as {part}")
            for part in date_parts
        ),
        clock.day_of_week("full_date").alias("day_of_week"),
        F.expr(f"rpad(date_format(full_date, 'EEEE'), {DAY_NAME_WIDTH}) as day_name"),
        clock.is_weekend("full_date").alias("is_weekend"),
    )


def calendar(date_range: DataFrame) -> DataFrame:
    """Generate a date dimension row for each day from `first_day` to `last_day`, inclusive."""
    return build_date_attributes(
        date_range.selectExpr("explode(sequence(first_day, last_day)) as full_date")
    )


def dim_date(staged: DataFrame, existing_dim: DataFrame | None = None) -> DataFrame:
    """Build the date dimension over the date range of `staged` and, if given, `existing_dim`.

    Staging contains only the latest load, while the fact table accumulates history. Pass the
    existing dimension to retain the dates that older fact rows reference.
    """
    timestamps = staged.select(PICKUP, DROPOFF)
    if existing_dim is not None:
        midnight = "cast(full_date as timestamp_ntz)"
        timestamps = timestamps.union(existing_dim.selectExpr(midnight, midnight))
    return calendar(get_date_range(timestamps))


def run_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the date range of the staged trips."""
    return dim_date(read_table(spark, data_dir, "staged_trips"))
