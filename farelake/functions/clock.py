"""Date and time arithmetic on timestamps without a time zone.

`date_trunc`, `timestampdiff` and `unix_timestamp` convert through the session time zone and shift
timestamps that fall in a daylight saving gap, so this module avoids them. Arguments are column
names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.schema import DROPOFF, PICKUP

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Hours of the day that count as rush hours, on every day of the week.
RUSH_HOURS = (7, 8, 9, 16, 17, 18, 19)

_EPOCH_SQL = "timestamp_ntz'0001-01-01 00:00:00'"


def date_id(timestamp: str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return F.expr(
        f"year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp})"
    )


def date_of(date_id: str) -> Column:
    """Convert a yyyymmdd integer key to a date. Inverse of `date_id`."""
    return F.expr(
        f"make_date({date_id} div 10000, {date_id} div 100 % 100, {date_id} % 100)"
    )


def time_id(timestamp: str) -> Column:
    """Return the minute of the day, 0 to 1439."""
    return F.expr(f"hour({timestamp}) * 60 + minute({timestamp})")


def hour_of_day(timestamp: str) -> Column:
    """Return the hour of the day, 0 to 23."""
    return F.expr(f"cast(hour({timestamp}) as smallint)")


def day_of_week(timestamp: str) -> Column:
    """Return the ISO weekday, 1 for Monday to 7 for Sunday."""
    return F.expr(f"cast(weekday({timestamp}) + 1 as smallint)")


def is_weekend(timestamp: str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return F.expr(f"weekday({timestamp}) >= 5")


def is_rush_hour(timestamp: str) -> Column:
    """Check whether the timestamp falls in a rush hour."""
    return F.expr(f"hour({timestamp}) in {RUSH_HOURS}")


def is_night(timestamp: str) -> Column:
    """Check whether the timestamp falls between 20:00 (inclusive) and 06:00 (exclusive)."""
    return F.expr(f"hour({timestamp}) >= 20 or hour({timestamp}) < 6")


def hour_start(timestamp: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(
        f"cast(to_date({timestamp}) as timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def to_seconds(timestamp: str) -> Column:
    """Return seconds since 0001-01-01. Never negative, so `div` is safe for time bucketing."""
    return F.expr(f"cast({timestamp} - {_EPOCH_SQL} as bigint)")


def from_seconds(seconds: str) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp. Inverse of `to_seconds`."""
    return F.expr(f"{_EPOCH_SQL} + cast({seconds} as interval second)")


def trip_seconds() -> Column:
    """Return the trip duration in whole seconds."""
    return F.expr(f"cast({DROPOFF} - {PICKUP} as bigint)")


def trip_minutes() -> Column:
    """Return the trip duration in minutes, rounded half away from zero to six decimal places.

    Dividing the interval by 60 and casting it as seconds gives minutes without decimal division.
    """
    return F.expr(f"cast(({DROPOFF} - {PICKUP}) / 60 as decimal(18,6))")
