"""Surrogate IDs and natural keys for fact rows, which have no source identifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock
from farelake.operators.ordering import with_row_numbers
from farelake.schema import DROPOFF, PICKUP, PICKUP_POINT
from farelake.warehouse.rules import read_valid_trips

# These columns, together with the pickup date and minute, form a trip's natural key.
CONTENT_COLUMNS = ("vendor_id", *PICKUP_POINT, "total_amount")
ID_ORDER = (PICKUP, DROPOFF, *CONTENT_COLUMNS)


def assign_trip_ids(trips: DataFrame) -> DataFrame:
    """Assign a gapless `trip_id` in pickup order and a `trip_key` that is stable across rebuilds.

    The key concatenates its column values instead of hashing them, which avoids hash collisions.
    """
    sort_order = [F.asc_nulls_last(column) for column in ID_ORDER]
    key_parts = (
        F.expr(f"coalesce(string({column}), '')") for column in CONTENT_COLUMNS
    )
    trip_key = F.concat_ws(
        "|", clock.date_id(PICKUP), clock.time_id(PICKUP), *key_parts
    )
    numbered = with_row_numbers(trips.select(*ID_ORDER), sort_order, "trip_id")
    return numbered.select("trip_id", trip_key.alias("trip_key"), *ID_ORDER)


def run_fact_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sequential ID and a natural key for every valid trip."""
    return assign_trip_ids(read_valid_trips(spark, data_dir))
