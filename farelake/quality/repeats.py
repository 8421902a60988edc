"""Audits of trips recorded more than once: duplicates, near-duplicates and reversals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock, exact
from farelake.operators.joins import prefilter_by_keys
from farelake.operators.timelines import sessionize_events
from farelake.schema import COORDINATES, PICKUP, TRIP_COLUMNS, TRIP_KEY
from farelake.sources.tables import read_table
from farelake.warehouse.identifiers import CONTENT_COLUMNS
from farelake.warehouse.rules import read_valid_trips

NEAR_DUPLICATE_KEY = ("vendor_id", *COORDINATES, "fare_amount")
# The same key reordered for grouping. Spark sorts fastest with a high-cardinality column first.
_NEAR_DUPLICATE_KEY_BY_LOCATION = (*reversed(COORDINATES), "fare_amount", "vendor_id")


def find_duplicate_trip_keys(trips_df: DataFrame) -> DataFrame:
    """Find duplicate content keys. `distinct_rows` is 1 when all of a key's rows are identical."""
    return (
        trips_df.groupBy(*TRIP_COLUMNS)
        .count()
        .groupBy(
            clock.date_id(PICKUP).alias("pickup_date_id"),
            clock.time_id(PICKUP).alias("pickup_time_id"),
            *CONTENT_COLUMNS,
        )
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def find_near_duplicate_trips(
    trips_df: DataFrame, max_shift_seconds: int = 60
) -> DataFrame:
    """Group trips with the same vendor, coordinates and fare but slightly different pickup times."""
    pickups_df = trips_df.withColumn("second", clock.to_seconds(PICKUP))
    return sessionize_events(
        pickups_df, _NEAR_DUPLICATE_KEY_BY_LOCATION, max_shift_seconds
    ).select(
        *NEAR_DUPLICATE_KEY,
        clock.from_seconds("first_second").alias("first_pickup"),
        clock.from_seconds("last_second").alias("last_pickup"),
        "row_count",
    )


def match_reversals(staged_df: DataFrame) -> DataFrame:
    """Count the charges offset by reversals for each reversed trip and amount.

    Equal charges are interchangeable, so positive and negative rows are counted instead of matched
    pairwise. Reversals are rare, so most other trips are filtered out before the shuffle.
    """
    nonzero_df = staged_df.dropna(subset=TRIP_KEY).filter("total_amount <> 0")
    return (
        prefilter_by_keys(nonzero_df, nonzero_df.filter("total_amount < 0"), TRIP_KEY)
        .groupBy(*TRIP_KEY, F.abs("total_amount").alias("amount"))
        .agg(
            F.expr("count_if(total_amount > 0) as charges"),
            F.expr("count_if(total_amount < 0) as reversals"),
        )
        .filter("reversals > 0")
        .selectExpr(
            "*",
            "least(charges, reversals) as matched",
            f"cast(amount * (charges - reversals) as {exact.SUM_TYPE}) as net_amount",
        )
    )


def run_duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uniqueness violations of the six-column content key among valid trips."""
    return find_duplicate_trip_keys(read_valid_trips(spark, data_dir))


def run_near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips that were resent with slightly different timestamps."""
    return find_near_duplicate_trips(read_valid_trips(spark, data_dir))


def run_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that remain in the fact table even though a negative record reverses them."""
    return match_reversals(read_table(spark, data_dir, "staged_trips"))
