"""Publish trips as open data, generalizing time and location for k-anonymity.

A trip is published with its hour and zones if enough trips share them, falling back to day and
zones, then to day and boroughs. Trips in groups that are still too small are suppressed. Levels are
assigned from per-group counts, so a group's trips never need to be collected in one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import clock, exact
from farelake.geo.zones import with_zones
from farelake.operators.checksum import ReconciliationError
from farelake.operators.sizing import broadcast_if_small
from farelake.schema import COORDINATES, PICKUP
from farelake.sources.scratch import materialize, materialize_with_metrics, release
from farelake.sources.store import Store
from farelake.sources.tables import read_table
from farelake.warehouse.rules import read_valid_trips

RELEASE_TABLE = "released_trips"
MIN_GROUP_TRIPS = 5
SUPPRESSED_LEVEL = 4

_BOROUGH_COLUMNS = ("pickup_borough", "dropoff_borough")
_ZONE_COLUMNS = ("pickup_zone_id", "dropoff_zone_id")
_GROUP_KEYS = ("level_no", "period_start", *_BOROUGH_COLUMNS, *_ZONE_COLUMNS)


class UnsafeReleaseError(RuntimeError):
    """The written release has a group below the minimum size, so it was not published."""


def release_trips(
    store: Store,
    trips_df: DataFrame,
    zones_df: DataFrame,
    min_trips: int = MIN_GROUP_TRIPS,
) -> DataFrame:
    """Overwrite the release, validating the written data before commit, and return group totals.

    Each released row has its generalization level, period, locations and `total_amount`. Suppressed
    trips appear only in the returned totals, as a single group.
    """
    zoned_df = with_zones(
        trips_df.select(PICKUP, *COORDINATES, "total_amount"), zones_df
    )
    finest_key = F.struct(
        clock.hour_start(PICKUP).alias("hour"), *_BOROUGH_COLUMNS, *_ZONE_COLUMNS
    )
    keyed_df = materialize(zoned_df.select(finest_key.alias("finest"), "total_amount"))
    levels_df = broadcast_if_small(materialize(_levels(keyed_df, min_trips)))
    generalized_df = keyed_df.join(levels_df, "finest").select(
        *_GROUP_KEYS, "total_amount"
    )
    is_suppressed = F.col("level_no") == SUPPRESSED_LEVEL
    with store.transaction() as txn:
        # Shuffle and sort: in arrival order, adjacent rows would leak a trip's pickup time.
        shuffled_df = generalized_df.filter(~is_suppressed).hint(
            "rebalance", *_GROUP_KEYS
        )
        txn.replace(
            RELEASE_TABLE, shuffled_df.sortWithinPartitions(*shuffled_df.columns)
        )
        totals_df, metrics = materialize_with_metrics(
            txn.read(RELEASE_TABLE)
            .union(generalized_df.filter(is_suppressed))
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.count("*").alias("trip_count"),
                exact.total("total_amount").alias("revenue"),
            ),
            trips=F.zeroifnull(F.sum("trip_count")),
            too_small=F.count_if(~is_suppressed & (F.col("trip_count") < min_trips)),
        )
        if metrics["too_small"]:
            raise UnsafeReleaseError(
                f"{metrics['too_small']} groups have fewer than {min_trips} trips"
            )
        if metrics["trips"] != (expected_count := trips_df.count()):
            raise ReconciliationError(
                f"{metrics['trips']} trips are released or withheld of {expected_count}"
            )
    release(keyed_df)
    return totals_df


def _levels(keyed_df: DataFrame, min_trips: int) -> DataFrame:
    """Map each `finest` key to its generalization level and release group."""
    groups_df = (
        keyed_df.groupBy("finest")
        .count()
        .selectExpr(
            "*", "finest.*", "cast(to_date(finest.hour) as timestamp_ntz) as day"
        )
        .withColumn("level_no", F.when(F.col("count") >= min_trips, 1))
    )
    for level, location_columns in (
        (2, (*_BOROUGH_COLUMNS, *_ZONE_COLUMNS)),
        (3, _BOROUGH_COLUMNS),
    ):
        level_window = Window.partitionBy("day", *location_columns)
        meets_min_size = (
            F.expr("sum(if(level_no is null, count, 0))").over(level_window)
            >= min_trips
        )
        groups_df = groups_df.withColumn(
            "level_no", F.coalesce("level_no", F.when(meets_min_size, level))
        )
    return groups_df.selectExpr(
        "finest",
        f"coalesce(level_no, {SUPPRESSED_LEVEL}) as level_no",
        "case when level_no = 1 then hour when level_no > 1 then day end as period_start",
        *(f"if(level_no <= 3, {name}, null) as {name}" for name in _BOROUGH_COLUMNS),
        *(f"if(level_no <= 2, {name}, null) as {name}" for name in _ZONE_COLUMNS),
    )


def run_public_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid trips in groups of at least five and return the totals per group."""
    trips_df = read_valid_trips(spark, data_dir)
    zones_df = read_table(spark, data_dir, "zone_shapes")
    return release_trips(Store.temporary(spark, "release"), trips_df, zones_df)
