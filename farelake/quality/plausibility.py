"""Plausibility checks on trips that pass the cleaning rules: totals, fares and distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import exact, grid
from farelake.operators.ordering import exact_percentiles
from farelake.operators.sizing import broadcast_if_small
from farelake.schema import CHARGES, COORDINATES, PICKUP
from farelake.sources.scratch import materialize
from farelake.warehouse.rules import read_valid_trips

# SQL for a trip's total minus the sum of its charges; null if any operand is null.
TOTAL_GAP = f"total_amount - ({' + '.join(CHARGES)})"

OUTLIER_DEVIATIONS = 6
MIN_DEVIATION = "0.50"

MIN_STRAIGHT_MILES = 0.5
DETOUR_RATIO = 2.5
TOO_SHORT_RATIO = 0.9


def reconcile_fare_totals(trips_df: DataFrame) -> DataFrame:
    """Summarize mismatches between trip totals and summed charges per day and payment type."""
    return (
        trips_df.withColumn("gap", F.expr(TOTAL_GAP))
        .groupBy(F.to_date(PICKUP).alias("pickup_date"), "payment_type")
        .agg(
            F.expr("count(*) as trip_count"),
            F.expr("count_if(gap is null) as incomplete_trips"),
            F.expr("count_if(gap <> 0) as mismatched_trips"),
            exact.total("gap").alias("net_gap"),
            F.expr(
                f"cast(coalesce(max(abs(gap)), 0) as {exact.SUM_TYPE}) as largest_gap"
            ),
        )
    )


def find_fare_outliers(trips_df: DataFrame) -> DataFrame:
    """Find fare outliers among trips with the same rate code and distance in whole miles.

    The threshold uses the median absolute deviation (MAD), which is robust to outliers. Both
    medians are exact and computed from the counts of each fare, so the trips are never shuffled.
    """
    group_keys = ["rate_code_id", "miles"]
    trips_df = trips_df.withColumn("miles", F.expr("cast(floor(trip_distance) as int)"))
    fare_counts_df = materialize(trips_df.groupBy(*group_keys, "fare_amount").count())
    medians_df = exact_percentiles(
        fare_counts_df, group_keys, "fare_amount", {"median_fare": 50}, width=1000
    )
    deviations_df = fare_counts_df.join(medians_df, group_keys).selectExpr(
        *group_keys,
        "median_fare",
        "abs(fare_amount - median_fare) as deviation",
        "count",
    )
    fare_stats_df = exact_percentiles(
        deviations_df,
        [*group_keys, "median_fare"],
        "deviation",
        {"median_deviation": 50},
        width=1000,
    )
    threshold_sql = (
        f"{OUTLIER_DEVIATIONS} * greatest(median_deviation, {MIN_DEVIATION})"
    )
    return (
        trips_df.join(broadcast_if_small(materialize(fare_stats_df)), group_keys)
        .filter(f"abs(fare_amount - median_fare) > {threshold_sql}")
        .selectExpr(
            "vendor_id",
            PICKUP,
            "rate_code_id",
            "trip_distance",
            "fare_amount",
            "median_fare",
            "cast(median_deviation as decimal(10,2)) as median_deviation",
        )
    )


def find_detour_trips(trips_df: DataFrame) -> DataFrame:
    """Find trips whose metered distance is implausibly above or below the straight-line distance."""
    finding_sql = f"""
        case when detour_ratio > {DETOUR_RATIO} then 'detour'
             when detour_ratio < {TOO_SHORT_RATIO} then 'too_short' end"""
    return (
        trips_df.select("vendor_id", PICKUP, *COORDINATES, "trip_distance")
        .withColumn("straight_miles", grid.straight_miles())
        .withColumn("detour_ratio", F.try_divide("trip_distance", "straight_miles"))
        .withColumn("finding", F.expr(finding_sql))
        .filter(f"finding is not null and straight_miles >= {MIN_STRAIGHT_MILES}")
    )


def run_fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals of valid trips against the sum of their charges."""
    return reconcile_fare_totals(read_valid_trips(spark, data_dir))


def run_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose fare is an outlier among similar trips."""
    return find_fare_outliers(read_valid_trips(spark, data_dir))


def run_detour_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose metered distance is inconsistent with their coordinates."""
    return find_detour_trips(read_valid_trips(spark, data_dir))
