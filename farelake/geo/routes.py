"""Metrics for routes between grid cells. `trips` arguments are valid staged trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import clock, exact, grid
from farelake.operators.timelines import bucket_by_day_with_overlap
from farelake.schema import PICKUP
from farelake.warehouse.rules import read_valid_trips, filter_valid_durations


def top_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the busiest routes per pickup hour. Break ties by higher revenue, then lower cell."""
    rank_window = Window.partitionBy("hour_of_day").orderBy(
        F.desc("trip_count"), F.desc("revenue"), *grid.ROUTE_COLUMNS
    )
    return (
        trips.groupBy(clock.hour_of_day(PICKUP).alias("hour_of_day"), *grid.route())
        .agg(
            F.count("*").alias("trip_count"),
            exact.total("total_amount").alias("revenue"),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(f"route_rank <= {top_n}")
        .select(
            "hour_of_day", "route_rank", *grid.ROUTE_COLUMNS, "trip_count", "revenue"
        )
    )


def rush_delay_by_route(trips: DataFrame) -> DataFrame:
    """Compare mean rush-hour and off-peak travel times for routes with trips in both periods."""
    return (
        filter_valid_durations(trips)
        .withColumn("rush", clock.is_rush_hour(PICKUP))
        .groupBy(*grid.route())
        .agg(
            F.expr("count_if(rush) as rush_trips"),
            F.expr("count_if(not rush) as other_trips"),
            F.expr("sum(if(rush, seconds, 0)) as rush_seconds"),
            F.expr("sum(if(rush, 0, seconds)) as other_seconds"),
        )
        .filter("rush_trips > 0 and other_trips > 0")
        .withColumn("rush_minutes", F.expr("rush_seconds / (60 * rush_trips)"))
        .withColumn("other_minutes", F.expr("other_seconds / (60 * other_trips)"))
        .drop("rush_seconds", "other_seconds")
        .withColumn("slowdown", F.try_divide("rush_minutes", "other_minutes"))
    )


def shareable_trips(
    trips: DataFrame, max_pickup_gap: int = 300, seats: int = 4
) -> DataFrame:
    """Count the trips per day that could have shared a cab with another on the same route.

    Two trips can share if they start within `max_pickup_gap` seconds and their combined passenger
    count is at most `seats`. To avoid a self-join, compatible trips in the time range are counted
    as the difference of two running counts. A trip is shareable if any remain after excluding it.
    """
    distance_hundredths = F.expr(
        f"sum({exact.to_unscaled_sql('trip_distance')}) as hundredths"
    )
    trip_groups = (
        trips.groupBy(
            *grid.route(), clock.to_seconds(PICKUP).alias("second"), "passenger_count"
        )
        .agg(F.count("*").alias("trips"), distance_hundredths)
        .withColumn("free_seats", F.expr(f"{seats} - passenger_count"))
    )
    route_window = Window.partitionBy(*grid.ROUTE_COLUMNS, "day").orderBy("second")
    upper_window = route_window.rangeBetween(Window.unboundedPreceding, max_pickup_gap)
    lower_window = route_window.rangeBetween(
        Window.unboundedPreceding, -max_pickup_gap - 1
    )
    counts_by_capacity = (
        F.expr(f"sum(if(passenger_count <= {n}, trips, 0))") for n in range(1, seats)
    )
    nearby_counts = F.array(
        *(
            n.over(upper_window) - F.zeroifnull(n.over(lower_window))
            for n in counts_by_capacity
        )
    )
    has_partner = (
        "get(nearby, free_seats - 1) > if(passenger_count <= free_seats, 1, 0)"
    )
    return (
        bucket_by_day_with_overlap(
            trip_groups, before=max_pickup_gap, after=max_pickup_gap
        )
        .withColumn("nearby", nearby_counts)
        .filter("is_own")
        .withColumn("has_partner", F.expr(has_partner))
        .groupBy(F.to_date(clock.from_seconds("second")).alias("pickup_date"))
        .agg(
            F.expr("sum(trips) as trip_count"),
            F.expr("sum(if(has_partner, trips, 0)) as shareable_trips"),
            exact.from_hundredths("sum(if(has_partner, hundredths, 0))").alias(
                "shareable_miles"
            ),
        )
    )


def run_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes for each hour of the day."""
    return top_routes(read_valid_trips(spark, data_dir))


def run_rush_delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rush-hour slowdown per route."""
    return rush_delay_by_route(read_valid_trips(spark, data_dir))


def run_shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per day that could have shared a cab."""
    return shareable_trips(read_valid_trips(spark, data_dir))
