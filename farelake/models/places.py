"""Location clustering for taxi stand placement and daily demand profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock, grid
from farelake.operators.clustering import (
    fit_centres,
    refine_centres,
    with_nearest_centre,
)
from farelake.schema import PICKUP
from farelake.sources.records import create_dataframe
from farelake.sources.scratch import materialize
from farelake.warehouse.rules import read_valid_trips

SUMMARY_SQUARE_MILES = 0.1
STAND_TOLERANCE_MILES = 0.04
PROFILE_TOLERANCE = 1e-6


def place_taxi_stands(trips: DataFrame, num_stands: int = 20) -> DataFrame:
    """Cluster pickups into stand locations, numbered west to east, with per-stand statistics.

    Initial centres are fitted on pickups pre-aggregated to a fine grid, then refined on the
    individual pickups, which usually takes a single scan.
    """
    miles_per_degree = (grid.MILES_PER_DEGREE_LONGITUDE, grid.MILES_PER_DEGREE_LATITUDE)
    projected = trips.select(
        (F.col("pickup_longitude") * miles_per_degree[0]).alias("x"),
        (F.col("pickup_latitude") * miles_per_degree[1]).alias("y"),
    )
    cells = projected.groupBy(
        *(F.floor(F.col(axis) / SUMMARY_SQUARE_MILES) for axis in "xy")
    ).agg(F.expr("array(avg(x), avg(y)) as point"), F.count("*").alias("weight"))
    weighted_points = materialize(cells.select("point", "weight"))
    initial_centres = fit_centres(
        weighted_points, num_stands, STAND_TOLERANCE_MILES / 4
    )
    pickups = projected.selectExpr("array(x, y) as point")
    clusters = refine_centres(
        pickups, initial_centres, num_stands, STAND_TOLERANCE_MILES
    )
    return create_dataframe(
        trips.sparkSession,
        [
            (
                stand_no,
                x / miles_per_degree[0],
                y / miles_per_degree[1],
                trip_count,
                squared_miles,
            )
            for stand_no, ((x, y), trip_count, squared_miles) in enumerate(clusters, 1)
        ],
        "stand_no int, longitude double, latitude double, trip_count bigint, squared_miles double",
    )


def cluster_cell_profiles(
    trips: DataFrame, num_clusters: int = 4, min_pickups: int = 20
) -> DataFrame:
    """Cluster cells by their hourly pickup distribution, weighting all cells equally.

    Clusters are numbered in order of their minimum cell coordinates.
    """
    hourly_counts_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0))" for hour in range(24)
    )
    profiles = materialize(
        trips.groupBy(*grid.cell("pickup"), clock.hour_of_day(PICKUP).alias("hour"))
        .count()
        .groupBy(*grid.CELL_COLUMNS)
        .agg(
            F.sum("count").alias("pickups"),
            F.expr(f"array({hourly_counts_sql}) as by_hour"),
        )
        .filter(f"pickups >= {min_pickups}")
        .selectExpr(
            *grid.CELL_COLUMNS,
            "pickups",
            "smallint(array_position(by_hour, array_max(by_hour)) - 1) as peak_hour",
            "transform(by_hour, n -> n / pickups) as point",
            "1 as weight",
        )
    )
    initial_centres = fit_centres(profiles, num_clusters, PROFILE_TOLERANCE)
    centres = [
        cluster.centre
        for cluster in refine_centres(
            profiles, initial_centres, num_clusters, PROFILE_TOLERANCE
        )
    ]
    assigned = with_nearest_centre(profiles, centres)
    min_cells = (
        assigned.groupBy("nearest").agg(F.min(F.struct(*grid.CELL_COLUMNS))).collect()
    )
    sorted_ids = [
        cluster_id for cluster_id, _ in sorted(min_cells, key=lambda row: row[1])
    ]
    cluster_no = F.array_position(
        F.lit(sorted_ids).cast("array<int>"), assigned.nearest
    ).cast("int")
    return assigned.select(
        *grid.CELL_COLUMNS, "pickups", "peak_hour", cluster_no.alias("cluster_no")
    )


def run_stand_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose twenty taxi stand locations by clustering pickups."""
    return place_taxi_stands(read_valid_trips(spark, data_dir))


def run_cell_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas by daily demand profile, for example into office and nightlife areas."""
    return cluster_cell_profiles(read_valid_trips(spark, data_dir))
