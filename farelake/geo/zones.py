"""Spatial joins of trips to zone and borough boundaries. `trips` arguments are valid staged trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import exact
from farelake.operators.polygons import index_zones, assign_zones
from farelake.schema import COORDINATES, PICKUP
from farelake.sources.tables import read_table
from farelake.warehouse.rules import SERVICE_AREA, read_valid_trips

ZONE_ATTRIBUTES = ("zone_id", "borough")
NO_BOROUGH = "(none)"


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff zone ID and borough, or null where no zone contains the point.

    If several zones contain the point, the one with the lowest ID is used.
    """
    zone_index = index_zones(zones, ZONE_ATTRIBUTES, SERVICE_AREA)
    endpoints = ("pickup", "dropoff")
    zone_columns = (
        f"{endpoint}_zone.{name} as {endpoint}_{name}"
        for endpoint in endpoints
        for name in ZONE_ATTRIBUTES
    )
    return assign_zones(trips, zone_index, endpoints).selectExpr(
        *trips.columns, *zone_columns
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per borough pair, with each pair's share of its origin's trips."""
    origin_total = F.sum("trip_count").over(Window.partitionBy("pickup_borough"))
    return (
        with_zones(trips.select(*COORDINATES, "total_amount"), zones)
        .fillna(NO_BOROUGH)
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.count("*").alias("trip_count"),
            exact.total("total_amount").alias("revenue"),
        )
        .withColumn("origin_share", F.col("trip_count") / origin_total)
    )


def run_trip_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pickup and dropoff zone and borough of each valid trip."""
    trips = read_valid_trips(spark, data_dir).select(PICKUP, *COORDINATES)
    return with_zones(trips, read_table(spark, data_dir, "zone_shapes"))


def run_borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough origin-destination matrix of trips and revenue."""
    zones = read_table(spark, data_dir, "zone_shapes")
    return borough_flow_matrix(read_valid_trips(spark, data_dir), zones)
