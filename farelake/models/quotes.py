"""Fare quotes from the k nearest historical trips by pickup and dropoff location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import exact, grid
from farelake.operators.neighbours import nearest_neighbours
from farelake.operators.sizing import broadcast_if_small
from farelake.schema import AMOUNT_TYPE, COORDINATES, PICKUP
from farelake.sources.scratch import materialize
from farelake.sources.tables import read_codes, read_table
from farelake.warehouse.rules import valid_trips

NEIGHBOURS = 10

# Coordinates are integers at this scale, so rounding errors can't break distance ties.
_UNITS_PER_MILE = 10 * grid.UNITS_PER_DEGREE


def _trip_coordinates() -> Column:
    miles_per_degree = (
        grid.MILES_PER_DEGREE_LONGITUDE,
        grid.MILES_PER_DEGREE_LATITUDE,
    ) * 2
    axes = zip(COORDINATES, miles_per_degree, strict=True)
    return F.array(
        *(
            F.expr(f"{grid.to_fixed_point_sql(name)} * {round(10 * scale)}D")
            for name, scale in axes
        )
    )


def quote_from_similar_trips(
    trips: DataFrame, history: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Add the median fare of each trip's `k` nearest neighbours and the distance to the farthest.

    Distance is Euclidean over all four coordinates, with ties broken by the lower fare. Both
    columns are null if `history` is empty.
    """
    fare_cents = F.expr(exact.to_unscaled_sql("fare_amount"))
    reference_points = history.select(
        _trip_coordinates().alias("point"), fare_cents.alias("label")
    )
    trips = trips.withColumn("point", _trip_coordinates())
    median_sql = "sort_array(nearest.label)[(size(nearest) - 1) div 2]"
    quotes = nearest_neighbours(trips, reference_points, k).selectExpr(
        "point",
        f"cast({median_sql} * 0.01 as {AMOUNT_TYPE}) as quoted_fare",
        f"sqrt(array_max(nearest.squared)) / {_UNITS_PER_MILE} as farthest_miles",
    )
    return trips.join(broadcast_if_small(materialize(quotes)), "point", "left").drop(
        "point"
    )


def run_similar_trip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote a fare for each valid trip in `trip_loads` from the ten nearest staged trips."""
    codes = read_codes(spark, data_dir)
    history = valid_trips(read_table(spark, data_dir, "staged_trips"), codes)
    trips = valid_trips(read_table(spark, data_dir, "trip_loads"), codes)
    query_trips = trips.select("load_no", PICKUP, *COORDINATES, "fare_amount")
    return quote_from_similar_trips(query_trips, history)
