"""Sketch- and sample-based estimates for queries that are expensive to compute exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock, grid
from farelake.operators.sampling import sample_strata
from farelake.schema import PICKUP
from farelake.sources.store import Store
from farelake.warehouse.rules import SERVICE_AREA, read_valid_trips

ROUTE_SKETCH_TABLE = "daily_route_sketches"
SAMPLE_TABLE = "trip_sample"

# A sketch retains the 2^14 smallest route hashes: exact below that count, about 0.8% error above.
ROUTE_SKETCH_BITS = 14

DURATION_PERCENTS = (50, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# With this many counters, the error in a route's count is below 0.03% of all trips.
TRACKED_ROUTES = 10_000
HEAVY_ROUTE_SHARE = 0.0015
TASKS_PER_MERGE = 256

SAMPLE_RATE_DENOMINATOR = 100
MIN_SAMPLE_ROWS = 50

_ROUTE_ID_BASE = 10_000


def _route_lower_bounds(cells_per_degree: int) -> list[int]:
    """Return the minimum value of each of the `ROUTE_COLUMNS` within the service area."""
    return [int(low * cells_per_degree) for low, _ in SERVICE_AREA.values()] * 2


def _encode_route_id(cells_per_degree: int) -> Column:
    """Pack the four `ROUTE_COLUMNS` into a single integer, which sketches process fastest."""
    components = enumerate(
        zip(grid.ROUTE_COLUMNS, _route_lower_bounds(cells_per_degree), strict=True)
    )
    return F.expr(
        " + ".join(
            f"({name} - {low}) * {_ROUTE_ID_BASE**i}L" for i, (name, low) in components
        )
    )


def _decode_route_id(route_id_column: str, cells_per_degree: int) -> list[str]:
    components = enumerate(
        zip(grid.ROUTE_COLUMNS, _route_lower_bounds(cells_per_degree), strict=True)
    )
    return [
        f"int({route_id_column} div {_ROUTE_ID_BASE**i} % {_ROUTE_ID_BASE} + {low}) as {name}"
        for i, (name, low) in components
    ]


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a theta sketch of block-to-block routes for each pickup day.

    A theta sketch depends only on the set of routes, so row order and duplicates don't affect it.
    """
    route_id = _encode_route_id(grid.BLOCKS_PER_DEGREE)
    return (
        trips.select(
            F.to_date(PICKUP).alias("day"), *grid.route(grid.BLOCKS_PER_DEGREE)
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("trip_count"),
            F.theta_sketch_agg(route_id, ROUTE_SKETCH_BITS).alias("routes"),
        )
    )


def approx_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall from the daily sketches."""
    periods = "array(string(day), left(string(day), 7), 'all')"
    approx_routes = F.theta_sketch_estimate(
        F.theta_union_agg("routes", ROUTE_SKETCH_BITS)
    )
    return (
        sketches.withColumn("period", F.expr(f"explode({periods})"))
        .groupBy("period")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            approx_routes.alias("approx_routes"),
        )
    )


def approx_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 trip duration per pickup weekday and hour."""
    fractions = [percent / 100 for percent in DURATION_PERCENTS]
    percentiles = F.percentile_approx(
        clock.trip_seconds(), fractions, PERCENTILE_ACCURACY
    )
    return (
        trips.groupBy(
            clock.day_of_week(PICKUP).alias("day_of_week"),
            clock.hour_of_day(PICKUP).alias("hour_of_day"),
        )
        .agg(F.count("*").alias("trip_count"), percentiles.alias("found"))
        .selectExpr(
            "*",
            *(f"found[{i}] as p{p}_seconds" for i, p in enumerate(DURATION_PERCENTS)),
        )
        .drop("found")
    )


def approx_heavy_routes(trips: DataFrame) -> DataFrame:
    """Find the heavy hitters among cell-to-cell routes in a single scan.

    Routes with at least 0.2% of trips are always reported, and those below 0.1% never are. Each
    task builds a frequent-items sketch. A two-level merge avoids combining them all in one task.
    """
    max_routes = int(1 / HEAVY_ROUTE_SHARE) * 2
    return (
        trips.select(
            *grid.route(),
            F.expr(f"spark_partition_id() div {TASKS_PER_MERGE} as batch"),
        )
        .withColumn("route", _encode_route_id(grid.CELLS_PER_DEGREE))
        .groupBy("batch")
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {TRACKED_ROUTES}) as sketch"),
            F.count("*").alias("trips"),
        )
        # Unlike a global aggregation, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_ROUTES}) as sketch"),
            F.sum("trips").alias("total_trips"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_routes}))", "total_trips"
        )
        .filter(f"count >= {HEAVY_ROUTE_SHARE} * total_trips")
        .selectExpr(
            *_decode_route_id("item", grid.CELLS_PER_DEGREE),
            "count as approx_trips",
            "total_trips",
        )
    )


def sample_trips(trips: DataFrame) -> DataFrame:
    """Draw a 1% sample stratified by pickup hour (minimum 50 trips each), with sampling weights."""
    sample_size = f"greatest((stratum_rows + {SAMPLE_RATE_DENOMINATOR - 1}) div {SAMPLE_RATE_DENOMINATOR}, {MIN_SAMPLE_ROWS})"
    trips_with_hour = trips.withColumn("hour_of_day", clock.hour_of_day(PICKUP))
    return sample_strata(trips_with_hour, "hour_of_day", sample_size)


def run_approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily route sketches and estimate the distinct route count for each period."""
    sketches = daily_route_sketches(read_valid_trips(spark, data_dir))
    store = Store.temporary(spark, "sketches")
    return approx_distinct_routes(store.publish(ROUTE_SKETCH_TABLE, sketches))


def run_approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate trip duration percentiles for each weekday and hour."""
    return approx_duration_percentiles(read_valid_trips(spark, data_dir))


def run_approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes with their approximate trip counts."""
    return approx_heavy_routes(read_valid_trips(spark, data_dir))


def run_stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a weighted trip sample stratified by hour and estimate each hour's mean distance."""
    sample = sample_trips(read_valid_trips(spark, data_dir))
    return (
        Store.temporary(spark, "sample")
        .publish(SAMPLE_TABLE, sample)
        .groupBy("hour_of_day", F.col("stratum_rows").alias("trip_count"))
        .agg(
            F.expr("count(*) as sample_rows"),
            F.expr("max(weight) as weight"),
            F.expr("double(sum(trip_distance)) / count(*) as est_avg_distance"),
        )
    )
