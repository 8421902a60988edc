"""Pickup and dropoff metrics by grid cell. `trips` arguments are valid staged trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import clock, exact, grid
from farelake.operators.timelines import bucket_by_day_with_overlap
from farelake.schema import DROPOFF, PICKUP
from farelake.warehouse.rules import read_valid_trips

TILES_PER_DEGREE = (10, 100, 1000)


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode trips in one scan into pickup and dropoff rows with `is_pickup`, `time` and cell."""
    pickup = F.struct(F.lit(True), F.col(PICKUP).alias("time"), *grid.cell("pickup"))
    dropoff = F.struct(
        F.lit(False), F.col(DROPOFF).alias("time"), *grid.cell("dropoff")
    )
    return trips.select(F.inline(F.array(pickup, dropoff))).toDF(
        "is_pickup", "time", *grid.CELL_COLUMNS
    )


def pickup_heatmap_tiles(trips: DataFrame) -> DataFrame:
    """Aggregate pickups, revenue and 3 x 3 neighbourhood pickups per tile at three resolutions.

    Trips are aggregated at the finest resolution only, then rolled up into coarser tiles. Each
    tile's count is then added to the neighbourhood totals of the adjacent tiles.
    """
    max_resolution = max(TILES_PER_DEGREE)
    tiles = (
        trips.groupBy(*grid.square_columns("pickup", max_resolution, "fine"))
        .agg(F.count("*").alias("trips"), exact.total("total_amount").alias("revenue"))
        .withColumn("tiles_per_degree", F.explode(F.lit(list(TILES_PER_DEGREE))))
        .groupBy(
            "tiles_per_degree",
            F.expr(f"int(floor(fine_x * tiles_per_degree / {max_resolution})) as x"),
            F.expr(f"int(floor(fine_y * tiles_per_degree / {max_resolution})) as y"),
        )
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    )
    is_centre_tile = "dx = 0 and dy = 0"
    return (
        tiles.select("*", grid.neighbour_offsets())
        .groupBy(
            "tiles_per_degree", F.expr("x + dx as tile_x"), F.expr("y + dy as tile_y")
        )
        .agg(
            F.expr(f"sum(trips) filter (where {is_centre_tile}) as trip_count"),
            exact.grand_total("revenue", is_centre_tile).alias("revenue"),
            F.sum("trips").alias("nearby_count"),
        )
        .filter("trip_count > 0")
    )


def cell_net_flow(trips: DataFrame) -> DataFrame:
    """Compute net flow (dropoffs minus pickups) and its running total per cell and hour of day."""
    cumulative_window = Window.partitionBy(*grid.CELL_COLUMNS).orderBy("hour_of_day")
    return (
        explode_trip_endpoints(trips)
        .groupBy(*grid.CELL_COLUMNS, clock.hour_of_day("time").alias("hour_of_day"))
        .agg(
            F.expr("count_if(is_pickup) as pickups"),
            F.expr("count_if(not is_pickup) as dropoffs"),
        )
        .withColumn("net_flow", F.expr("dropoffs - pickups"))
        .withColumn("running_net", F.sum("net_flow").over(cumulative_window))
    )


def next_pickup_wait(trips: DataFrame, max_wait: int = clock.HOUR) -> DataFrame:
    """Count dropoffs per cell followed by a pickup within `max_wait` seconds, with the mean wait.

    To avoid joining dropoffs to pickups, both are aggregated to at most one row per cell and
    second, then scanned in descending time order in a window partitioned by cell and day.
    """
    events_by_second = (
        explode_trip_endpoints(trips)
        .groupBy(*grid.CELL_COLUMNS, clock.to_seconds("time").alias("second"))
        .agg(
            F.expr("bool_or(is_pickup) as has_pickup"),
            F.expr("count_if(not is_pickup) as dropoffs"),
        )
    )
    lookahead_window = Window.partitionBy(*grid.CELL_COLUMNS, "day").orderBy(
        F.desc("second")
    )
    lookahead_window = lookahead_window.rowsBetween(Window.unboundedPreceding, -1)
    next_pickup = F.expr("min(if(has_pickup, second, null))").over(lookahead_window)
    return (
        bucket_by_day_with_overlap(events_by_second, before=0, after=max_wait)
        .withColumn("wait", next_pickup - F.col("second"))
        .filter("is_own and dropoffs > 0")
        .withColumn("matched", F.expr(f"if(wait <= {max_wait}, dropoffs, 0)"))
        .groupBy(*grid.CELL_COLUMNS)
        .agg(
            F.expr("sum(dropoffs) as dropoffs"),
            F.expr("sum(matched) as matched_dropoffs"),
            F.expr("try_divide(sum(matched * wait), sum(matched)) as avg_wait_seconds"),
        )
    )


def run_pickup_heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pickup heatmap tiles at three resolutions."""
    return pickup_heatmap_tiles(read_valid_trips(spark, data_dir))


def run_cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's surplus or deficit of cabs by hour of day."""
    return cell_net_flow(read_valid_trips(spark, data_dir))


def run_next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait from a dropoff to the next pickup in each cell."""
    return next_pickup_wait(read_valid_trips(spark, data_dir))
