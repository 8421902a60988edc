"""Graph analytics with grid squares as nodes and trips as edges.

`trips` arguments are valid staged trips. They are first aggregated per square or pair of squares.
Only that step scales with the input; graph size is bounded by the grid.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import clock, grid
from farelake.operators import graph
from farelake.operators.communities import refine_communities
from farelake.operators.ordering import exact_percentiles
from farelake.sources.scratch import materialize, materialize_with_metrics
from farelake.warehouse.rules import read_valid_trips

# A busy block must reach both a minimum pickup count and a minimum share (1/N) of all pickups.
MIN_BUSY_PICKUPS = 2
BUSY_SHARE_DENOMINATOR = 20_000

DISTRICT_CELLS = 10


def _as_edges(
    trips: DataFrame, squares_per_degree: int, *extra_columns: str
) -> DataFrame:
    """Convert each trip to an edge from its pickup square ID (`src`) to its dropoff one (`dst`)."""
    return trips.select(*grid.route(squares_per_degree), *extra_columns).select(
        grid.encode_square_id("pickup_x", "pickup_y").alias("src"),
        grid.encode_square_id("dropoff_x", "dropoff_y").alias("dst"),
        *extra_columns,
    )


def block_flow_rank(trips: DataFrame) -> DataFrame:
    """Compute each block's PageRank: its long-run share of visits in a random walk over trips."""
    grouped_edges = _as_edges(trips, grid.BLOCKS_PER_DEGREE).groupBy("src", "dst")
    return graph.page_rank(
        materialize(grouped_edges.agg(F.count("*").alias("weight")))
    ).select(
        *grid.decode_square_id("node", "block"),
        F.col("out_weight").alias("pickups"),
        F.col("in_weight").alias("dropoffs"),
        "score",
    )


def pickup_hotspots(trips: DataFrame) -> DataFrame:
    """Assign each busy block to a hotspot: a connected component of adjacent busy blocks."""
    blocks, metrics = materialize_with_metrics(
        trips.groupBy(
            *grid.square_columns("pickup", grid.BLOCKS_PER_DEGREE, "block")
        ).agg(F.count("*").alias("pickups")),
        pickups=F.expr("coalesce(sum(pickups), 0)"),
    )
    busy_blocks = blocks.filter(
        f"pickups >= {MIN_BUSY_PICKUPS} and pickups * {BUSY_SHARE_DENOMINATOR} >= {metrics['pickups']}"
    ).withColumn("node", grid.encode_square_id(*grid.BLOCK_COLUMNS))
    adjacency_edges = (
        busy_blocks.select("*", grid.neighbour_offsets())
        .select("node", grid.encode_square_id("block_x + dx", "block_y + dy"))
        .toDF("src", "dst")
        .join(busy_blocks.selectExpr("node as dst"), "dst", "left_semi")
    )
    hotspot_window = Window.partitionBy("component")
    return busy_blocks.join(graph.connected_components(adjacency_edges), "node").select(
        *grid.BLOCK_COLUMNS,
        "pickups",
        *grid.decode_square_id("component", "hotspot"),
        F.count("*").over(hotspot_window).alias("hotspot_blocks"),
        F.sum("pickups").over(hotspot_window).alias("hotspot_pickups"),
    )


def fastest_travel_times(trips: DataFrame) -> DataFrame:
    """Find shortest paths from the busiest pickup cell, weighting edges by median trip duration."""
    trips_with_duration = trips.withColumn("seconds", clock.trip_seconds())
    edges = _as_edges(trips_with_duration, grid.CELLS_PER_DEGREE, "seconds")
    duration_counts = materialize(edges.groupBy("src", "dst", "seconds").count())
    weighted_edges = exact_percentiles(
        duration_counts.filter("src <> dst"),
        ["src", "dst"],
        "seconds",
        {"cost": 50},
        width=clock.DAY,
    )
    pickup_counts = duration_counts.groupBy(F.col("src").alias("node")).agg(
        F.sum("count").alias("pickups")
    )
    origin = pickup_counts.orderBy(F.desc("pickups"), "node").limit(1)
    return graph.shortest_paths(
        materialize(weighted_edges), materialize(origin)
    ).select(
        *grid.decode_square_id("node", "cell"),
        F.col("cost").alias("travel_seconds"),
        F.col("hops").alias("legs"),
    )


def travel_communities(trips: DataFrame) -> DataFrame:
    """Detect communities of cells densely connected by trips, each labelled by its lowest cell ID.

    Communities are initialized as 10 x 10 cell districts, and refinement can only improve on them.
    """
    bidirectional_edges_sql = (
        "inline(array(struct(src, dst), struct(dst as src, src as dst)))"
    )
    edges = materialize(
        _as_edges(trips, grid.CELLS_PER_DEGREE)
        .selectExpr(bidirectional_edges_sql)
        .filter("src <> dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    cells = (
        edges.groupBy(F.col("src").alias("node"))
        .agg(F.sum("weight").alias("link_trips"))
        .select("*", *grid.decode_square_id("node", "cell"))
    )
    district_id = grid.encode_square_id(
        *(f"floor({axis} / {DISTRICT_CELLS})" for axis in grid.CELL_COLUMNS)
    )
    communities = refine_communities(edges, cells.withColumn("community", district_id))
    return (
        communities.withColumn(
            "least_cell", F.min("node").over(Window.partitionBy("community"))
        )
        .join(cells, "node")
        .select(
            *grid.CELL_COLUMNS,
            "link_trips",
            *grid.decode_square_id("least_cell", "community"),
        )
    )


def run_block_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score blocks by PageRank on the trip graph."""
    return block_flow_rank(read_valid_trips(spark, data_dir))


def run_pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent busy blocks into pickup hotspots of arbitrary shape."""
    return pickup_hotspots(read_valid_trips(spark, data_dir))


def run_fastest_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest pickup cell to each reachable cell."""
    return fastest_travel_times(read_valid_trips(spark, data_dir))


def run_travel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas such that most trips start and end in the same area."""
    return travel_communities(read_valid_trips(spark, data_dir))
