"""Chain trips into inferred cab shifts to estimate fleet size, idle time and empty miles.

Trip records have no vehicle ID. Each pickup is matched to the most recent nearby dropoff from the
same vendor that leaves enough travel time. Matching starts with block-sized grid cells and retries
unmatched endpoints on progressively coarser grids. Every trip belongs to exactly one shift, which
may contain only that trip.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import clock, exact, grid
from farelake.operators.graph import find_chain_heads
from farelake.operators.ordering import (
    map_sorted_chunks,
    with_row_numbers,
    with_running_sums,
    with_range_partitions,
)
from farelake.operators.timelines import bucket_by_day_with_overlap
from farelake.schema import COORDINATES, DROPOFF, PICKUP
from farelake.sources.scratch import materialize, release
from farelake.warehouse.rules import MAX_TRIP_DURATION_MINUTES, read_valid_trips

# Shifts are reported by the 12-hour period in which they start. Periods begin at 05:00 and 17:00.
PERIOD_SECONDS = 12 * clock.HOUR
HANDOVER_SECOND = 5 * clock.HOUR
# Longer trip chains are assumed to include a driver change and are split into separate shifts.
MAX_SHIFT_SECONDS = 12 * clock.HOUR

EMPTY_MILES_PER_HOUR = 20


class SearchGrid(NamedTuple):
    """Grid cell size and offset (in 1e-7 degrees) and maximum idle time for one matching pass."""

    side: int
    offset: int
    max_idle_seconds: int


# Cells are about 0.06, 0.24, 1.2 and 6 miles wide. The grids share no boundaries, so nearby points
# separated by a cell boundary in one pass can be matched in the next.
SEARCH_GRIDS = (
    SearchGrid(10_000, 0, 15 * clock.MINUTE),
    SearchGrid(40_000, 15_000, 20 * clock.MINUTE),
    SearchGrid(200_000, 72_500, 30 * clock.MINUTE),
    SearchGrid(1_000_000, 367_500, clock.HOUR),
)

_TRIP_ORDER = (
    PICKUP,
    DROPOFF,
    "vendor_id",
    *COORDINATES,
    "trip_distance",
    "total_amount",
)
_QUEUE_KEYS = ["square_x", "square_y", "vendor_id"]
# An endpoint is a pickup or dropoff, with its time in seconds and coordinates in 1e-7 degrees.
_ENDPOINT_COLUMNS = ["trip_id", "at", "x", "y"]
_UNMATCHED_ENDPOINT_COLUMNS = [*_ENDPOINT_COLUMNS, "vendor_id", "is_pickup"]


def assign_trip_ids(trips: DataFrame) -> DataFrame:
    """Assign a sequential `trip_id` in pickup time order."""
    return with_row_numbers(trips.select(*_TRIP_ORDER), _TRIP_ORDER, "trip_id")


def link_trips(trips_with_ids: DataFrame) -> DataFrame:
    """Return each linked `trip_id` with its `previous_trip` and the `empty_miles` between them.

    A trip has at most one predecessor and one successor. A trip whose meter was left running has
    no usable dropoff, and therefore no successor.
    """
    endpoint_structs = (
        F.struct(
            F.lit(endpoint == "pickup").alias("is_pickup"),
            clock.to_seconds(time_col).alias("at"),
            F.expr(grid.to_fixed_point_sql(f"{endpoint}_longitude")).alias("x"),
            F.expr(grid.to_fixed_point_sql(f"{endpoint}_latitude")).alias("y"),
        )
        for endpoint, time_col in (("pickup", PICKUP), ("dropoff", DROPOFF))
    )
    has_valid_duration = clock.trip_seconds() < MAX_TRIP_DURATION_MINUTES * clock.MINUTE
    valid_endpoints = F.slice(
        F.array(*endpoint_structs), 1, F.when(has_valid_duration, 2).otherwise(1)
    )
    unmatched = trips_with_ids.select(
        "trip_id", "vendor_id", F.inline(valid_endpoints)
    ).dropna(subset=_ENDPOINT_COLUMNS)
    links = []
    for search in SEARCH_GRIDS:
        match_results = _match_endpoints(
            unmatched.select(*_UNMATCHED_ENDPOINT_COLUMNS), search
        )
        links.append(match_results.filter("previous_trip is not null"))
        unmatched = match_results.filter("previous_trip is null")
    return reduce(DataFrame.union, links).select(
        "trip_id", "previous_trip", "empty_miles"
    )


def _match_endpoints(ends: DataFrame, search: SearchGrid) -> DataFrame:
    """Return pickups matched to a `previous_trip` in their grid cell, plus unmatched endpoints.

    Each queue (grid cell and vendor) treats available cabs as a stack: dropoffs push and pickups
    pop. As in bracket matching, consecutive endpoints at the same depth form a pair. A cab is
    pushed after the typical travel time within the cell, and a pair is valid if the actual distance
    can be covered in time.

    Most pairs fall within one chunk of the sorted endpoints. Removing them does not affect other
    pairs, so only unpaired endpoints at chunk boundaries are paired across chunks. This avoids
    sending a whole queue to one task, however skewed the data.
    """
    sort_keys = _queue_sort_keys(search)
    input_ddl = ", ".join(f"{name} {dtype}" for name, dtype in ends.dtypes)
    schema = f"{input_ddl}, other {ends.select(*_ENDPOINT_COLUMNS).schema.simpleString()}, at_seam boolean"
    paired = map_sorted_chunks(
        ends, sort_keys, partial(_pair_within_chunk, search), schema
    )
    chunk_results = materialize(_validate_pairs(paired, search, "at_seam"))
    boundary_endpoints = (
        chunk_results.filter("at_seam")
        .select(*_UNMATCHED_ENDPOINT_COLUMNS)
        .withColumns(sort_keys)
    )
    partitioned = with_range_partitions(boundary_endpoints, list(sort_keys))
    boundary_results = materialize(
        _validate_pairs(_pair_across_ranges(partitioned, search), search)
    )
    release(partitioned)
    return chunk_results.filter("not at_seam").drop("at_seam").union(boundary_results)


def _queue_sort_keys(search: SearchGrid) -> dict[str, Column]:
    """Return the keys that sort endpoints by queue, then by arrival time (`second`)."""
    diagonal = math.hypot(
        grid.MILES_PER_DEGREE_LONGITUDE, grid.MILES_PER_DEGREE_LATITUDE
    )
    typical_miles = diagonal * search.side / grid.UNITS_PER_DEGREE / 3
    travel_seconds = round(typical_miles / EMPTY_MILES_PER_HOUR * clock.HOUR)
    return {
        "square_x": F.expr(f"floor((x - {search.offset}) / {search.side})"),
        "square_y": F.expr(f"floor((y - {search.offset}) / {search.side})"),
        "vendor_id": F.col("vendor_id"),
        "second": F.expr(f"at + if(is_pickup, 0, {travel_seconds})"),
        "is_pickup": F.col("is_pickup"),
        "trip_id": F.col("trip_id"),
    }


def _pair_within_chunk(search: SearchGrid, ends: pa.Table) -> pa.Table:
    """Add each endpoint's candidate match as `other`; set `at_seam` if it may be in another chunk."""
    is_pickup = ends["is_pickup"].to_numpy()
    seconds = ends["second"].to_numpy()
    encoded_keys = [
        ends[key].combine_chunks().dictionary_encode("encode").indices
        for key in _QUEUE_KEYS
    ]
    queue_ids = np.append(
        0, np.diff([key.to_numpy() for key in encoded_keys]).any(axis=0).cumsum()
    )
    depths = np.where(is_pickup, -1, 1).cumsum() + is_pickup
    depth_order = np.argsort(depths, kind="stable")
    prev_idx = depth_order[:-1]
    next_idx = depth_order[1:]
    is_pair = (
        is_pickup[next_idx]
        & (depths[prev_idx] == depths[next_idx])
        & (queue_ids[prev_idx] == queue_ids[next_idx])
    )
    match_idx = np.full(len(ends), -1)
    match_idx[prev_idx[is_pair]], match_idx[next_idx[is_pair]] = (
        next_idx[is_pair],
        prev_idx[is_pair],
    )
    near_start = (queue_ids == 0) & (seconds - seconds[0] <= search.max_idle_seconds)
    near_end = (queue_ids == queue_ids[-1]) & (
        seconds[-1] - seconds <= search.max_idle_seconds
    )
    at_boundary = pa.array((match_idx < 0) & np.where(is_pickup, near_start, near_end))
    other_endpoint = (
        ends.select(_ENDPOINT_COLUMNS)
        .to_struct_array()
        .take(pa.array(match_idx, mask=match_idx < 0))
    )
    return (
        ends.select(_UNMATCHED_ENDPOINT_COLUMNS)
        .append_column("other", other_endpoint)
        .append_column("at_seam", at_boundary)
    )


def _pair_across_ranges(partitioned: DataFrame, search: SearchGrid) -> DataFrame:
    """Add each endpoint's candidate match as `other`, pairing across range partitions.

    Stack depth is a running sum over evenly sized ranges of all endpoints. Each queue and depth has
    at most two endpoints per second, so pairing by day bounds the window partition size.
    """
    with_deltas = partitioned.withColumn("cabs", F.expr("if(is_pickup, -1, 1)"))
    with_depth = with_running_sums(
        with_deltas, [], with_deltas.range_no, ["position"], ["cabs"]
    ).withColumn("depth", F.expr("running_cabs + int(is_pickup)"))
    depth_window = Window.partitionBy(*_QUEUE_KEYS, "depth", "day").orderBy("position")
    endpoint = F.struct(*_ENDPOINT_COLUMNS)
    other_endpoint = F.when(
        F.col("is_pickup"), F.lag(endpoint).over(depth_window)
    ).otherwise(F.lead(endpoint).over(depth_window))
    by_day = bucket_by_day_with_overlap(
        with_depth, search.max_idle_seconds, search.max_idle_seconds
    )
    return by_day.withColumn("other", other_endpoint).filter("is_own")


def _validate_pairs(
    paired: DataFrame, search: SearchGrid, *passthrough_cols: str
) -> DataFrame:
    """Collapse each valid pair into one link row for the pickup, keeping other endpoints unchanged.

    A pair is valid if its time gap is between the required travel time and the maximum idle time.
    """
    coordinate_cols = {
        f"{endpoint}_{axis}": F.col(f"{prefix}{name}") / grid.UNITS_PER_DEGREE
        for endpoint, prefix in (("own", ""), ("other", "other."))
        for axis, name in (("longitude", "x"), ("latitude", "y"))
    }
    travel_seconds_sql = f"miles * {clock.HOUR / EMPTY_MILES_PER_HOUR}"
    is_valid_sql = f"(abs(at - other.at) between {travel_seconds_sql} and {search.max_idle_seconds}) is true"
    return (
        paired.withColumns(coordinate_cols)
        .withColumn("miles", grid.straight_miles("other", "own"))
        .withColumn("holds", F.expr(is_valid_sql))
        .filter("is_pickup or not holds")
        .selectExpr(
            "trip_id",
            *(
                f"if(holds, null, {name}) as {name}"
                for name in _UNMATCHED_ENDPOINT_COLUMNS[1:]
            ),
            "if(holds, other.trip_id, null) as previous_trip",
            "if(holds, miles, null) as empty_miles",
            *passthrough_cols,
        )
    )


def _period_start(time_col: str) -> Column:
    elapsed = F.pmod(
        clock.to_seconds(time_col) - HANDOVER_SECOND, F.lit(PERIOD_SECONDS)
    )
    return F.col(time_col) - elapsed.cast("interval second")


def infer_vehicle_shifts(trips: DataFrame) -> DataFrame:
    """Return one row per inferred shift: span, trip count, paid and idle time, miles and revenue."""
    trips_with_ids = assign_trip_ids(trips)
    return build_shifts_from_links(trips_with_ids, link_trips(trips_with_ids))


def build_shifts_from_links(trips_with_ids: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate chains of linked trips into shifts."""
    chain_heads = find_chain_heads(
        links.selectExpr("trip_id as node", "previous_trip as parent")
    )
    pickup_seconds = clock.to_seconds(PICKUP)
    elapsed_seconds = pickup_seconds - F.min(pickup_seconds).over(
        Window.partitionBy("cab")
    )
    shift_seconds = F.max(clock.to_seconds(DROPOFF)) - F.min(pickup_seconds)
    # Exclude the empty miles driven to a shift's first pickup; they belong to no shift.
    empty_hundredths_sql = "sum(empty_hundredths) - min_by(empty_hundredths, trip_id)"
    empty_distances = links.selectExpr(
        "trip_id", f"{exact.to_unscaled_sql('empty_miles')} as empty_hundredths"
    )
    return (
        trips_with_ids.join(empty_distances, "trip_id", "left")
        .join(chain_heads.toDF("trip_id", "head"), "trip_id", "left")
        .withColumn("cab", F.coalesce("head", "trip_id"))
        .withColumn("empty_hundredths", F.zeroifnull("empty_hundredths"))
        .withColumn("turn", F.floor(elapsed_seconds / MAX_SHIFT_SECONDS))
        .groupBy("cab", "turn", "vendor_id")
        .agg(
            F.min("trip_id").alias("shift_id"),
            F.min(_period_start(PICKUP)).alias("period_start"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(DROPOFF).alias("last_dropoff"),
            F.count("*").alias("trip_count"),
            F.sum(clock.trip_seconds()).alias("paid_seconds"),
            (shift_seconds - F.sum(clock.trip_seconds())).alias("idle_seconds"),
            exact.total("trip_distance").alias("paid_miles"),
            exact.from_hundredths(empty_hundredths_sql).alias("empty_miles"),
            exact.total("total_amount").alias("revenue"),
        )
        .selectExpr("shift_id", "* except (shift_id, cab, turn)")
    )


def estimate_fleet_size(shifts: DataFrame) -> DataFrame:
    """Return the shifts started and their idle and empty shares per vendor and 12-hour period.

    `peak_cabs` is the maximum number of concurrent shifts, including those started earlier. It is
    the better fleet size estimate, since a cab that takes a long break counts as two `shifts`.
    """
    metric_cols = (
        "trip_count",
        "paid_seconds",
        "idle_seconds",
        "paid_miles",
        "empty_miles",
    )
    start_event = "struct(first_pickup as at, 1 as cabs)"
    end_event = "struct(last_dropoff as at, -1 as cabs)"
    period_start_event = "struct(period_start as at, 0 as cabs)"
    deltas = materialize(
        shifts.selectExpr(
            "*", f"inline(array({start_event}, {end_event}, {period_start_event}))"
        )
        .groupBy(F.struct("vendor_id").alias("vendor"), "at")
        .agg(
            F.expr("sum(cabs) as cabs"),
            F.expr("count_if(cabs > 0) as shifts"),
            *(
                F.expr(f"sum({name}) filter (where cabs > 0) as {name}")
                for name in metric_cols
            ),
        )
        .withColumn("period_start", _period_start("at"))
    )
    return (
        with_running_sums(deltas, ["vendor"], deltas.period_start, ["at"], ["cabs"])
        .groupBy("period_start", "vendor.vendor_id")
        .agg(
            F.expr("max(running_cabs) as peak_cabs"),
            F.expr("sum(shifts) as shifts"),
            F.expr("sum(trip_count) as trip_count"),
            F.expr(
                "sum(idle_seconds) / sum(idle_seconds + paid_seconds) as idle_share"
            ),
            F.expr(
                "double(sum(empty_miles)) / sum(empty_miles + paid_miles) as empty_share"
            ),
        )
        .filter("shifts > 0")
    )


def run_vehicle_shift_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid trips and chain them into inferred cab shifts."""
    return infer_vehicle_shifts(read_valid_trips(spark, data_dir))


def run_fleet_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active cabs per vendor for each day and night period."""
    return estimate_fleet_size(run_vehicle_shift_chains(spark, data_dir))
