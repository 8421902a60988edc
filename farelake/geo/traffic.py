"""Traffic volume and speed per grid cell, modelling each trip as a straight line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock, grid
from farelake.schema import PICKUP
from farelake.warehouse.rules import read_valid_trips, filter_valid_durations

_CELL_SIZE_UNITS = grid.UNITS_PER_DEGREE // grid.CELLS_PER_DEGREE


def split_trips_by_cell(trips: DataFrame) -> DataFrame:
    """Explode each trip into one row per cell containing a positive `share` of its straight line.

    The line is split by grid column, then each segment by the cells it crosses. Position along the
    line is measured in `steps`, scaled so that every boundary crossing falls on an integer. A cell
    touched only at a corner therefore gets a share of exactly zero.
    """
    axis_columns = {}
    for axis, coordinate in (("x", "longitude"), ("y", "latitude")):
        start, end = (
            grid.to_fixed_point_sql(f"{endpoint}_{coordinate}")
            for endpoint in ("pickup", "dropoff")
        )
        axis_columns |= {axis: F.expr(start), f"d{axis}": F.expr(f"{end} - {start}")}
    steps_sql = "greatest(abs(dx), 1) * greatest(abs(dy), 1) as steps"
    lines = trips.withColumns(axis_columns).selectExpr(
        "*", steps_sql, "0L as enters", "steps as leaves"
    )
    segments = _split_along_axis(_split_along_axis(lines, "x", "y"), "y", "x")
    return segments.selectExpr(
        *trips.columns, *grid.CELL_COLUMNS, "(leaves - enters) / steps as share"
    )


def _split_along_axis(segments: DataFrame, axis: str, other_axis: str) -> DataFrame:
    """Split each segment, spanning steps `enters` to `leaves`, at cell boundaries along `axis`."""
    steps_per_unit = f"greatest(abs(d{other_axis}), 1)"
    cell_column = f"cell_{axis}"

    def step_to_cell(step: str) -> str:
        position = f"({axis} * {steps_per_unit} + bigint(sign(d{axis})) * {step})"
        cell_size = f"({_CELL_SIZE_UNITS} * {steps_per_unit})"
        return f"int(({position} - pmod({position}, {cell_size})) div {cell_size})"

    def boundary_to_step(boundary: str) -> str:
        return f"(bigint({boundary}) * {_CELL_SIZE_UNITS} - {axis}) * bigint(sign(d{axis})) * {steps_per_unit}"

    entry_step = boundary_to_step(f"{cell_column} + int(d{axis} < 0)")
    exit_step = boundary_to_step(f"{cell_column} + int(d{axis} > 0)")
    crossed_cells_sql = f"explode(sequence({step_to_cell('enters')}, {step_to_cell('leaves')})) as {cell_column}"
    return (
        segments.selectExpr("*", crossed_cells_sql)
        .withColumn("enters", F.expr(f"greatest(enters, {entry_step})"))
        .withColumn(
            "leaves", F.expr(f"if(d{axis} = 0, leaves, least(leaves, {exit_step}))")
        )
        .filter("leaves > enters")
    )


def cell_traffic_speeds(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, miles, minutes and speed per cell and pickup hour.

    Only trips with a valid duration are included.
    """
    return (
        split_trips_by_cell(filter_valid_durations(trips))
        .groupBy(*grid.CELL_COLUMNS, clock.hour_of_day(PICKUP).alias("hour_of_day"))
        .agg(
            F.expr("count(*) as trip_count"),
            F.expr("sum(share * trip_distance) as miles"),
            F.expr("sum(share * seconds) / 60 as minutes"),
        )
        .withColumn("mph", F.expr("60 * miles / minutes"))
    )


def run_cell_traffic_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly cab traffic volume and speed for every cell crossed by valid trips."""
    return cell_traffic_speeds(read_valid_trips(spark, data_dir))
