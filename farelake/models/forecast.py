"""Week-ahead forecasts of hourly pickups for the busiest grid cells.

The forecast for each cell and hour of the week is its historical mean, excluding outliers such as
closures, outages and surges. Means based on few pickups are shrunk towards a prior: the cell's
rate for that hour on days of the same type (weekday or weekend). That prior is in turn shrunk
towards the citywide profile.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.analytics.demand import compute_baseline_demand
from farelake.functions import clock, grid
from farelake.schema import PICKUP
from farelake.sources.scratch import materialize, materialize_with_metrics
from farelake.warehouse.fact import day_of
from farelake.warehouse.rules import read_valid_trips

HOURS_PER_WEEK = 168
MIN_CELL_PERCENT = 1

# At high volumes even minor fluctuations are statistically significant. Hours within this fraction
# of the expected count stay in the training data regardless.
MAX_TYPICAL_DEVIATION = 0.25

# Prior strength, as a pseudo-count of observed pickups.
PRIOR_PICKUPS = 30


def _posterior_rate_sql(pickups: str, hours: str, prior_rate: str) -> str:
    """Return SQL for the Gamma-Poisson posterior mean of an hourly rate."""
    return f"({pickups} + {PRIOR_PICKUPS}) * {prior_rate} / ({hours} * {prior_rate} + {PRIOR_PICKUPS})"


def _with_hour_of_week(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", F.expr("weekday(hour_start) * 24 + hour(hour_start)"))


def forecast_demand(trips: DataFrame, first_day: int) -> DataFrame:
    """Forecast the week starting on `first_day` (yyyymmdd), training only on earlier pickups.

    Each row also includes the actual and previous-week pickup counts for comparison.
    """
    start = f"timestamp_ntz'{day_of(first_day)}'"
    is_past = f"hour_start < {start}"
    hourly, metrics = materialize_with_metrics(
        trips.groupBy(
            *grid.cell("pickup"), clock.hour_start(PICKUP).alias("hour_start")
        ).agg(F.count("*").alias("trip_count")),
        past_trips=F.expr(f"coalesce(sum(if({is_past}, trip_count, 0)), 0)"),
    )
    history = hourly.filter(is_past)
    horizon = (
        history.groupBy(*grid.CELL_COLUMNS)
        .agg(F.sum("trip_count").alias("cell_trips"))
        .filter(f"cell_trips * 100 >= {metrics['past_trips'] * MIN_CELL_PERCENT}")
        .selectExpr(
            *grid.CELL_COLUMNS, f"explode(sequence(0, {HOURS_PER_WEEK - 1})) as ahead"
        )
        .selectExpr(
            *grid.CELL_COLUMNS, f"{start} + make_dt_interval(0, ahead) as hour_start"
        )
    )
    join_keys = [*grid.CELL_COLUMNS, "hour_start"]
    previous_week = hourly.withColumn(
        "hour_start", F.expr("hour_start + interval 7 days")
    )
    return (
        _with_forecast(horizon, history, _select_typical_hours(history, is_past))
        .join(hourly.withColumnRenamed("trip_count", "actual_trips"), join_keys, "left")
        .join(
            previous_week.withColumnRenamed("trip_count", "week_before_trips"),
            join_keys,
            "left",
        )
        .select(*join_keys, "actual_trips", "week_before_trips", "forecast_trips")
        .fillna(0)
    )


def _select_typical_hours(history: DataFrame, is_past: str) -> DataFrame:
    """Return non-outlier historical hours with their hour-of-week `slot` and citywide pickups."""
    city_hourly = history.groupBy("hour_start").agg(
        F.sum("trip_count").alias("trip_count")
    )
    is_typical = (
        f"is_usual or abs(trip_count - expected) <= {MAX_TYPICAL_DEVIATION} * expected"
    )
    return materialize(
        _with_hour_of_week(
            compute_baseline_demand(city_hourly, is_past).filter(is_typical)
        )
    )


def _with_forecast(
    horizon: DataFrame, history: DataFrame, typical_hours: DataFrame
) -> DataFrame:
    """Add `forecast_trips` to each cell and hour in the forecast horizon."""
    city_slots = typical_hours.groupBy("slot").agg(
        F.count("*").alias("hours"), F.sum("trip_count").alias("city_pickups")
    )
    cell_slots = (
        history.join(typical_hours.select("hour_start", "slot"), "hour_start")
        .groupBy(*grid.CELL_COLUMNS, "slot")
        .agg(F.sum("trip_count").alias("pickups"))
    )
    cell_window = "over (partition by cell_x, cell_y)"
    day_type_window = "over (partition by cell_x, cell_y, slot % 24, slot >= 5 * 24)"
    cell_share = f"zeroifnull(try_divide(sum(pickups) {cell_window}, sum(city_pickups) {cell_window}))"
    city_rate = f"zeroifnull(try_divide(sum(city_pickups) {day_type_window}, sum(hours) {day_type_window}))"
    day_type_rate = _posterior_rate_sql(
        f"sum(pickups) {day_type_window}", f"sum(hours) {day_type_window}", "from_city"
    )
    return (
        _with_hour_of_week(horizon)
        .join(city_slots, "slot", "left")
        .join(cell_slots, [*grid.CELL_COLUMNS, "slot"], "left")
        .fillna(0)
        .withColumn("from_city", F.expr(f"{cell_share} * {city_rate}"))
        .withColumn("from_like_days", F.expr(day_type_rate))
        .withColumn(
            "forecast_trips",
            F.expr(_posterior_rate_sql("pickups", "hours", "from_like_days")),
        )
    )


def run_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: int = 20160223
) -> DataFrame:
    """Return one week of forecast and actual hourly pickups for the busiest areas."""
    return forecast_demand(read_valid_trips(spark, data_dir), first_day)
