"""Demand analysis by time of day and date. Functions expect `trips` to be valid staged trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import clock
from farelake.schema import PICKUP
from farelake.sources.scratch import materialize_with_metrics
from farelake.warehouse.dimensions import MINUTES_PER_DAY
from farelake.warehouse.rules import read_valid_trips, filter_valid_durations

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Months below this percentage of all pickups are treated as date outliers and excluded.
MIN_MONTH_PERCENT = 1
ANOMALY_SIGMAS = 3


def weekday_hour_heatmap(trips: DataFrame) -> DataFrame:
    """Pivot trip counts into 24 hours by 7 weekdays and add each hour's busiest weekday."""
    hours = trips.sparkSession.range(0, 24, numPartitions=1)
    max_count = F.greatest(*WEEKDAYS)
    counts = (
        trips.withColumn("day", clock.day_of_week(PICKUP))
        .groupBy(clock.hour_of_day(PICKUP).alias("hour_of_day"))
        .agg(
            *(
                F.expr(f"count_if(day = {n}) as {name}")
                for n, name in enumerate(WEEKDAYS, 1)
            )
        )
    )
    busiest_day = F.when(
        max_count > 0, F.array_position(F.array(*WEEKDAYS), max_count)
    ).cast("smallint")
    return (
        hours.selectExpr("smallint(id) as hour_of_day")
        .join(counts, "hour_of_day", "left")
        .fillna(0)
        .withColumn("busiest_day", busiest_day)
        .orderBy("hour_of_day")
    )


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Count active trips and passengers at each minute boundary with at least one active trip.

    Each trip emits a +1 event at its first minute boundary and a -1 event after its last. A trip
    that crosses midnight emits another +1 at midnight, so running sums can be partitioned by day.
    """
    event_sql = "struct({0} as minute, {1} as trips, {1} * bigint(passenger_count) as passengers)".format
    midnight = f"until - until % {MINUTES_PER_DAY}"
    deltas = (
        filter_valid_durations(trips)
        .withColumn("second", clock.to_seconds(PICKUP))
        .selectExpr(
            "(second + 59) div 60 as since",
            "(second + seconds + 59) div 60 as until",
            "passenger_count",
        )
        .selectExpr(
            f"inline(array({event_sql('since', 1)}, {event_sql('until', -1)},"
            f" {event_sql(f'if({midnight} > since, {midnight}, null)', 1)}))"
        )
        .filter("minute is not null")
        .groupBy("minute")
        .agg(F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"))
        .withColumn(
            "day_end", F.expr(f"(minute div {MINUTES_PER_DAY} + 1) * {MINUTES_PER_DAY}")
        )
    )
    day_window = Window.partitionBy("day_end").orderBy("minute")
    return (
        deltas.select(
            "minute",
            F.coalesce(F.lead("minute").over(day_window), "day_end").alias("next_step"),
            F.sum("trips").over(day_window).alias("active_trips"),
            F.sum("passengers").over(day_window).alias("active_passengers"),
        )
        .filter("active_trips > 0")
        .withColumn("minute", F.expr("explode(sequence(minute, next_step - 1))"))
        .withColumn("at_minute", clock.from_seconds("minute * 60"))
        .select("at_minute", "active_trips", "active_passengers")
    )


def compute_baseline_demand(
    hourly_counts: DataFrame, hour_filter: str = "true"
) -> DataFrame:
    """Return each hour's `trip_count`, its `expected` count and an `is_usual` flag.

    `hourly_counts` holds the `trip_count` for each `hour_start` with pickups. Outlier months are
    excluded. All other hours matching the SQL predicate `hour_filter` are included, with missing
    counts filled with 0. The expected count is the median for that weekday and hour, and the
    standard deviation is approximated by its square root.
    """
    hourly_counts, metrics = materialize_with_metrics(
        hourly_counts, trips=F.expr("coalesce(sum(trip_count), 0)")
    )
    hour_spine = (
        hourly_counts.groupBy(F.expr("trunc(to_date(hour_start), 'month') as month"))
        .agg(F.sum("trip_count").alias("month_trips"))
        .filter(f"month_trips * 100 >= {metrics['trips'] * MIN_MONTH_PERCENT}")
        .selectExpr(
            "month", "explode(sequence(0, day(last_day(month)) * 24 - 1)) as hour"
        )
        .selectExpr(
            "cast(month as timestamp_ntz) + make_dt_interval(0, hour) as hour_start"
        )
        .filter(hour_filter)
    )
    median = (
        "percentile_disc(0.5) within group (order by trip_count)"
        " over (partition by weekday(hour_start), hour(hour_start))"
    )
    is_usual = f"pow(trip_count - expected, 2) <= {ANOMALY_SIGMAS**2} * (expected + 1)"
    return (
        hour_spine.join(hourly_counts, "hour_start", "left")
        .fillna(0)
        .withColumn("expected", F.expr(f"bigint({median})"))
        .withColumn("is_usual", F.expr(is_usual))
    )


def demand_anomalies(trips: DataFrame) -> DataFrame:
    """Return hours with pickup counts far above or below the baseline for that weekday and hour."""
    trips_by_hour = trips.groupBy(clock.hour_start(PICKUP).alias("hour_start"))
    return (
        compute_baseline_demand(trips_by_hour.agg(F.count("*").alias("trip_count")))
        .filter("not is_usual")
        .withColumn("direction", F.expr("if(trip_count > expected, 'high', 'low')"))
        .drop("is_usual")
    )


def run_weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts by hour and weekday."""
    return weekday_hour_heatmap(read_valid_trips(spark, data_dir))


def run_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active trips and passengers at each minute."""
    return trips_in_progress(read_valid_trips(spark, data_dir))


def run_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours with anomalous demand, such as during closures or festivals."""
    return demand_anomalies(read_valid_trips(spark, data_dir))
