"""The five standard reports, each built from the fact table's measures and one dimension.

`measures` holds additive measures, either per trip (`trip_measures`) or per hour
(`hourly_measures`). Each report scans them once. The grouping keys have low cardinality and are
partially aggregated in each task, so skew in vendor or payment type adds no cost.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import clock, exact
from farelake.operators.checks import Relations
from farelake.operators.sizing import broadcast_if_small
from farelake.sources.tables import read_table
from farelake.warehouse import dimensions
from farelake.warehouse.fact import run_fact_trips
from farelake.warehouse.rules import MAX_TRIP_DURATION_MINUTES

_GROUP_KEYS = ("pickup_date_id", "pickup_time_id", "vendor_id", "payment_type_id")

# Amounts are in hundredths. Minutes are converted back to seconds so means are rounded only once.
_MEASURES = {
    "trips": "1L",
    "revenue": exact.to_unscaled_sql("total_amount"),
    "revenue_count": "bigint(total_amount is not null)",
    "tips": exact.to_unscaled_sql("tip_amount"),
    "tip_count": "bigint(tip_amount is not null)",
    "distance": exact.to_unscaled_sql("trip_distance"),
    "seconds": "bigint(rint(double(trip_duration_min) * 60))",
}


def trip_measures(fact: DataFrame) -> DataFrame:
    """Compute the measures for each fact row. `is_timed` is false if the meter was left running."""
    return fact.selectExpr(
        *_GROUP_KEYS,
        f"trip_duration_min > 0 and trip_duration_min < {MAX_TRIP_DURATION_MINUTES} as is_timed",
        *(f"{expr} as {name}" for name, expr in _MEASURES.items()),
    )


def hourly_measures(fact: DataFrame) -> DataFrame:
    """Roll up measures by hour, vendor and payment type as a compact input for all five reports."""
    hour_start = F.expr("pickup_time_id - pickup_time_id % 60")
    measures = trip_measures(fact).withColumn("pickup_time_id", hour_start)
    return _roll_up(measures, *_GROUP_KEYS, "is_timed")


def _roll_up(measures: DataFrame, *keys: str) -> DataFrame:
    return measures.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) as {name}") for name in _MEASURES)
    )


def _summary_metrics(*names: str) -> list[Column]:
    """Build aggregate expressions for `trip_count` and the named averages, which ignore nulls."""
    ratio_args = {
        "avg_revenue": ("sum(revenue)", "100 * sum(revenue_count)"),
        "avg_tip": ("sum(tips)", "100 * sum(tip_count)"),
        "avg_distance": ("sum(distance)", "100 * sum(trips)"),
        "avg_minutes": ("sum(seconds)", "60 * sum(trips)"),
        "avg_speed_per_min": ("sum(distance) * 0.6", "sum(seconds)", 18, 3),
        "tip_pct": (
            "100.0 * sum(tips) * sum(revenue_count)",
            "1.0 * sum(revenue) * sum(tip_count)",
            20,
        ),
    }
    return [
        F.expr("sum(trips) as trip_count"),
        *(exact.ratio(*ratio_args[name]).alias(name) for name in names),
    ]


def revenue_by_hour(measures: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute trip count, mean revenue and total revenue (in whole units) per pickup hour."""
    total_revenue = F.expr(
        "cast(sum(revenue) * 0.01 as decimal(20,0)) as total_revenue"
    )
    return (
        measures.join(broadcast_if_small(dim_time), F.expr("pickup_time_id = time_id"))
        .groupBy(F.expr("hour as hour_of_day"))
        .agg(*_summary_metrics("avg_revenue"), total_revenue)
        .orderBy("hour_of_day")
    )


def trend_by_weekday(
    measures: DataFrame, dim_date: DataFrame | None = None
) -> DataFrame:
    """Compute trip count, mean revenue and mean tip per pickup weekday, starting with Monday.

    If `dim_date` is omitted, date attributes are derived inline, as building it would take a scan.
    """
    daily_measures = _roll_up(measures, "pickup_date_id")
    if dim_date is None:
        with_date = daily_measures.withColumn(
            "full_date", clock.date_of("pickup_date_id")
        )
        enriched = dimensions.build_date_attributes(with_date, *_MEASURES)
    else:
        enriched = daily_measures.join(
            broadcast_if_small(dim_date), F.expr("pickup_date_id = date_id")
        )
    return (
        enriched.groupBy(
            "day_of_week", F.expr("trim(day_name) as day_name"), "is_weekend"
        )
        .agg(*_summary_metrics("avg_revenue", "avg_tip"))
        .orderBy("day_of_week")
    )


def payment_distribution(measures: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Compute trip count, share, mean revenue and mean tip per payment type, most common first."""
    share = exact.ratio("100 * trip_count", "all_trips", precision=5)
    return (
        measures.join(broadcast_if_small(dim_payment_type), "payment_type_id")
        .groupBy("payment_name")
        .agg(*_summary_metrics("avg_revenue", "avg_tip"))
        .withColumn("all_trips", F.sum("trip_count").over(Window.partitionBy()))
        .select(
            "payment_name",
            "trip_count",
            share.alias("pct_of_trips"),
            "avg_revenue",
            "avg_tip",
        )
        .orderBy(F.desc("trip_count"), "payment_name")
    )


def tip_by_vendor(measures: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Compute mean tip, distance and revenue per vendor in `dim_vendor`, highest mean tip first.

    `tip_pct` is the mean tip as a percentage of mean revenue, computed from the unrounded means.
    """
    return (
        measures.join(broadcast_if_small(dim_vendor), "vendor_id")
        .groupBy("vendor_name")
        .agg(*_summary_metrics("avg_tip", "avg_distance", "avg_revenue", "tip_pct"))
        .orderBy(F.desc("avg_tip"), "vendor_name")
    )


def rush_hour_impact(measures: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute mean distance, duration, speed and revenue of `is_timed` trips by rush-hour flag."""
    return (
        measures.filter("is_timed")
        .join(broadcast_if_small(dim_time), F.expr("pickup_time_id = time_id"))
        .groupBy("is_rush_hour")
        .agg(
            *_summary_metrics(
                "avg_distance", "avg_minutes", "avg_speed_per_min", "avg_revenue"
            )
        )
        .orderBy(F.desc("is_rush_hour"))
    )


def revenue_by_time_period(measures: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute trip count and mean revenue, tip and distance per `time_period`, busiest first."""
    return (
        measures.join(broadcast_if_small(dim_time), F.expr("pickup_time_id = time_id"))
        .groupBy("time_period")
        .agg(*_summary_metrics("avg_revenue", "avg_tip", "avg_distance"))
        .orderBy(F.desc("trip_count"), "time_period")
    )


def trips_by_weekday_pair(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute trip count and revenue by pickup and dropoff weekday, joining `dim_date` for each."""
    date_pairs = fact.groupBy("pickup_date_id", "dropoff_date_id").agg(
        F.count("*").alias("trips"), exact.total("total_amount").alias("revenue")
    )
    day_names = broadcast_if_small(dim_date.selectExpr("date_id", "trim(day_name)"))
    for role in ("pickup", "dropoff"):
        date_pairs = date_pairs.join(
            day_names.toDF(f"{role}_date_id", f"{role}_day_name"), f"{role}_date_id"
        )
    return date_pairs.groupBy("pickup_day_name", "dropoff_day_name").agg(
        F.sum("trips").alias("trip_count"),
        exact.grand_total("revenue").alias("revenue"),
    )


# Maps each report name to its function and the dimension table it joins.
STANDARD_REPORTS = {
    "revenue_by_hour": (revenue_by_hour, "dim_time"),
    "trend_by_weekday": (trend_by_weekday, "dim_date"),
    "payment_distribution": (payment_distribution, "dim_payment_type"),
    "tip_by_vendor": (tip_by_vendor, "dim_vendor"),
    "rush_hour_impact": (rush_hour_impact, "dim_time"),
}


def build_standard_report(
    name: str, measures: DataFrame, tables: Relations
) -> DataFrame:
    """Build one of the `STANDARD_REPORTS`, taking its dimension from the star schema `tables`."""
    build_report, dimension = STANDARD_REPORTS[name]
    return build_report(measures, tables[dimension])


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_measures(run_fact_trips(spark, data_dir))


def run_revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and revenue by hour of day."""
    return revenue_by_hour(_read_measures(spark, data_dir), dimensions.dim_time(spark))


def run_trend_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, mean revenue and mean tip by weekday."""
    return trend_by_weekday(_read_measures(spark, data_dir))


def run_payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of trips by payment type."""
    payment_types = read_table(spark, data_dir, "payment_codes")
    return payment_distribution(_read_measures(spark, data_dir), payment_types)


def run_tip_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean tip, distance and revenue by meter vendor."""
    vendors = read_table(spark, data_dir, "vendor_codes")
    return tip_by_vendor(_read_measures(spark, data_dir), vendors)


def run_rush_hour_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean distance, duration, speed and revenue for rush-hour and off-peak trips."""
    return rush_hour_impact(_read_measures(spark, data_dir), dimensions.dim_time(spark))


def run_revenue_by_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and mean revenue, tip and distance for the six time-of-day periods."""
    return revenue_by_time_period(
        _read_measures(spark, data_dir), dimensions.dim_time(spark)
    )


def run_trips_by_weekday_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and revenue by pickup and dropoff weekday to show overnight trips."""
    dim_date = dimensions.run_dim_date(spark, data_dir)
    return trips_by_weekday_pair(run_fact_trips(spark, data_dir), dim_date)
