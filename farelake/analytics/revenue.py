"""Additional revenue, fare and tip reports. Functions expect `trips` to be valid staged trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import clock, exact
from farelake.operators.ordering import exact_percentiles
from farelake.operators.sizing import broadcast_if_small
from farelake.schema import PICKUP
from farelake.sources.code_lists import CodeLists
from farelake.sources.scratch import materialize
from farelake.sources.tables import read_codes
from farelake.warehouse.rules import read_valid_trips

CUBE_ATTRIBUTES = ("vendor_name", "payment_name", "rate_name", "day_type")
FARE_PERCENTS = (25, 50, 75, 95, 99)
TIP_RATE_BUCKET_WIDTH = 5
MAX_TIP_RATE_BUCKET = 50


def revenue_cube(trips: DataFrame, codes: CodeLists) -> DataFrame:
    """Compute trip count, revenue, tips and active days for every subset of `CUBE_ATTRIBUTES`.

    `rolled_up` has a bit set for each attribute shown as '(all)'. Trips are pre-aggregated by day
    and code, so the cube's 16x row expansion applies to the aggregates rather than to every trip.
    """
    daily_totals = trips.groupBy(
        "vendor_id",
        F.col("payment_type").alias("payment_type_id"),
        "rate_code_id",
        F.to_date(PICKUP).alias("day"),
    ).agg(
        F.count("*").alias("trip_count"),
        exact.total("total_amount").alias("revenue"),
        exact.total("tip_amount").alias("tips"),
    )
    for dimension in codes.as_dimensions().values():
        daily_totals = daily_totals.join(
            broadcast_if_small(dimension), dimension.columns[0], "left"
        )
    measures = {
        "trip_count": F.sum("trip_count"),
        "revenue": exact.grand_total("revenue"),
        "tips": exact.grand_total("tips"),
        "active_days": F.countDistinct("day"),
    }
    return (
        daily_totals.fillna("(unlisted)", "vendor_name")
        .withColumn(
            "day_type", F.when(clock.is_weekend("day"), "weekend").otherwise("weekday")
        )
        .cube(*CUBE_ATTRIBUTES)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .fillna("(all)", list(CUBE_ATTRIBUTES))
        .select("rolled_up", *CUBE_ATTRIBUTES, *measures)
    )


def daily_revenue_trend(trips: DataFrame) -> DataFrame:
    """Compute trip count and revenue per calendar day, with rolling 7-day and month-to-date totals.

    `trips_week_ratio` compares each day with the same weekday a week earlier. Each day's totals are
    exploded onto the following seven days, which avoids an unpartitioned window over all dates.
    """
    daily_totals = materialize(
        trips.groupBy(F.to_date(PICKUP).alias("day")).agg(
            F.count("*").alias("trips"), exact.total("total_amount").alias("amount")
        )
    )
    rolling_totals = (
        daily_totals.withColumn("age", F.expr("explode(sequence(0, 7))"))
        .groupBy(F.date_add("day", "age").alias("pickup_date"))
        .agg(
            F.expr("sum(if(age = 0, trips, 0)) as trip_count"),
            exact.grand_total("amount", "age = 0").alias("revenue"),
            exact.grand_total("amount", "age < 7").alias("revenue_7d"),
            F.expr("sum(if(age = 7, trips, 0)) as trips_week_before"),
        )
    )
    month_window = Window.partitionBy(F.trunc("pickup_date", "month")).orderBy(
        "pickup_date"
    )
    return (
        daily_totals.selectExpr("explode(sequence(min(day), max(day))) as pickup_date")
        .join(rolling_totals, "pickup_date", "left")
        .fillna(0)
        .withColumn(
            "revenue_month_to_date",
            F.sum("revenue").over(month_window).cast(exact.SUM_TYPE),
        )
        .withColumn("trips_week_ratio", F.try_divide("trip_count", "trips_week_before"))
        .drop("trips_week_before")
    )


def fare_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact fare percentiles by rate code and rush-hour flag, without interpolation."""
    group_keys = ["rate_code_id", "is_rush_hour"]
    fares = trips.withColumn("is_rush_hour", clock.is_rush_hour(PICKUP))
    counts = materialize(fares.groupBy(*group_keys, "fare_amount").count())
    percentiles = {f"p{percent}": percent for percent in FARE_PERCENTS}
    result = exact_percentiles(
        counts, group_keys, "fare_amount", percentiles, width=1000
    )
    return result.withColumnRenamed("total_count", "trip_count")


def tip_rate_histogram(trips: DataFrame) -> DataFrame:
    """Compute the share of trips in each 5-percentage-point tip-to-fare bucket per payment type."""
    bucket = f"tip_amount * {100 // TIP_RATE_BUCKET_WIDTH} div fare_amount * {TIP_RATE_BUCKET_WIDTH}"
    payment_window = Window.partitionBy("payment_type")
    total_trips = F.sum("trip_count").over(payment_window)
    return (
        trips.filter("tip_amount >= 0")
        .groupBy(
            "payment_type",
            F.expr(f"int(least({bucket}, {MAX_TIP_RATE_BUCKET})) as rate_from"),
        )
        .agg(F.count("*").alias("trip_count"))
        .withColumn("share", F.col("trip_count") / total_trips)
        .withColumn(
            "cumulative_share",
            F.sum("trip_count").over(payment_window.orderBy("rate_from")) / total_trips,
        )
    )


def run_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue by vendor, payment type, rate and day type, with all subtotals."""
    return revenue_cube(read_valid_trips(spark, data_dir), read_codes(spark, data_dir))


def run_daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts and revenue with running totals."""
    return daily_revenue_trend(read_valid_trips(spark, data_dir))


def run_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare percentiles per rate code, which are more robust to outliers than means."""
    return fare_percentiles(read_valid_trips(spark, data_dir))


def run_tip_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip rate distribution for each payment type."""
    return tip_rate_histogram(read_valid_trips(spark, data_dir))
