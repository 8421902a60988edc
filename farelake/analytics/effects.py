"""Price-volume-mix analysis of month-over-month revenue changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import exact, grid
from farelake.schema import PICKUP
from farelake.warehouse.rules import read_valid_trips

_SEGMENT = (*grid.CELL_COLUMNS, "rate_code_id")


def revenue_change_drivers(trips: DataFrame) -> DataFrame:
    """Decompose the revenue change per month, pickup cell and rate code into three effects.

    The volume effect is the change had the segment grown at the overall trip growth rate. The price
    effect comes from its own revenue per trip, and the mix effect is the residual. Trips with a
    null total are excluded. A month is compared only if both it and the previous month have trips.
    """
    month = F.expr(f"year({PICKUP}) * 12 + month({PICKUP}) - 1 as month")
    comparison_periods = "stack(2, month, true, month + 1, false) as (compared, is_now)"
    month_window = Window.partitionBy("compared")
    segments = (
        trips.filter("total_amount is not null")
        .groupBy(month, *grid.cell("pickup"), "rate_code_id")
        .agg(F.count("*").alias("trips"), exact.total("total_amount").alias("revenue"))
        .selectExpr("*", comparison_periods)
        .groupBy("compared", *_SEGMENT)
        .agg(
            F.expr("sum(if(is_now, 0, trips)) as trips_before"),
            F.expr("sum(if(is_now, trips, 0)) as trips_now"),
            exact.grand_total("revenue", "not is_now").alias("revenue_before"),
            exact.grand_total("revenue", "is_now").alias("revenue_now"),
        )
    )
    volume_effect = exact.ratio(
        _exact_product_sql("revenue_before", "all_now - all_before"), "all_before", 20
    )
    price_numerator = f"{_exact_product_sql('revenue_now', 'trips_before')} - {_exact_product_sql('revenue_before', 'trips_now')}"
    price_effect = F.zeroifnull(exact.ratio(price_numerator, "trips_before", 20)).cast(
        exact.SUM_TYPE
    )
    mix_effect = "revenue_now - revenue_before - volume_effect - price_effect"
    return (
        segments.withColumns(
            {
                f"all_{period}": F.sum(f"trips_{period}").over(month_window)
                for period in ("before", "now")
            }
        )
        .filter("all_before > 0 and all_now > 0")
        .withColumns({"volume_effect": volume_effect, "price_effect": price_effect})
        .selectExpr(
            "int(compared div 12 * 100 + compared % 12 + 1) as pickup_month",
            *segments.columns[1:],
            "volume_effect",
            f"cast({mix_effect} as {exact.SUM_TYPE}) as mix_effect",
            "price_effect",
        )
    )


def _exact_product_sql(amount: str, count: str) -> str:
    """Build SQL for an exact product. A full 20-digit count would make Spark reduce the scale."""
    return f"{amount} * cast({count} as decimal(15,0))"


def run_revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue changes by area and rate code as volume, mix and price effects."""
    return revenue_change_drivers(read_valid_trips(spark, data_dir))
