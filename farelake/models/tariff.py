"""Least-squares estimation of each rate code's tariff from its trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.warehouse.rules import read_valid_trips, filter_valid_durations

MIN_TRIPS = 30

# Miles and minutes count as collinear when one minus their squared correlation is below this.
COLLINEARITY_THRESHOLD = 1e-12


def fit_fare_tariff(trips: DataFrame) -> DataFrame:
    """Fit each rate code's base fare, per-mile rate and per-minute rate, and report the RMSE.

    Means and covariances are computed in one scan, and both slopes are solved in closed form. The
    coefficients and RMSE are null when miles and minutes are collinear.
    """
    variables = {
        "x": "double(trip_distance)",
        "z": "seconds / 60",
        "y": "double(fare_amount)",
    }
    moments = (
        filter_valid_durations(trips)
        .selectExpr(
            "rate_code_id", *(f"{expr} as {name}" for name, expr in variables.items())
        )
        .groupBy("rate_code_id")
        .agg(
            F.count("*").alias("trip_count"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(
                F.covar_pop(*pair).alias(pair)
                for pair in ("xx", "xz", "zz", "xy", "zy", "yy")
            ),
        )
        .filter(f"trip_count >= {MIN_TRIPS}")
    )
    determinant = f"if(xx * zz - xz * xz > {COLLINEARITY_THRESHOLD} * xx * zz, xx * zz - xz * xz, null)"
    return moments.selectExpr(
        "*",
        f"(xy * zz - zy * xz) / {determinant} as per_mile",
        f"(zy * xx - xy * xz) / {determinant} as per_minute",
    ).selectExpr(
        "rate_code_id",
        "trip_count",
        "round(mean_y - per_mile * mean_x - per_minute * mean_z, 4) as base_fare",
        "round(per_mile, 4) as per_mile",
        "round(per_minute, 4) as per_minute",
        "round(sqrt(abs(yy - per_mile * xy - per_minute * zy)), 4) as rmse",
    )


def run_fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate for each rate code."""
    return fit_fare_tariff(read_valid_trips(spark, data_dir))
