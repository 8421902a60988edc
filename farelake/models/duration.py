"""Trip duration prediction from features available at pickup.

Traffic has a multiplicative effect on travel time, so the model is a ridge regression on log
minutes. Solving the normal equations takes one scan of the training data and no shuffle.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock, grid
from farelake.schema import COORDINATES, PICKUP
from farelake.sources.scratch import new_scratch_path
from farelake.warehouse.fact import split_at_day
from farelake.warehouse.rules import (
    MAX_TRIP_DURATION_MINUTES,
    SERVICE_AREA,
    read_valid_trips,
    filter_valid_durations,
)

RIDGE_PENALTY = 0.002

# Fallback used when the training set is empty.
DEFAULT_MINUTES_PER_MILE = 5.0


def _with_features(trips: DataFrame) -> DataFrame:
    """Add the `features` vector.

    It holds log distances, traffic period flags, their interactions, the one-hot encoded hour, and
    quadratic terms of the pickup and dropoff coordinates.
    """
    scaled_coords = {
        f"{endpoint}_{axis}_at": F.expr(
            f"double({endpoint}_{axis} - {(low + high) / 2}) / {high - low}"
        )
        for endpoint in ("pickup", "dropoff")
        for axis, (low, high) in SERVICE_AREA.items()
    }
    base_features = trips.withColumns(
        {
            "length": F.expr("ln(trip_distance + 0.5)"),
            "span": F.log(grid.straight_miles() + 0.5),
            "rush": (clock.is_rush_hour(PICKUP) & ~clock.is_weekend(PICKUP)).cast(
                "double"
            ),
            "night": clock.is_night(PICKUP).cast("double"),
            "weekend": clock.is_weekend(PICKUP).cast("double"),
            "hour": clock.hour_of_day(PICKUP),
            **scaled_coords,
        }
    )
    periods = ("rush", "night", "weekend")
    feature_exprs = [
        *(
            f"pow({distance}, {power})"
            for distance in ("length", "span")
            for power in (1, 2)
        ),
        *(f"{period} * {factor}" for period in periods for factor in (1, "length")),
        *(f"double(hour = {hour})" for hour in range(24)),
        *(f"pow({coord}, {power})" for coord in scaled_coords for power in (1, 2)),
        *(
            f"{endpoint}_longitude_at * {endpoint}_latitude_at"
            for endpoint in ("pickup", "dropoff")
        ),
    ]
    feature_vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    return base_features.select(*trips.columns, feature_vector.alias("features"))


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Fit the model on valid trips with reliable durations and save it to a new path."""
    train_df = _with_features(filter_valid_durations(trips)).withColumn(
        "label", F.expr("ln(seconds / 60)")
    )
    # Unlike `LinearRegression`, this estimator doesn't rescan the data for a training summary.
    GeneralizedLinearRegression(family="gaussian", regParam=RIDGE_PENALTY).fit(
        train_df
    ).save(path)


def predict_duration(trips: DataFrame, path: str) -> DataFrame:
    """Add `predicted_minutes` from the saved model.

    Predictions are clamped between one second and `MAX_TRIP_DURATION_MINUTES`.
    """
    minutes_sql = (
        f"least(greatest(exp(prediction), 1 / 60), {MAX_TRIP_DURATION_MINUTES})"
    )
    predictions = GeneralizedLinearRegressionModel.load(path).transform(
        _with_features(trips)
    )
    return predictions.selectExpr(*trips.columns, f"{minutes_sql} as predicted_minutes")


def run_trip_duration_model(
    spark: SparkSession, data_dir: str, first_test_day: int = 20160215
) -> DataFrame:
    """Train on trips before `first_test_day`; return actual and predicted minutes for the rest."""
    train_df, test_df = split_at_day(
        filter_valid_durations(read_valid_trips(spark, data_dir)), first_test_day
    )
    if train_df.isEmpty():
        fallback_minutes = F.col("trip_distance") * DEFAULT_MINUTES_PER_MILE
        predictions = test_df.withColumn("predicted_minutes", fallback_minutes)
    else:
        path = new_scratch_path(spark, "duration-model")
        train_duration_model(train_df, path)
        predictions = predict_duration(test_df, path)
    return predictions.selectExpr(
        PICKUP,
        *COORDINATES,
        "trip_distance",
        "seconds / 60 as actual_minutes",
        "predicted_minutes",
    )
