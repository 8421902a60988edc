"""Binary classifier that predicts whether a card tip is at least 20% of the fare.

The model is a logistic regression on binned features. Trips with the same features and label are
aggregated in one scan, so training iterates over weighted rows instead of individual trips. Counts
are deduplicated by trip key so that heavily duplicated records can't dominate the fit.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock
from farelake.schema import PICKUP, TRIP_KEY
from farelake.sources.scratch import materialize, new_scratch_path
from farelake.warehouse.fact import split_at_day
from farelake.warehouse.rules import read_valid_trips

CARD_PAYMENT = 1
RIDGE_PENALTY = 0.005
HASHED_FEATURES = 1024


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card trips with a non-null tip and add the `generous` label."""
    card_trips = trips.filter(
        f"payment_type = {CARD_PAYMENT} and tip_amount is not null"
    )
    return card_trips.withColumn("generous", F.expr("5 * tip_amount >= fare_amount"))


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. Feature hashing handles null and unseen codes."""
    return {
        "vendor": F.expr("string(vendor_id)"),
        "rate": F.expr("string(rate_code_id)"),
        "night": clock.is_night(PICKUP),
        "rush": clock.is_rush_hour(PICKUP),
        "weekend": clock.is_weekend(PICKUP),
        "party": F.expr("least(passenger_count, 6)"),
        "length": F.expr("rint(4 * ln(trip_distance + 0.5))"),
        "price": F.expr("rint(4 * ln(least(fare_amount, 200) + 0.5))"),
    }


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=list(_feature_columns())
    )
    return hasher.setOutputCol("features").transform(df)


def train_tip_model(trips: DataFrame, path: str) -> None:
    """Fit the model on valid trips paid by card and save it to a new path."""
    feature_cols = (column.alias(name) for name, column in _feature_columns().items())
    grouped = label_card_trips(trips).groupBy(
        *feature_cols, F.expr("double(generous) as label")
    )
    counts = grouped.agg(F.approx_count_distinct(F.xxhash64(*TRIP_KEY)).alias("count"))
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=RIDGE_PENALTY
    )
    estimator.fit(_hash_features(materialize(counts))).save(path)


def predict_generous_tip(trips: DataFrame, path: str) -> DataFrame:
    """Add the `probability` of a generous tip from the saved model."""
    predictions = LogisticRegressionModel.load(path).transform(
        _hash_features(trips.withColumns(_feature_columns()))
    )
    return predictions.select(
        *trips.columns, vector_to_array("probability")[1].alias("probability")
    )


def run_generous_tip_model(
    spark: SparkSession, data_dir: str, first_test_day: int = 20160215
) -> DataFrame:
    """Train on card trips before `first_test_day`; return labels and probabilities for the rest."""
    train_df, test_df = split_at_day(
        label_card_trips(read_valid_trips(spark, data_dir)), first_test_day
    )
    if train_df.isEmpty():
        predictions = test_df.withColumn("probability", F.lit(0.5))
    else:
        path = new_scratch_path(spark, "tip-model")
        train_tip_model(train_df, path)
        predictions = predict_generous_tip(test_df, path)
    trip_cols = ("vendor_id", PICKUP, "passenger_count", "trip_distance", "fare_amount")
    return predictions.select(*trip_cols, "generous", "probability")
