"""Anomaly scoring for valid trips, to detect meter faults that fixed rules miss.

Each signal is a log ratio that is stable across similar trips. Trips are compared with their peer
group (same rate code and distance band) using the median and interquartile range (IQR), which are
robust to outliers. Baselines come from histograms; the trips are scanned twice and never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock, grid
from farelake.operators.sizing import broadcast_if_small
from farelake.quality.plausibility import TOTAL_GAP
from farelake.schema import COORDINATES, DROPOFF, PICKUP
from farelake.sources.scratch import materialize
from farelake.warehouse.rules import read_valid_trips

SIGNALS = {
    "duration": "ln((seconds + 60) / (miles + 0.5))",
    "distance": "ln((miles + 0.5) / (straight_miles + 0.5))",
    "fare": "ln(fare / (miles + 1))",
    "tip": "log1p(abs(tip_amount) / fare)",
    "surcharges": "log1p(abs(extra + mta_tax + tolls_amount + improvement_surcharge) / fare)",
    "total": f"log1p(abs({TOTAL_GAP}) / fare)",
}

BANDS_PER_LOG_UNIT = 2
HISTOGRAM_STEP = 0.01
# Bands with fewer trips fall back to the baseline for their rate code.
MIN_PEER_TRIPS = 30
# IQR of a normal distribution, in standard deviations.
IQR_PER_SIGMA = 1.349
# Floor the spread so deviations of about 10% are never flagged, even in zero-variance peer groups.
MIN_SPREAD = 0.1
ANOMALY_THRESHOLD = 6.0

_ANY_BAND = -100


def _with_signals(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "seconds": clock.trip_seconds(),
            "straight_miles": grid.straight_miles(),
            "miles": F.expr("double(trip_distance)"),
            "fare": F.expr("double(fare_amount)"),
        }
    ).selectExpr(
        *trips.columns,
        f"int(floor({BANDS_PER_LOG_UNIT} * ln(miles + 0.5))) as band",
        *(f"{signal_sql} as {name}_signal" for name, signal_sql in SIGNALS.items()),
    )


def fit_baselines(trips: DataFrame) -> DataFrame:
    """Compute `<signal>_median` and `<signal>_spread` per rate code and distance band."""
    signals_sql = ", ".join(f"{name}_signal" for name in SIGNALS)
    quartiles = (
        _with_signals(trips)
        .selectExpr("rate_code_id", "band", f"posexplode(array({signals_sql}))")
        .groupBy(
            "rate_code_id",
            "band",
            "pos",
            F.expr(f"rint(col / {HISTOGRAM_STEP}) as step"),
        )
        .count()
        .withColumn("band", F.expr(f"explode(array(band, {_ANY_BAND}))"))
        .groupBy("rate_code_id", "band", "pos")
        .agg(
            F.expr("sum(if(step is null, 0, count)) as peers"),
            F.expr(
                f"percentile(step * {HISTOGRAM_STEP}, array(0.25, 0.5, 0.75), count) as norm"
            ),
        )
    )
    fallback_sql = (
        f"max(if(band = {_ANY_BAND}, norm, null)) over (partition by rate_code_id, pos)"
    )
    spread_sql = f"greatest((norm[2] - norm[0]) / {IQR_PER_SIGMA}, {MIN_SPREAD})"
    baseline_aggs = (
        F.expr(f"max(if(pos = {pos}, {stat}, null)) as {name}_{stat}")
        for pos, name in enumerate(SIGNALS)
        for stat in ("median", "spread")
    )
    return (
        quartiles.withColumn(
            "norm", F.expr(f"if(peers >= {MIN_PEER_TRIPS}, norm, {fallback_sql})")
        )
        .filter(f"band <> {_ANY_BAND}")
        .selectExpr("*", "norm[1] as median", f"{spread_sql} as spread")
        .groupBy("rate_code_id", "band")
        .agg(*baseline_aggs)
    )


def score_trip_anomalies(trips: DataFrame) -> DataFrame:
    """Return each trip's robust z-scores (`<signal>_z`), combined score and main cause.

    `anomaly_score` is the Euclidean norm of the z-scores. Null signals get a z-score of zero.
    """
    z_scores = (
        f"coalesce(({s}_signal - {s}_median) / {s}_spread, 0) as {s}_z" for s in SIGNALS
    )
    trip_cols = (
        "vendor_id",
        PICKUP,
        DROPOFF,
        *COORDINATES,
        "rate_code_id",
        "trip_distance",
    )
    amount_cols = ("fare_amount", "tip_amount", "total_amount")
    score = f"sqrt({' + '.join(f'{name}_z * {name}_z' for name in SIGNALS)})"
    max_abs_z = f"greatest({', '.join(f'abs({name}_z)' for name in SIGNALS)})"
    when_clauses = " ".join(f"when abs({name}_z) then '{name}'" for name in SIGNALS)
    return (
        _with_signals(trips)
        .join(
            broadcast_if_small(materialize(fit_baselines(trips))),
            ["rate_code_id", "band"],
            "left",
        )
        .selectExpr(*trip_cols, *amount_cols, *z_scores)
        .selectExpr(
            "*",
            f"{score} as anomaly_score",
            f"case {max_abs_z} {when_clauses} end as main_cause",
        )
        .withColumn("is_suspect", F.col("anomaly_score") > ANOMALY_THRESHOLD)
    )


def run_trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid trip for anomalies in distance, duration, locations and amounts."""
    return score_trip_anomalies(read_valid_trips(spark, data_dir))
