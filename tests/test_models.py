"""Test models on holdout data, clusters against brute force, and scores on injected anomalies."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from farelake.models import anomalies, duration, forecast, places, shifts, tariff, tips
from farelake.operators import ordering
from farelake.schema import DROPOFF, PICKUP
from farelake.session import session_settings
from tests.builders import make_df, generate_city_trips, trip
from tests.comparison import City, to_multiset, column, get_xy_pairs, running
from tests.stages import measured_stages

FIRST_TEST_DAY = datetime(2016, 2, 15)
FORECAST_START = datetime(2016, 2, 23)

PREDICTIONS = (
    duration.run_trip_duration_model,
    tips.run_generous_tip_model,
    forecast.run_demand_forecast,
)
QUERIES = (
    *PREDICTIONS,
    places.run_stand_placement,
    places.run_cell_profile_clusters,
    anomalies.run_trip_anomaly_scores,
    shifts.run_vehicle_shift_chains,
)


@pytest.fixture(scope="module")
def result_of(spark, city):
    with running(spark, QUERIES, city.folder) as get_result:
        yield lambda query: get_result(query).to_pandas()


@pytest.fixture(scope="module")
def predicted(spark, samples):
    """Provide predictions on sample tables that have learnable traffic, tip and demand patterns."""
    with running(spark, PREDICTIONS, samples / "sf0.01") as get_result:
        yield lambda query: get_result(query).to_pandas()


def test_duration_model_beats_constant_pace_baseline_on_holdout(samples, predicted):
    trips = City.read(samples / "sf0.01").trips
    training = trips[(trips.seconds < 10800) & (trips.pickup < FIRST_TEST_DAY)]
    pace = training.seconds.sum() / 60 / float(training.trip_distance.sum())
    result = predicted(duration.run_trip_duration_model)
    baseline_mae = (
        (result.trip_distance.astype(float) * pace - result.actual_minutes).abs().mean()
    )
    assert (
        result.predicted_minutes - result.actual_minutes
    ).abs().mean() <= 0.7 * baseline_mae


def test_tip_model_meets_auc_and_calibration_thresholds_on_holdout(predicted):
    result = predicted(tips.run_generous_tip_model)
    positives = result.generous.sum()
    negatives = (~result.generous).sum()
    u_statistic = (
        result.probability.rank()[result.generous].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.65
    assert result.probability.mean() == pytest.approx(result.generous.mean(), abs=0.1)


def test_forecast_beats_previous_week_baseline_on_holdout(predicted):
    result = predicted(forecast.run_demand_forecast)
    baseline_sse = ((result.week_before_trips - result.actual_trips) ** 2).sum()
    assert (
        (result.forecast_trips - result.actual_trips) ** 2
    ).sum() <= 0.9 * baseline_sse
    assert result.forecast_trips.sum() == pytest.approx(
        result.actual_trips.sum(), rel=0.15
    )


def test_duration_is_predicted_for_every_holdout_trip(city, result_of):
    holdout = city.trips[
        (city.trips.seconds < 10800) & (city.trips.pickup >= FIRST_TEST_DAY)
    ]
    result = result_of(duration.run_trip_duration_model)
    assert sorted(result.actual_minutes) == pytest.approx(sorted(holdout.seconds / 60))
    assert result.predicted_minutes.between(0, 180, inclusive="right").all()


def test_tip_probability_is_predicted_for_every_holdout_card_trip(city, result_of):
    holdout = city.trips[
        (city.trips.payment_type == 1) & (city.trips.pickup >= FIRST_TEST_DAY)
    ]
    holdout = holdout.dropna(subset="tip_amount")
    result = result_of(tips.run_generous_tip_model)
    assert sorted(result.generous) == sorted(
        5 * holdout.tip_amount >= holdout.fare_amount
    )
    assert result.probability.between(0, 1).all()


def test_saved_models_ignore_columns_unavailable_at_prediction_time(spark, tmp_path):
    train_df = make_df(spark, generate_city_trips(300))
    duration.train_duration_model(train_df, str(tmp_path / "duration"))
    tips.train_tip_model(train_df, str(tmp_path / "tips"))
    trips = [
        trip(vendor_id=None),
        trip(vendor_id=None, seconds=9, tip_amount=0, total_amount=1),
    ]
    trips_df = make_df(spark, trips)
    durations_df = duration.predict_duration(trips_df, str(tmp_path / "duration"))
    probabilities_df = tips.predict_generous_tip(trips_df, str(tmp_path / "tips"))
    assert len(set(column(durations_df, "predicted_minutes"))) == 1
    assert len(set(column(probabilities_df, "probability"))) == 1


def test_duplicate_records_do_not_bias_tip_model(spark, tmp_path):
    no_tip = trip(tip_amount=0)
    trips = [no_tip, *(trip(seconds=seconds) for seconds in (601, 602, 603))]
    tips.train_tip_model(make_df(spark, trips + [no_tip] * 500), str(tmp_path / "tips"))
    probabilities_df = tips.predict_generous_tip(
        make_df(spark, [no_tip]), str(tmp_path / "tips")
    )
    assert column(probabilities_df, "probability") == pytest.approx([0.75], abs=0.01)


def test_forecast_covers_every_hour_of_every_busy_cell(city, result_of):
    result = result_of(forecast.run_demand_forecast)
    hours = city.trips.pickup.dt.floor("h")
    pickups = Counter(zip(city.cells("pickup"), hours, strict=True))
    history_counts = Counter(get_xy_pairs(city.trips[hours < FORECAST_START], "pickup"))
    expected = [
        (*cell, hour, pickups[cell, hour], pickups[cell, hour - timedelta(days=7)])
        for cell in history_counts
        if 100 * history_counts[cell] >= history_counts.total()
        for hour in pd.date_range(FORECAST_START, periods=168, freq="h")
    ]
    assert sorted(row[:5] for row in result.itertuples(index=False)) == sorted(expected)
    assert (
        np.isfinite(result.forecast_trips).all() and (result.forecast_trips >= 0).all()
    )


def test_each_stand_is_centroid_of_its_nearest_pickups(city, result_of):
    result = result_of(places.run_stand_placement).sort_values(
        ["longitude", "latitude"]
    )
    miles_per_degree = np.array([52.4, 69.1])
    points = (
        city.trips[["pickup_longitude", "pickup_latitude"]].to_numpy(float)
        * miles_per_degree
    )
    stands = result[["longitude", "latitude"]].to_numpy() * miles_per_degree
    sq_dists = ((points[:, None] - stands) ** 2).sum(axis=2)
    nearest = sq_dists.argmin(axis=1)
    assert list(result.stand_no) == list(range(1, 21))
    assert list(result.trip_count) == list(np.bincount(nearest))
    assert list(result.squared_miles) == pytest.approx(
        np.bincount(nearest, sq_dists.min(axis=1))
    )
    for index, stand in enumerate(stands):
        assert np.linalg.norm(points[nearest == index].mean(axis=0) - stand) <= 0.05
    assert (
        result.squared_miles.sum() <= 0.03 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_stand_count_is_capped_at_distinct_pickup_points(spark):
    starts = [(-74, 40.7), (-74, 40.7), (-74.0000001, 40.7), (-73.9, 40.6)]
    stands_df = places.place_taxi_stands(
        make_df(spark, (trip(start=start) for start in starts))
    )
    assert [stand.trip_count for stand in stands_df.collect()] == [1, 2, 1]


def test_identical_trips_produce_one_stand_and_one_cluster(spark):
    trips_df = make_df(spark, [trip()] * 20)
    assert column(places.place_taxi_stands(trips_df), "trip_count") == [20]
    assert column(places.cluster_cell_profiles(trips_df), "cluster_no") == [1]


def test_each_cell_is_assigned_to_nearest_profile_centroid(city, result_of):
    result = result_of(places.run_cell_profile_clusters).sort_values(
        ["cell_x", "cell_y"]
    )
    counts = pd.crosstab(
        [city.trips.pickup_x, city.trips.pickup_y], city.trips.hour_of_day
    )
    counts = counts[counts.sum(axis=1) >= 20]
    assert get_xy_pairs(result, "cell") == list(counts.index)
    assert list(result.pickups) == list(counts.sum(axis=1))
    assert list(result.peak_hour) == list(counts.idxmax(axis=1))
    assert list(result.cluster_no.unique()) == [1, 2, 3, 4]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = result.cluster_no.to_numpy() - 1
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(labels)), labels] <= distances.min(axis=1) + 0.001
    ).all()


def test_every_trip_is_scored_and_few_are_suspect(city, result_of):
    result = result_of(anomalies.run_trip_anomaly_scores)
    assert len(result) == len(city.trips) and np.isfinite(result.anomaly_score).all()
    assert result.is_suspect.mean() < 0.05
    assert result.is_suspect[
        result[DROPOFF] - result[PICKUP] > timedelta(hours=20)
    ].all()


def test_injected_anomalies_score_highest_and_report_their_cause(spark):
    outliers = {
        "duration": trip(seconds=86_000),
        "distance": trip(end=(-73.75, 40.88)),
        "fare": trip(fare_amount=900, total_amount=903),
        "tip": trip(tip_amount=220, total_amount=229.8),
        "surcharges": trip(tolls_amount=500, total_amount=512),
        "total": trip(total_amount=1200),
    }
    injected = [
        outlier | {"vendor_id": 100 + n} for n, outlier in enumerate(outliers.values())
    ]
    scored_df = anomalies.score_trip_anomalies(
        make_df(spark, generate_city_trips(600) + injected)
    )
    top_rows = scored_df.orderBy("anomaly_score", ascending=False).take(len(outliers))
    assert [row.main_cause for row in sorted(top_rows)] == list(outliers)
    assert all(row.is_suspect for row in top_rows)


def test_shifts_include_each_trip_once_and_totals_reconcile(city, result_of):
    result = result_of(shifts.run_vehicle_shift_chains)
    assert (
        result.shift_id.is_unique
        and len(result) < len(city.trips) == result.trip_count.sum()
    )
    assert (
        result.paid_seconds.sum() == city.trips.seconds.sum()
        and (result.idle_seconds >= 0).all()
    )
    assert result.revenue.sum() == city.trips.total_amount.dropna().sum()
    shift_seconds = (result.last_dropoff - result.first_pickup).dt.total_seconds()
    assert list(shift_seconds) == list(result.paid_seconds + result.idle_seconds)


def make_shuttle_trips(
    vendor_id: int | None, origin: tuple, destination: tuple
) -> list[dict]:
    """Build six ten-minute trips for one cab, alternating direction with five-minute gaps."""
    times = pd.date_range("2016-01-15 08:00", periods=6, freq="15min")
    legs = [(origin, destination), (destination, origin)] * 3
    return [
        trip(ts, 600, *leg, vendor_id=vendor_id)
        for ts, leg in zip(times, legs, strict=True)
    ]


def test_synthetic_shifts_are_recovered_with_idle_time(spark):
    downtown = ((-74.005, 40.705), (-74.055, 40.705))
    uptown = ((-73.8, 40.8), (-73.85, 40.8))
    trips = (
        make_shuttle_trips(1, *downtown) * 2
        + make_shuttle_trips(1, *uptown)
        + make_shuttle_trips(None, *downtown)
    )
    isolated_trip = trip("2016-01-15 15:00", vendor_id=None)
    shifts_df = shifts.infer_vehicle_shifts(make_df(spark, [*trips, isolated_trip]))
    metrics_df = shifts_df.select("trip_count", "idle_seconds", "empty_miles")
    assert to_multiset(metrics_df) == {(6, 1500, 0): 4, (1, 0, 0): 1}
    fleet_df = shifts.estimate_fleet_size(shifts_df).drop("period_start", "empty_share")
    assert to_multiset(fleet_df) == {
        (1, 3, 3, 18, 1500 / 5100): 1,
        (None, 1, 2, 7, 1500 / 5700): 1,
    }


def test_consecutive_trips_form_one_shift_within_time_and_distance_limits(spark):
    def make_cab_trips(
        vendor_id: int, first_pickup: str, count: int, **endpoints
    ) -> list[dict]:
        times = pd.date_range(first_pickup, periods=count, freq="12min")
        return [trip(ts, 600, vendor_id=vendor_id, **endpoints) for ts in times]

    stand = {"start": (-74.0, 40.7), "end": (-74.0, 40.7)}
    trips = [
        *make_cab_trips(1, "2016-01-15 08:00", 5, **stand),
        *make_cab_trips(
            2, "2016-01-15 08:00", 6, start=(-73.9999, 40.7), end=(-74.0001, 40.7)
        ),
        *make_cab_trips(3, "2016-01-15 16:30", 7, **stand),
        *make_cab_trips(4, "2016-01-15 23:25", 8, **stand),
        *make_cab_trips(5, "2016-01-15 08:00", 62, **stand),
        *make_cab_trips(6, "2016-01-15 08:00", 1, **stand),
        trip("2016-01-15 08:12", 10800, vendor_id=6, **stand),
        *make_cab_trips(6, "2016-01-15 11:14", 1, **stand),
        *make_cab_trips(
            7, "2016-01-15 08:00", 2, start=(-73.97, 40.7), end=(-74.06, 40.7)
        ),
    ]
    result = shifts.infer_vehicle_shifts(make_df(spark, trips)).orderBy(
        "vendor_id", "first_pickup"
    )
    single_shifts = [(1, 5), (2, 6), (3, 7), (4, 8)]
    shift_too_long = [(5, 60), (5, 2)]
    trip_too_long = [(6, 2), (6, 1)]
    too_far = [(7, 1), (7, 1)]
    expected = single_shifts + shift_too_long + trip_too_long + too_far
    assert result.select("vendor_id", "trip_count").collect() == expected


def test_trip_links_at_dense_location_are_independent_of_partitioning(spark):
    trips_df = make_df(
        spark, make_shuttle_trips(1, (-74.005, 40.705), (-74.005, 40.705)) * 30
    )
    numbered_df = shifts.assign_trip_ids(trips_df)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        uncoalesced_links = to_multiset(shifts.link_trips(numbered_df))
    assert uncoalesced_links == to_multiset(shifts.link_trips(numbered_df))
    assert [len({link[side] for link in uncoalesced_links}) for side in (0, 1)] == [
        150,
        150,
    ]


def test_linking_shuffles_each_endpoint_once_and_is_independent_of_batch_size(
    spark, monkeypatch
):
    rng = random.Random(5)
    start_time = datetime(2016, 1, 15, 8)

    def sample_point() -> tuple[float, ...]:
        return tuple(round(rng.gauss(degrees, 0.001), 7) for degrees in (-74.0, 40.7))

    times = [start_time + timedelta(seconds=rng.randrange(20_000)) for _ in range(1000)]
    trips = [
        trip(ts, 600, sample_point(), sample_point(), vendor_id=rng.choice((1, None)))
        for ts in times
    ]
    numbered_df = shifts.assign_trip_ids(make_df(spark, trips))
    with measured_stages(spark) as stages:
        links = to_multiset(shifts.link_trips(numbered_df))
    assert len(links) > 800
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3 * 2 * len(trips)
    monkeypatch.setattr(ordering, "STRETCH_ROWS", 7)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert to_multiset(shifts.link_trips(numbered_df)) == links


def test_synthetic_fleet_is_recovered_within_tolerance(spark):
    rng, trips = random.Random(3), []
    for cab_id in range(300):
        ts = datetime(2016, 1, 15, 6) + timedelta(seconds=rng.randrange(3600))
        end = (-74.0, 40.7)
        for _ in range(15):
            start = tuple(round(rng.gauss(degrees, 0.001), 7) for degrees in end)
            end = (
                round(rng.uniform(-74.2, -73.8), 7),
                round(rng.uniform(40.55, 40.85), 7),
            )
            seconds = rng.randrange(600, 1500)
            trips.append(
                trip(ts, seconds, start, end, vendor_id=cab_id % 2, total_amount=cab_id)
            )
            ts += timedelta(seconds=seconds + rng.randrange(120, 600))
    numbered_df = shifts.assign_trip_ids(make_df(spark, trips))
    links_df = shifts.link_trips(numbered_df)
    cab_ids = dict(numbered_df.select("trip_id", "total_amount").collect())
    correct_links = sum(
        cab_ids[link.trip_id] == cab_ids[link.previous_trip]
        for link in links_df.collect()
    )
    assert correct_links >= 0.85 * 300 * 14
    fleet_df = shifts.estimate_fleet_size(
        shifts.build_shifts_from_links(numbered_df, links_df)
    )
    assert sum(column(fleet_df, "peak_cabs")) == pytest.approx(300, rel=0.03)


def test_tariff_is_recovered_unless_distance_and_duration_are_collinear(spark):
    metered = [
        trip(
            seconds=60 * minutes,
            trip_distance=miles,
            fare_amount=2.5 + 2 * miles + minutes / 2,
        )
        for miles in range(1, 7)
        for minutes in range(5, 10)
    ]
    collinear = [
        trip(seconds=120 * n, trip_distance=n, rate_code_id=2) for n in range(1, 31)
    ]
    too_few = [trip(rate_code_id=3)] * 29
    assert to_multiset(
        tariff.fit_fare_tariff(make_df(spark, metered + collinear + too_few))
    ) == {
        (1, 30, 2.5, 2.0, 0.5, 0.0): 1,
        (2, 30, None, None, None, None): 1,
    }
