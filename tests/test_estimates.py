"""Tests comparing sketch and sample estimates with exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from farelake.analytics import estimates
from farelake.operators import sampling
from farelake.schema import PICKUP
from tests.comparison import to_multiset, running

QUERIES = (
    estimates.run_approx_distinct_routes,
    estimates.run_approx_duration_percentiles,
    estimates.run_approx_heavy_routes,
    estimates.run_stratified_trip_sample,
)


@pytest.fixture(scope="module")
def result_of(spark, city):
    with running(spark, QUERIES, city.folder) as await_result:
        yield lambda query: await_result(query).to_pandas()


@pytest.fixture
def scattered_trips(spark):
    """Return 60,000 trips over two days, each on a distinct route, to exceed sketch capacity."""
    return spark.range(60_000).selectExpr(
        f"timestamp_ntz'2016-01-31' + make_dt_interval(int(id % 2)) as {PICKUP}",
        "-74.3 + id % 50 * 0.01 as pickup_longitude",
        "40.5 + id div 50 % 40 * 0.01 as pickup_latitude",
        "-74.3 + id div 2000 * 0.01 as dropoff_longitude",
        "40.7 as dropoff_latitude",
    )


def test_approx_distinct_routes_are_within_tolerance_for_every_period(city, result_of):
    actual = result_of(estimates.run_approx_distinct_routes).set_index("period")
    routes = zip(city.blocks("pickup"), city.blocks("dropoff"), strict=True)
    days = city.trips.pickup_date.astype(str)
    day_routes = zip(days, routes, strict=True)
    period_routes = [
        (period, route) for day, route in day_routes for period in (day, day[:7], "all")
    ]
    assert actual.trip_count.to_dict() == Counter(period for period, _ in period_routes)
    for period, exact_count in Counter(
        period for period, _ in set(period_routes)
    ).items():
        assert actual.approx_routes[period] == pytest.approx(
            exact_count, rel=0.05, abs=2
        )


def test_duplicates_do_not_change_saturated_sketch_estimates(scattered_trips):
    def estimate_routes(trips_df) -> dict:
        periods_df = estimates.approx_distinct_routes(
            estimates.daily_route_sketches(trips_df)
        )
        return dict(periods_df.select("period", "approx_routes").collect())

    baseline = estimate_routes(scattered_trips)
    assert baseline["all"] == pytest.approx(60_000, rel=0.05)
    assert baseline["2016-02"] == pytest.approx(30_000, rel=0.05)
    assert (
        estimate_routes(scattered_trips.union(scattered_trips).repartition(3))
        == baseline
    )


def test_duration_percentiles_are_observed_values_within_rank_error(city, result_of):
    actual = result_of(estimates.run_approx_duration_percentiles)
    groups = city.trips.groupby(["day_of_week", "hour_of_day"]).seconds
    assert len(actual) == groups.ngroups
    for day, hour, trip_count, *values in actual.itertuples(index=False):
        durations = groups.get_group((day, hour)).to_numpy()
        assert trip_count == len(durations) and values == sorted(values)
        for percentile, value in zip((50, 90, 99), values, strict=True):
            assert value in durations
            assert (durations < value).sum() <= trip_count * (
                percentile + 0.5
            ) / 100 + 1
            assert (durations <= value).sum() >= trip_count * (
                percentile - 0.5
            ) / 100 - 1


def test_heavy_hitters_include_frequent_routes_and_exclude_rare_routes(city, result_of):
    actual = result_of(estimates.run_approx_heavy_routes)
    total = len(city.trips)
    exact_counts = Counter(
        a + b for a, b in zip(city.cells("pickup"), city.cells("dropoff"), strict=True)
    )
    approx_counts = {
        row[:4]: row.approx_trips for row in actual.itertuples(index=False)
    }
    assert set(actual.total_trips) == {total}
    assert set(approx_counts) >= {
        route for route, n in exact_counts.items() if n >= 0.002 * total
    }
    for route, estimate in approx_counts.items():
        assert exact_counts[route] >= 0.001 * total
        assert abs(estimate - exact_counts[route]) <= 0.0005 * total


def test_saturated_sketch_retains_heavy_hitter(scattered_trips):
    frequent_df = (
        scattered_trips.limit(1)
        .selectExpr("*", "explode(sequence(1, 125))")
        .drop("col")
    )
    (route,) = estimates.approx_heavy_routes(
        frequent_df.union(scattered_trips).coalesce(2)
    ).collect()
    assert route[:4] == (-7430, 4050, -7430, 4070)
    assert route.approx_trips == pytest.approx(126, abs=0.0005 * route.total_trips)


def test_stratified_sample_has_expected_size_and_mean_per_hour(city, result_of):
    actual = result_of(estimates.run_stratified_trip_sample)
    distances_by_hour = city.trips.trip_distance.astype(float).groupby(
        city.trips.hour_of_day
    )
    assert len(actual) == distances_by_hour.ngroups
    for hour, trip_count, sample_size, weight, estimate in actual.itertuples(
        index=False
    ):
        miles = distances_by_hour.get_group(hour).to_numpy()
        assert trip_count == len(miles)
        assert sample_size == min(trip_count, max(50, math.ceil(trip_count / 100)))
        assert weight == pytest.approx(trip_count / sample_size)
        tolerance = (
            6 * miles.std() / math.sqrt(sample_size) if sample_size < trip_count else 0
        )
        assert estimate == pytest.approx(miles.mean(), abs=tolerance + 1e-9)


def test_sampling_ignores_row_order_and_draws_duplicates_individually(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 300)
    df = spark.range(3000).selectExpr(
        "1 as stratum", "if(id < 1000, null, id) as value"
    )
    sample = to_multiset(sampling.sample_strata(df, "stratum", "600").select("value"))
    reordered_df = df.orderBy("value", ascending=False).repartition(3)
    assert (
        to_multiset(
            sampling.sample_strata(reordered_df, "stratum", "600").select("value")
        )
        == sample
    )
    assert sample.total() == 600
    assert sample.pop((None,)) == pytest.approx(200, abs=4 * np.sqrt(600 * 2 / 9))
    assert set(sample.values()) == {1}
