"""Tests for reports and audits against hand-calculated results for small boundary cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from farelake.analytics import reports
from farelake.analytics.demand import trips_in_progress
from farelake.analytics.effects import revenue_change_drivers
from farelake.geo.cells import next_pickup_wait
from farelake.geo.routes import shareable_trips
from farelake.geo.traffic import split_trips_by_cell, cell_traffic_speeds
from farelake.plans.merge import build_trip_version_history
from farelake.quality.loads import count_missed_late_rows, compute_load_drift
from farelake.schema import LOAD_SCHEMA
from farelake.warehouse.dimensions import dim_date, dim_time
from farelake.warehouse.fact import fact_trips
from farelake.warehouse.rules import with_rule_results
from tests.builders import make_df, generate_city_trips, trip
from tests.comparison import to_multiset

# A Sunday at 07:00, two Mondays at 06:59:59 and 19:59:59, and a Friday at 20:00.
WEEK_TRIPS = [
    trip(
        "2016-01-17 07:00",
        600,
        payment_type=2,
        vendor_id=2,
        tip_amount=4,
        total_amount=10.01,
    ),
    trip(
        "2016-01-18 06:59:59", 10799, payment_type=2, tip_amount=None, total_amount=20.5
    ),
    trip("2016-01-11 19:59:59", 1200, payment_type=2, tip_amount=1, total_amount=10.01),
    trip("2016-01-15 20:00", 10800, vendor_id=None, tip_amount=0, total_amount=None),
]

EXPECTED_REPORTS = {
    "revenue_by_hour": [
        "6|1|20.50|21",
        "7|1|10.01|10",
        "19|1|10.01|10",
        "20|1|None|None",
    ],
    "trend_by_weekday": [
        "1|Monday|False|2|15.26|1.00",
        "5|Friday|False|1|None|0.00",
        "7|Sunday|True|1|10.01|4.00",
    ],
    "payment_distribution": [
        "Cash|3|75.00|13.51|2.50",
        "Credit card|1|25.00|None|0.00",
    ],
    "tip_by_vendor": [
        "VeriFone Inc (VTS)|1|4.00|2.00|10.01|39.96",
        "Creative Mobile Technologies (CMT)|2|1.00|2.00|15.26|6.56",
    ],
    "rush_hour_impact": [
        "True|2|2.00|15.00|0.133|10.01",
        "False|1|2.00|179.98|0.011|20.50",
    ],
}


def make_loads_df(spark, *trips_by_load: list[dict]):
    rows = (
        {"load_no": n} | row for n, trips in enumerate(trips_by_load) for row in trips
    )
    return make_df(spark, rows, LOAD_SCHEMA)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_standard_report_returns_expected_rows_in_order(spark, codes, name):
    staged_df = make_df(spark, WEEK_TRIPS)
    dims = codes.as_dimensions() | {
        "dim_date": dim_date(staged_df),
        "dim_time": dim_time(spark),
    }
    report_df = reports.build_standard_report(
        name, reports.trip_measures(fact_trips(staged_df, codes)), dims
    )
    assert ["|".join(map(str, row)) for row in report_df.collect()] == EXPECTED_REPORTS[
        name
    ]


def test_trips_are_shareable_up_to_300_seconds_apart_and_four_passengers(spark):
    trips = [
        *(trip("2016-01-01 23:57", passenger_count=3), trip("2016-01-02 00:02")),
        *(trip("2016-01-03 12:00"), trip("2016-01-03 12:05:01")),
        *(trip("2016-01-04", passenger_count=3), trip("2016-01-04", passenger_count=2)),
        *(
            trip("2016-01-05"),
            trip("2016-01-05"),
            trip("2016-01-05", end=(-73.9800001, 40.72)),
        ),
    ]
    expected = [(1, 1, 2), (1, 1, 2), (2, 0, 0), (2, 0, 0), (3, 2, 4)]
    result_df = (
        shareable_trips(make_df(spark, trips))
        .orderBy("pickup_date")
        .drop("pickup_date")
    )
    assert result_df.collect() == expected


def test_next_pickup_must_be_strictly_after_dropoff_and_within_one_hour(spark):
    def make_trips_at(location, dropoff_time, *pickup_times):
        inbound_trip = trip(
            dropoff_time, 0, end=location, tpep_pickup_datetime=datetime(2016, 1, 1)
        )
        return [
            inbound_trip,
            *(trip(pickup_time, start=location) for pickup_time in pickup_times),
        ]

    trips = make_trips_at(
        (-74.1, 40.6), "2016-01-02 23:30", "2016-01-02 23:30", "2016-01-03 00:30"
    )
    trips += make_trips_at((-74.2, 40.6), "2016-01-02 12:00", "2016-01-02 13:00:01")
    result_df = next_pickup_wait(make_df(spark, trips)).filter("cell_y = 4060")
    assert to_multiset(result_df) == {
        (-7410, 4060, 1, 1, 3600.0): 1,
        (-7420, 4060, 1, 0, None): 1,
    }


def test_trips_in_progress_includes_pickup_time_and_excludes_dropoff_time(spark):
    trips = [
        trip("2016-01-31 23:59:00", 120, passenger_count=2),
        trip("2016-01-31 23:59:01", 120),
        trip("2016-01-15 12:00:01", 59),
    ]
    assert trips_in_progress(make_df(spark, trips)).orderBy("at_minute").collect() == [
        (datetime(2016, 1, 31, 23, 59), 1, 2),
        (datetime(2016, 2, 1, 0, 0), 2, 3),
        (datetime(2016, 2, 1, 0, 1), 1, 1),
    ]


def test_load_drift_is_kolmogorov_smirnov_statistic(spark, codes):
    baseline_trips = [trip(fare_amount=fare) for fare in (1, 2, 3, 4)]
    new_trips = [trip(fare_amount=fare, tip_amount=None) for fare in (4, 6)]
    loads_df = make_loads_df(
        spark, baseline_trips, [*new_trips, trip(passenger_count=0)]
    )
    assert compute_load_drift(with_rule_results(loads_df, codes)).orderBy(
        "measure"
    ).collect() == [
        (1, "fare_amount", 2, 5.0, 2.5, 0.75),
        (1, "tip_amount", 0, None, pytest.approx(2.2), None),
        (1, "total_amount", 2, 12.0, 12.0, 0.0),
        (1, "trip_distance", 2, 2.0, 2.0, 0.0),
    ]


def test_skipped_row_counts_as_missed_only_if_never_appended(spark):
    loaded = trip("2016-01-10")
    late = trip("2016-01-10 23:59:59", total_amount=7)
    loads_df = make_loads_df(
        spark, [loaded], [loaded, late, late, trip("2016-01-11")], [trip("2016-01-08")]
    )
    assert count_missed_late_rows(loads_df).orderBy("load_no").collect() == [
        (1, date(2016, 1, 10), 0, 3, 2, 14),
        (2, date(2016, 1, 8), 3, 1, 1, 12),
    ]


def test_history_adds_version_for_every_change_including_reverts(spark):
    original, updated = trip(), trip(total_amount=15)
    loads_df = make_loads_df(
        spark, [original], [original], [updated, trip(total_amount=None)], [original]
    )
    history_df = build_trip_version_history(loads_df).orderBy("version_no")
    assert history_df.select(
        "version_no", "total_amount", "from_load", "to_load"
    ).collect() == [
        (1, 12, 0, 2),
        (2, 15, 2, 3),
        (3, 12, 3, None),
    ]


def test_volume_mix_and_price_effects_sum_to_revenue_change_across_year_boundary(spark):
    trips = [trip("2015-12-31", total_amount=amount) for amount in (10, 10.01)]
    trips += [
        trip("2016-01-01", total_amount=20),
        *[trip("2016-01-01", rate_code_id=2)] * 2,
    ]
    trips += [trip("2016-01-02", total_amount=None), trip("2016-03-01")]
    result_df = revenue_change_drivers(make_df(spark, trips)).drop("cell_x", "cell_y")
    assert [
        "|".join(map(str, row)) for row in result_df.orderBy("rate_code_id").collect()
    ] == [
        "201601|1|2|1|20.01|20.00|10.01|-20.02|10.00",
        "201601|2|0|2|0.00|24.00|0.00|24.00|0.00",
    ]


@pytest.mark.parametrize(
    ("start", "end", "shares"),
    [
        ((-74.0, 40.72), (-73.98, 40.7), {(-7400, 4071): 0.5, (-7399, 4070): 0.5}),
        (
            (-74.0, 40.705),
            (-74.0, 40.685),
            {(-7400, 4070): 0.25, (-7400, 4069): 0.5, (-7400, 4068): 0.25},
        ),
        ((-74.0, 40.7), (-74.005, 40.7), {(-7401, 4070): 1}),
        ((-74.0, 40.7), (-74.0, 40.7), {(-7400, 4070): 1}),
        (
            (-73.995, 40.7075),
            (-73.985, 40.7175),
            {(-7400, 4070): 0.25, (-7400, 4071): 0.25, (-7399, 4071): 0.5},
        ),
    ],
    ids=[
        "through corners",
        "along a line",
        "from a line",
        "standing",
        "across two lines",
    ],
)
def test_trip_is_split_proportionally_across_traversed_cells(spark, start, end, shares):
    segments = split_trips_by_cell(
        make_df(spark, [trip(start=start, end=end)])
    ).collect()
    assert {(row.cell_x, row.cell_y): row.share for row in segments} == shares


def test_cell_miles_sum_to_distance_of_trips_with_valid_duration(spark):
    trips = [*generate_city_trips(300), trip(start=(-73.7, 40.5), end=(-74.3, 40.9))]
    cells = cell_traffic_speeds(make_df(spark, [*trips, trip(seconds=10800)])).collect()
    expected_miles = sum((row["trip_distance"] for row in trips), Decimal(0))
    assert sum(cell.miles for cell in cells) == pytest.approx(float(expected_miles))
    assert all(
        cell.mph == pytest.approx(60 * cell.miles / cell.minutes) for cell in cells
    )
