"""Tests for validation rules, dimensions, star schema builds and warehouse data tests."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from farelake.analytics.reports import (
    STANDARD_REPORTS,
    build_standard_report,
    trip_measures,
)
from farelake.operators import joins
from farelake.plans.build import build_star, check_star, read_star_tables
from farelake.plans.exports import refresh_dashboard
from farelake.plans.incremental import get_high_water_mark
from farelake.sources.code_lists import read_code_csvs, get_standard_codes
from farelake.sources.store import Store
from farelake.warehouse.data_tests import evaluate_warehouse_tests
from farelake.warehouse.dimensions import dim_time
from farelake.warehouse.fact import FACT_TABLE
from farelake.warehouse.rules import RULE_NAMES, valid_trips, with_rule_results
from tests.builders import (
    make_df,
    killed_at_commit,
    generate_city_trips,
    trip,
    write_csv,
)
from tests.comparison import to_multiset, column
from tests.odd_rows import EDGE_CASE_TRIPS

BOUNDARY_VALID_TRIPS = [
    trip(
        trip_distance=0.01,
        fare_amount=0.01,
        seconds=1,
        vendor_id=None,
        total_amount=None,
    ),
    trip(trip_distance=99.99, start=(-74.3, 40.9), end=(-73.7, 40.5), vendor_id=77),
    trip(rate_code_id=6, payment_type=6),
]
BOUNDARY_INVALID_TRIPS = {
    "distance": [trip(trip_distance=miles) for miles in (0, 100, None)],
    "fare": [trip(fare_amount=fare) for fare in (0, None)],
    "passengers": [trip(passenger_count=count) for count in (0, None)],
    "coordinates": [
        trip(start=(-74.3000001, 40.7)),
        trip(start=(-74, 40.9000001)),
        trip(end=(-73.6999999, 40.7)),
        trip(end=(-74, 40.4999999)),
        trip(end=(None, 40.7)),
    ],
    "time_order": [trip(seconds=0), trip(tpep_dropoff_datetime=None)],
    "rate_code": [trip(rate_code_id=code) for code in (99, None)],
    "payment_type": [trip(payment_type=code) for code in (7, None)],
}


@pytest.fixture(scope="module")
def warehouse(spark, codes, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    return build_star(
        store, make_df(spark, generate_city_trips(200) + EDGE_CASE_TRIPS), codes
    )


@pytest.mark.parametrize("literal_keys", [1000, 1], ids=["short lists", "long lists"])
def test_validation_rules_at_boundary_values(spark, monkeypatch, literal_keys):
    monkeypatch.setattr(joins, "MAX_LITERAL_KEYS", literal_keys)
    codes = get_standard_codes(spark)
    staged_df = make_df(
        spark, sum(BOUNDARY_INVALID_TRIPS.values(), BOUNDARY_VALID_TRIPS)
    )
    assert to_multiset(valid_trips(staged_df, codes)) == to_multiset(
        make_df(spark, BOUNDARY_VALID_TRIPS)
    )
    invalid_rows = with_rule_results(staged_df, codes).filter("not is_valid").collect()
    failed_rules = [
        [name for name in RULE_NAMES if not row[f"passes_{name}"]]
        for row in invalid_rows
    ]
    assert failed_rules == [
        [name] for name, trips in BOUNDARY_INVALID_TRIPS.items() for _ in trips
    ]


def test_dim_time_period_and_rush_hour_boundaries(spark):
    minutes = dim_time(spark).collect()
    assert [row[:3] for row in minutes] == [(n, *divmod(n, 60)) for n in range(1440)]

    def get_transitions(name: str) -> dict:
        return {
            n: row[name]
            for n, row in enumerate(minutes)
            if row[name] != minutes[n - 1][name]
        }

    assert get_transitions("is_rush_hour") == {
        420: True,
        600: False,
        960: True,
        1200: False,
    }
    assert get_transitions("time_period") == {
        300: "Sáng sớm",
        540: "Sáng",
        720: "Trưa",
        840: "Chiều",
        1080: "Tối",
        1320: "Đêm khuya",
    }


def test_malformed_code_raises_instead_of_being_dropped(spark, tmp_path):
    write_csv(
        tmp_path / "dim_vendor.csv", '7,"Kühn, Inc"', header="vendor_id,vendor_name"
    )
    write_csv(
        tmp_path / "dim_rate_code.csv", "one,Standard", header="rate_code_id,rate_name"
    )
    codes = read_code_csvs(spark, str(tmp_path))
    assert codes.vendors.collect() == [(7, "Kühn, Inc")]
    with pytest.raises(Py4JJavaError, match="dim_rate_code"):
        codes.rate_codes.collect()


def test_only_vendor_data_tests_fail_on_fresh_build(warehouse):
    summary = check_star(warehouse)
    assert len(summary.results) == 30 and not summary.passed
    assert sorted(failure[:4] for failure in summary.failures) == [
        (FACT_TABLE, "not_null", "vendor_id", 2),
        (FACT_TABLE, "relationships", "vendor_id", 1),
    ]


def test_every_data_test_fails_on_corrupted_tables(warehouse):
    corrupted_tables = {}
    for name, df in read_star_tables(warehouse).items():
        invalid_values = (None, -1) if name == FACT_TABLE else (None,)
        corrupted_tables[name] = df.union(df)
        for value in invalid_values:
            invalid_df = df.limit(1).select(
                *(F.lit(value).cast(dtype) for _, dtype in df.dtypes)
            )
            corrupted_tables[name] = corrupted_tables[name].union(invalid_df)
    results = evaluate_warehouse_tests(corrupted_tables).collect()
    assert len(results) == 30 and not any(result.passed for result in results)
    assert ("dim_time", "unique", "time_id", 1440, False) in results


def test_dashboard_export_preserves_report_rows_and_order(warehouse, store):
    refresh_dashboard(warehouse, store)
    snapshot = refresh_dashboard(warehouse, store)
    star = read_star_tables(warehouse)
    for name in STANDARD_REPORTS:
        (file,) = Path(*snapshot.folders(name)).glob("*.json")
        expected = build_standard_report(
            name, trip_measures(star[FACT_TABLE]), star
        ).collect()
        records = [
            json.loads(line, parse_float=Decimal)
            for line in file.read_text().splitlines()
        ]
        assert records == [row.asDict() for row in expected]


def test_incremental_build_appends_only_new_days_and_recovers_from_crash(
    spark, store, codes
):
    build_star(store, make_df(spark, [trip("2016-01-10"), trip("2016-01-31")]), codes)
    february_df = make_df(
        spark, [trip("2016-01-31 23:59:59"), trip("2016-02-01"), trip("2016-02-01")]
    )
    with killed_at_commit(store):
        build_star(store, february_df, codes)
    assert get_high_water_mark(store.snapshot()) == 20160131
    for _ in range(2):
        snapshot = build_star(store, february_df, codes)
        date_ids = column(snapshot.read(FACT_TABLE), "pickup_date_id")
        assert date_ids == [20160110, 20160131, 20160201, 20160201]
    assert check_star(snapshot).passed


def test_full_refresh_replaces_fact_and_dim_date_atomically(spark, store, codes):
    def read_date_ids() -> tuple[list, list]:
        fact_df = store.read(FACT_TABLE)
        dim_date_df = store.read("dim_date")
        return column(fact_df, "pickup_date_id"), column(dim_date_df, "date_id")

    build_star(store, make_df(spark, [trip("2016-03-01")]), codes)
    staged_df = make_df(spark, [trip("2016-01-01"), trip("2016-01-02", fare_amount=0)])
    with killed_at_commit(store):
        build_star(store, staged_df, codes, full_refresh=True)
    assert read_date_ids() == ([20160301], [20160301])
    build_star(store, staged_df, codes, full_refresh=True)
    assert read_date_ids() == ([20160101], [20160101, 20160102])
