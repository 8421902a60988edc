"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from farelake.analytics import listing, reports
from farelake.geo import cells, routes
from farelake.quality import files, loads, repeats
from farelake.schema import PICKUP
from farelake.sources.tables import read_table
from farelake.warehouse import data_tests, fact


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def folder(samples):
    return str(samples / "sf0.001")


def test_fact_table_pushes_down_filters_and_avoids_shuffle(spark, folder, plan_of):
    plan = plan_of(fact.run_fact_trips(spark, folder))
    assert "Exchange" not in plan
    for predicate in (
        "GreaterThanOrEqual(pickup_longitude,-74.3000000)",
        "In(payment_type",
    ):
        assert predicate in plan


def test_high_watermark_filter_is_pushed_down(spark, folder, plan_of):
    new_trips_df = read_table(spark, folder, "staged_trips").filter(
        fact.picked_up_after(20160229)
    )
    assert f"GreaterThanOrEqual({PICKUP},2016-03-01T00:00)" in plan_of(new_trips_df)


def get_pushed_pickup_bounds(plan: str) -> list[tuple[str, str]]:
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    return re.findall(rf"(Greater|Less)ThanOrEqual\({PICKUP},([-\d]+)T", pushed_filters)


def test_page_fetch_scans_only_its_date_range(spark, folder, plan_of):
    trips = listing.read_listed_trips(spark, folder)
    page = listing.list_trips(trips, listing.PageRequest(1, pickup_date_from=20160203))
    expected = [("Greater", "2016-02-03"), ("Less", "2016-02-03")]
    assert get_pushed_pickup_bounds(plan_of(page.items)) == expected


def test_scans_after_cursor_widen_in_bounded_steps(spark, folder, plan_of):
    trips = listing.read_listed_trips(spark, folder)
    first, second, *_ = listing.iter_scans_after_cursor(trips, listing.DEFAULT_CURSOR)
    bounds = get_pushed_pickup_bounds(plan_of(first)) + get_pushed_pickup_bounds(
        plan_of(second)
    )
    assert [day for _, day in bounds] == [
        "2016-01-31",
        "2016-01-31",
        "2016-02-01",
        "2016-02-16",
    ]


def test_report_uses_column_pruning_broadcast_join_and_partial_aggregation(
    spark, folder, plan_of
):
    plan = plan_of(reports.run_revenue_by_hour(spark, folder))
    (read_schema,) = re.findall("ReadSchema: .*", plan)
    assert "total_amount" in read_schema and "tip_amount" not in read_schema
    assert "BroadcastHashJoin" in plan and "partial_sum" in plan


def test_data_tests_share_one_scan_per_table(spark, folder, plan_of):
    plan = plan_of(data_tests.run_staging_tests(spark, folder))
    assert len(re.findall("ReadSchema: .*fare_amount", plan)) == 1
    assert "NestedLoop" not in plan


@pytest.mark.parametrize(
    "query",
    [
        routes.run_shareable_trips,
        cells.run_next_pickup_wait,
        repeats.run_near_duplicate_trips,
    ],
)
def test_related_trip_queries_avoid_self_joins(spark, folder, plan_of, query):
    assert "Join" not in plan_of(query(spark, folder))


@pytest.mark.parametrize(
    "query", [loads.run_load_change_diff, repeats.run_reversal_matching]
)
def test_records_are_joined_only_to_bloom_filter(spark, folder, plan_of, query):
    join_keys = re.findall(
        r"Right keys \[\d+\]: \[(\w+)", plan_of(query(spark, folder))
    )
    assert set(join_keys) == {"_word"}


def test_preview_limits_rows_per_file_before_shuffle(spark, folder, plan_of):
    assert "row_number(), 6, Partial" in plan_of(
        files.run_source_preview(spark, folder)
    )
