"""Test published outputs: fixed-path exports, table access by name and the open-data release."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from farelake.plans import exports, open_data
from farelake.plans.access import open_warehouse
from farelake.plans.build import build_star
from farelake.sources.files import FileSystem
from farelake.sources.fixed_paths import publish_at_fixed_paths
from farelake.sources.lease import AlreadyRunning, only_active_run
from farelake.sources.store import MissingTable, Store
from farelake.sources.tables import TABLE_SCHEMAS
from tests.builders import SimulatedCrash, make_df, trip
from tests.comparison import to_multiset, column


def test_export_paths_contain_only_latest_refresh(spark, store, codes, tmp_path):
    export_dir, paths = str(tmp_path / "exports"), []
    for trips in ([trip("2016-01-01 08:00")] * 3, [trip("2016-01-02 09:00")]):
        warehouse = build_star(store, make_df(spark, trips), codes, full_refresh=True)
        paths.append(exports.publish_exports(warehouse, export_dir))
    assert paths[0] == paths[1] and tuple(paths[0]) == exports.EXPORTS
    assert column(spark.read.parquet(paths[0]["trips_wide"]), "pickup_hour") == [9]
    (report_file,) = Path(paths[0]["revenue_by_hour"]).glob("*.json")
    assert json.loads(report_file.read_text())["hour_of_day"] == 9


def test_exports_tolerate_failed_interrupted_and_concurrent_refreshes(
    spark, tmp_path, monkeypatch
):
    def refresh(a_expr: str, b_expr: str) -> None:
        exprs = {"a": a_expr, "b": b_expr}
        writers = {
            name: spark.range(1).selectExpr(f"{x} as x").write
            for name, x in exprs.items()
        }
        publish_at_fixed_paths(spark, str(tmp_path), writers)

    def read_published() -> list:
        return [column(spark.read.parquet(str(tmp_path / name)), "x") for name in "ab"]

    def move_then_crash(fs, source, target):
        original_move(fs, source, target)
        raise SimulatedCrash

    refresh("1", "1")
    with pytest.raises(PySparkException):
        refresh("2", "int(raise_error('the disk is full'))")
    with only_active_run(Store(spark, str(tmp_path))), pytest.raises(AlreadyRunning):
        refresh("3", "3")
    assert read_published() == [[1], [1]]
    original_move = FileSystem.move
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "move", move_then_crash)
        refresh("4", "4")
    refresh("4", "4")
    assert read_published() == [[4], [4]]


def test_warehouse_views_are_pinned_to_one_snapshot_until_reopened(spark, store, codes):
    reader_session = spark.newSession()
    with pytest.raises(MissingTable, match="no warehouse"):
        open_warehouse(reader_session, store.root)
    query = "select date_id from fact_trips join dim_date on pickup_date_id = date_id"
    build_star(store, make_df(spark, [trip("2016-01-01")]), codes)
    open_warehouse(reader_session, store.root)
    build_star(store, make_df(spark, [trip("2016-02-02")]), codes, full_refresh=True)
    assert column(reader_session.sql(query), "date_id") == [20160101]
    open_warehouse(reader_session, store.root)
    assert column(reader_session.sql(query), "date_id") == [20160202]


def test_release_enforces_k_anonymity_and_omits_exact_times_and_coordinates(
    spark, store
):
    trips = [trip(f"2016-01-01 08:{minute:02}") for minute in range(5)]
    trips += [trip(f"2016-01-01 {hour}:30") for hour in range(10, 15)] + [
        trip("2016-01-02")
    ] * 4
    empty_zones_df = make_df(spark, [], TABLE_SCHEMAS["zone_shapes"])
    groups_df = open_data.release_trips(store, make_df(spark, trips), empty_zones_df)
    assert to_multiset(groups_df.select("level_no", "trip_count")) == {
        (1, 5): 1,
        (2, 5): 1,
        (4, 4): 1,
    }
    released_df = store.read(open_data.RELEASE_TABLE)
    assert not [
        name for name in released_df.columns if name.endswith(("itude", "datetime"))
    ]
    period_counts = to_multiset(released_df.selectExpr("string(period_start)"))
    assert period_counts == {("2016-01-01 08:00:00",): 5, ("2016-01-01 00:00:00",): 5}
