"""Warehouse exports: the standard reports as JSON and a denormalized wide table for BI."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics.reports import (
    STANDARD_REPORTS,
    hourly_measures,
    build_standard_report,
)
from farelake.operators.checks import Relations
from farelake.operators.sizing import broadcast_if_small, coalesce_if_small
from farelake.plans.build import build_from_folder, build_star, read_star_tables
from farelake.session import map_concurrently
from farelake.sources.files import without_wildcards
from farelake.sources.fixed_paths import publish_at_fixed_paths
from farelake.sources.records import create_dataframe
from farelake.sources.scratch import materialize, new_scratch_path
from farelake.sources.store import Snapshot, Store
from farelake.sources.tables import read_codes, read_table
from farelake.warehouse.dimensions import dim_time, run_dim_date
from farelake.warehouse.fact import FACT_TABLE, run_fact_trips

WIDE_TABLE = "trips_wide"
EXPORTS = (WIDE_TABLE, *STANDARD_REPORTS)


def publish_exports(
    warehouse: Snapshot, folder: str, names: Collection[str] = EXPORTS
) -> dict[str, str]:
    """Overwrite the named exports at their fixed paths under `folder` and return the paths.

    The wide table is written as Parquet and each report as one sorted file of JSON records. All
    exports read the same snapshot, so they are isolated from concurrent loads.
    """
    writers = {}
    if WIDE_TABLE in names:
        writers[WIDE_TABLE] = trips_wide(read_star_tables(warehouse)).write.format(
            "parquet"
        )
    if report_names := [name for name in names if name != WIDE_TABLE]:
        for name, report_df in _build_reports(warehouse, report_names).items():
            writers[name] = report_df.write.format("json").option(
                "ignoreNullFields", False
            )
    return publish_at_fixed_paths(warehouse.store.spark, folder, writers)


def measure_exports(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each export directly from its path and return its name, row count and trip count."""

    def measure_export(name: str, path: str) -> DataFrame:
        if name == WIDE_TABLE:
            export_df = spark.read.parquet(without_wildcards(path)).selectExpr(
                "1L as trip_count"
            )
        else:
            export_df = spark.read.json(without_wildcards(path), "trip_count bigint")
        return export_df.selectExpr(
            f"'{name}'", "count(*)", "coalesce(sum(trip_count), 0)"
        )

    counts_df = reduce(
        DataFrame.union, (measure_export(*export) for export in paths.items())
    )
    return counts_df.toDF("export_name", "row_count", "trips_covered")


def refresh_dashboard(warehouse: Snapshot, output_store: Store) -> Snapshot:
    """Overwrite all five reports atomically, so clients never see a mix of two versions."""
    with output_store.transaction() as txn:

        def write_report(report: tuple[str, DataFrame]) -> None:
            txn.replace(*report, file_format="json")

        map_concurrently(
            output_store.spark,
            write_report,
            _build_reports(warehouse, STANDARD_REPORTS).items(),
        )
        txn.notes["warehouse_version"] = warehouse.version
    return txn


def _build_reports(warehouse: Snapshot, names: Collection[str]) -> dict[str, DataFrame]:
    """Build the named reports from one scan of the snapshot, each as a single sorted partition."""
    star_tables = read_star_tables(warehouse)
    measures_df = coalesce_if_small(
        materialize(hourly_measures(star_tables[FACT_TABLE]))
    )
    return {
        name: build_standard_report(name, measures_df, star_tables).coalesce(1)
        for name in names
    }


def trips_wide(star_tables: Relations) -> DataFrame:
    """Denormalize the fact table with pickup and dropoff date/time attributes and code names.

    Left joins on unique keys keep every trip exactly once, including trips with an unknown vendor.
    """
    wide_df = star_tables[FACT_TABLE]
    attribute_columns = []
    date_df = broadcast_if_small(star_tables["dim_date"])
    time_df = broadcast_if_small(star_tables["dim_time"])
    for role in ("pickup", "dropoff"):
        role_date_df = date_df.selectExpr(
            f"date_id as {role}_date_id",
            f"full_date as {role}_date",
            f"day_of_week as {role}_day_of_week",
        )
        role_time_df = time_df.selectExpr(
            f"time_id as {role}_time_id",
            f"hour as {role}_hour",
            f"is_rush_hour as {role}_is_rush_hour",
        )
        for dim_df in (role_date_df, role_time_df):
            join_key, *dim_columns = dim_df.columns
            wide_df = wide_df.join(dim_df, join_key, "left")
            attribute_columns = attribute_columns + dim_columns
    for name in ("dim_vendor", "dim_payment_type", "dim_rate_code"):
        join_key, *dim_columns = star_tables[name].columns
        wide_df = wide_df.join(broadcast_if_small(star_tables[name]), join_key, "left")
        attribute_columns += dim_columns
    return wide_df.select(*attribute_columns, "trip_distance", "total_amount")


def run_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, publish its reports and return each report's row and trip counts."""
    warehouse = build_from_folder(spark, data_dir)
    dashboard = refresh_dashboard(warehouse, Store.temporary(spark, "dashboard"))
    summary_dfs = (
        dashboard.read(name).selectExpr(
            f"'{name}' as report",
            "count(*) as report_rows",
            "coalesce(sum(trip_count), 0) as trips_covered",
        )
        for name in STANDARD_REPORTS
    )
    return reduce(DataFrame.union, summary_dfs)


def run_trips_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged trips as a wide table and return the stored result."""
    star_tables = {
        **read_codes(spark, data_dir).as_dimensions(),
        "dim_date": run_dim_date(spark, data_dir),
        "dim_time": dim_time(spark),
        FACT_TABLE: run_fact_trips(spark, data_dir),
    }
    return Store.temporary(spark, "export").publish(WIDE_TABLE, trips_wide(star_tables))


def run_publish_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the exports twice and return the counts at their fixed paths after each refresh."""
    store = Store.temporary(spark, "warehouse")
    folder = new_scratch_path(spark, "exports")
    codes = read_codes(spark, data_dir)
    report_rows = []
    for refresh_no, table in enumerate(("staged_trips", "trip_loads"), 1):
        staged_df = read_table(spark, data_dir, table).drop("load_no")
        paths = publish_exports(
            build_star(store, staged_df, codes, full_refresh=True), folder
        )
        for name, *counts in measure_exports(spark, paths).collect():
            report_rows.append(
                (refresh_no, name, paths[name].removeprefix(f"{folder}/"), *counts)
            )
    export_schema = (
        "export_name string, export_path string, row_count bigint, trips_covered bigint"
    )
    return create_dataframe(spark, report_rows, f"refresh_no int, {export_schema}")
