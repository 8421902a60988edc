"""Build, refresh and test the stored star schema."""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelake.functions import exact
from farelake.operators.checks import Relations, run_checks
from farelake.operators.sizing import coalesce_if_small
from farelake.plans.incremental import append_new_days
from farelake.session import map_concurrently, run_concurrently
from farelake.sources.code_lists import CodeLists, read_code_csvs, write_code_csvs
from farelake.sources.records import create_dataframe
from farelake.sources.scratch import new_scratch_path
from farelake.sources.store import Period, Snapshot, Store, Transaction
from farelake.sources.tables import read_all_loads, read_codes, read_table
from farelake.warehouse.data_tests import WAREHOUSE_TESTS, evaluate_warehouse_tests
from farelake.warehouse.dimensions import dim_date, dim_time
from farelake.warehouse.fact import FACT_TABLE, keyed_trips, stg_trips

log = logging.getLogger(__name__)


class Verdict(NamedTuple):
    """Results of the data tests, one row per test."""

    results: list[Row]

    @property
    def failures(self) -> list[Row]:
        return [result for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failures


def register_views(staged: DataFrame) -> dict[str, DataFrame]:
    """Register `stg_trips` and `keyed_trips` as temporary views and return them."""
    views = {"stg_trips": stg_trips(staged), "keyed_trips": keyed_trips(staged)}
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def build_star(
    store: Store,
    staged: DataFrame,
    codes: CodeLists,
    full_refresh: bool = False,
    period: Period = "month",
) -> Snapshot:
    """Run `write_star_schema` and commit all of its tables atomically."""
    with store.transaction() as txn:
        write_star_schema(txn, staged, codes, full_refresh, period)
    return txn


def write_star_schema(
    txn: Transaction,
    staged: DataFrame,
    codes: CodeLists,
    full_refresh: bool = False,
    period: Period = "month",
) -> None:
    """Write the code list dimensions, then the date and time dimensions and the fact table.

    By default the load is incremental: only days after the fact table's high-water mark are
    appended, and the date dimension keeps its existing dates. `full_refresh` rebuilds everything.
    `period` sets the partition granularity of a new or fully refreshed fact table.
    """
    spark = txn.store.spark
    if full_refresh:
        txn.drop(FACT_TABLE)
        txn.drop("dim_date")
    dates_df = dim_date(staged, txn.read("dim_date") if "dim_date" in txn else None)
    map_concurrently(
        spark, lambda table: txn.replace(*table), codes.as_dimensions().items()
    )
    run_concurrently(
        spark,
        lambda: txn.replace("dim_date", dates_df),
        lambda: txn.replace("dim_time", dim_time(spark)),
        lambda: append_new_days(txn, staged, CodeLists(txn.read), period),
    )


def read_star_tables(warehouse: Snapshot) -> dict[str, DataFrame]:
    """Read the fact table and the five dimension tables."""
    return {name: warehouse.read(name) for name in WAREHOUSE_TESTS}


def check_star(warehouse: Snapshot) -> Verdict:
    """Run all data tests on the stored tables and log any failures. Nothing is rolled back."""
    tables = read_star_tables(warehouse)

    def run_table_tests(table: str) -> list[Row]:
        return run_checks(tables, {table: WAREHOUSE_TESTS[table]}).collect()

    results_by_table = map_concurrently(warehouse.store.spark, run_table_tests, tables)
    test_results = Verdict(
        [result for results in results_by_table for result in results]
    )
    for relation, test, column, violations, _ in test_results.failures:
        log.warning("%s.%s fails %s: %d violations", relation, column, test, violations)
    return test_results


def count_table_rows(relations: Relations) -> DataFrame:
    """Return each relation's row count, and its revenue if it has a `total_amount` column."""

    def summarize(name: str, df: DataFrame) -> DataFrame:
        revenue = (
            exact.total("total_amount") if "total_amount" in df.columns else F.lit(None)
        )
        return coalesce_if_small(df).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            revenue.cast(exact.SUM_TYPE).alias("sum_total_amount"),
        )

    return reduce(DataFrame.union, (summarize(*item) for item in relations.items()))


def build_from_folder(spark: SparkSession, data_dir: str) -> Snapshot:
    """Build a warehouse in the application's scratch space from the staged trips in `data_dir`."""
    staged_df = read_table(spark, data_dir, "staged_trips")
    return build_star(
        Store.temporary(spark, "warehouse"), staged_df, read_codes(spark, data_dir)
    )


def run_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the star schema from scratch, returning one row per table and view."""
    codes_dir = new_scratch_path(spark, "codes")
    write_code_csvs(read_codes(spark, data_dir), codes_dir)
    staged_df = read_table(spark, data_dir, "staged_trips")
    views = register_views(staged_df)
    store = Store.temporary(spark, "warehouse")
    warehouse = build_star(store, staged_df, read_code_csvs(spark, codes_dir))
    test_results, row_counts = run_concurrently(
        spark,
        lambda: check_star(warehouse),
        lambda: count_table_rows(views | read_star_tables(warehouse))
        .drop("sum_total_amount")
        .collect(),
    )
    summary_rows = [
        (
            name,
            "view" if name in views else "table",
            row_count,
            sum(result.relation_name == name for result in test_results.results),
            sum(result.relation_name == name for result in test_results.failures),
        )
        for name, row_count in row_counts
    ]
    schema = "relation_name string, kind string, row_count bigint, tests_run int, tests_failed int"
    return create_dataframe(spark, summary_rows, schema)


def run_warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse and return the result of each data test."""
    return evaluate_warehouse_tests(
        read_star_tables(build_from_folder(spark, data_dir))
    )


def run_warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from staged trips, fully refresh it from all loads and count its rows."""
    store = build_from_folder(spark, data_dir).store
    staged_df = read_all_loads(spark, data_dir).drop("load_no")
    snapshot = build_star(
        store, staged_df, read_codes(spark, data_dir), full_refresh=True
    )
    rebuilt_tables = {
        name: snapshot.read(name) for name in (FACT_TABLE, "dim_date", "dim_time")
    }
    return count_table_rows({"staging": staged_df, **rebuilt_tables})
