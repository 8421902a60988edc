"""Backfill a range of pickup dates in the fact table to include late-arriving trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import exact
from farelake.plans.incremental import append_new_days
from farelake.schema import TRIP_COLUMNS
from farelake.sources.code_lists import CodeLists
from farelake.sources.store import Store
from farelake.sources.tables import read_all_loads, read_codes, read_table
from farelake.warehouse.dimensions import dim_date
from farelake.warehouse.fact import (
    FACT_TABLE,
    to_fact_rows,
    picked_up_after,
    picked_up_on_or_after,
)
from farelake.warehouse.rules import valid_trips


def backfill_days(
    store: Store, source_df: DataFrame, codes: CodeLists, first_day: int, last_day: int
) -> None:
    """Overwrite a date range (yyyymmdd, inclusive) with its valid, deduplicated source rows.

    Only the partitions that overlap the range are rewritten. If the date dimension exists, it is
    extended to cover the new rows.
    """
    if first_day > last_day:
        raise ValueError(f"the range {first_day} to {last_day} is reversed")
    in_range_df = source_df.filter(
        picked_up_on_or_after(first_day) & ~picked_up_after(last_day)
    )
    valid_df = valid_trips(in_range_df.select(*TRIP_COLUMNS), codes)
    fact_df = to_fact_rows(valid_df.distinct())
    with store.transaction() as txn:
        partitioning = txn.partitioning(FACT_TABLE)
        affected_partitions = range(
            partitioning.of_date_id(first_day), partitioning.of_date_id(last_day) + 1
        )
        if partitioning.period == "month":
            is_outside_range = ~F.col("pickup_date_id").between(first_day, last_day)
            fact_df = fact_df.unionByName(
                txn.read(FACT_TABLE, affected_partitions).filter(is_outside_range)
            )
        txn.replace_partitions(FACT_TABLE, fact_df, affected_partitions)
        if "dim_date" in txn:
            txn.replace("dim_date", dim_date(valid_df, txn.read("dim_date")))


def compare_days(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the old and new row counts and new revenue for each day in the updated fact table."""
    return (
        before_df.selectExpr(
            "pickup_date_id", "false as is_after", "null as total_amount"
        )
        .union(after_df.selectExpr("pickup_date_id", "true", "total_amount"))
        .groupBy("pickup_date_id")
        .agg(
            F.expr("count_if(not is_after) as rows_before"),
            F.expr("count_if(is_after) as rows_after"),
            exact.total("total_amount").alias("revenue_after"),
        )
        .filter("rows_after > 0")
    )


def run_fact_day_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: int = 20160222,
    last_day: int = 20160303,
) -> DataFrame:
    """Build the fact table from staged trips, backfill it from all loads and compare by day."""
    store = Store.temporary(spark, "warehouse")
    codes = read_codes(spark, data_dir)
    with store.transaction() as txn:
        append_new_days(txn, read_table(spark, data_dir, "staged_trips"), codes, "day")
    backfill_days(store, read_all_loads(spark, data_dir), codes, first_day, last_day)
    return compare_days(txn.read(FACT_TABLE), store.read(FACT_TABLE))
