"""Incremental fact table loads using the latest pickup date as a high-water mark.

This is cheap and idempotent, but it skips late-arriving trips, and a single future-dated trip
blocks all earlier dates from loading. `quality.loads.count_missed_late_rows` counts the missed rows
and `plans.backfill` recovers them.
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import exact
from farelake.sources.code_lists import CodeLists
from farelake.sources.records import create_dataframe
from farelake.sources.store import Partitioning, Period, Snapshot, Store, Transaction
from farelake.sources.tables import read_all_loads, read_codes, read_each_load
from farelake.warehouse.fact import FACT_TABLE, fact_trips, picked_up_after
from farelake.warehouse.rules import with_rule_results


def fact_partitioning(period: Period = "month") -> Partitioning:
    """Return the fact table's partitioning by pickup date.

    Monthly partitions append without a shuffle; daily ones let a backfill skip unaffected days.
    """
    return Partitioning("pickup_date_id", period)


def read_fact_days(
    snapshot: Snapshot, start_date_id: int | None, end_date_id: int | None
) -> DataFrame:
    """Read the fact partitions that overlap an inclusive pickup date range; `None` is unbounded."""
    partitioning, partitions = snapshot.partitioning(FACT_TABLE), snapshot.partitions(
        FACT_TABLE
    )
    if start_date_id is not None:
        partitions = [
            p for p in partitions if p >= partitioning.of_date_id(start_date_id)
        ]
    if end_date_id is not None:
        partitions = [
            p for p in partitions if p <= partitioning.of_date_id(end_date_id)
        ]
    return snapshot.read(FACT_TABLE, partitions)


def get_high_water_mark(snapshot: Snapshot) -> int:
    """Return the latest loaded pickup date as yyyymmdd, or 0. Reads only the last partition."""
    last_partition = (
        snapshot.partitions(FACT_TABLE)[-1:] if FACT_TABLE in snapshot else []
    )
    return (
        snapshot.read(FACT_TABLE, last_partition)
        .agg(F.max("pickup_date_id"))
        .first()[0]
        if last_partition
        else 0
    )


def append_new_days(
    txn: Transaction, staged_df: DataFrame, codes: CodeLists, period: Period = "month"
) -> int:
    """Append valid trips dated after the watermark and return the watermark used.

    The first load creates the fact table.
    """
    watermark = get_high_water_mark(txn)
    new_facts_df = fact_trips(
        staged_df.filter(picked_up_after(watermark)) if watermark else staged_df, codes
    )
    txn.append(FACT_TABLE, new_facts_df, fact_partitioning(period))
    return watermark


def run_fact_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load in order to a new fact table and return one row of metrics per load."""
    store = Store.temporary(spark, "warehouse")
    codes = read_codes(spark, data_dir)
    watermarks, snapshot_dfs = {}, []
    for load_no, load_df in read_each_load(spark, data_dir).items():
        with store.transaction() as txn:
            watermarks[load_no] = append_new_days(txn, load_df, codes)
        snapshot_dfs.append(
            store.read(FACT_TABLE).selectExpr(f"{load_no} as load_no", "total_amount")
        )

    # Load 0 has no watermark and skips nothing, so only the later loads are revalidated.
    validated_df = with_rule_results(read_all_loads(spark, data_dir), codes).selectExpr(
        "load_no", "load_no > 0 and is_valid as is_valid"
    )
    staged_stats = _aggregate_by_load(validated_df, F.count_if("is_valid"))
    fact_stats = _aggregate_by_load(
        reduce(DataFrame.union, snapshot_dfs), exact.total("total_amount")
    )
    report_rows, previous_count = [], 0
    for load_no, watermark in watermarks.items():
        staged_count, valid_count = staged_stats.get(load_no, (0, 0))
        fact_count, fact_amount = fact_stats.get(load_no, (0, Decimal(0)))
        appended_count = fact_count - previous_count
        previous_count = fact_count
        skipped_count = valid_count - appended_count if watermark else 0
        report_rows.append(
            (
                load_no,
                watermark,
                staged_count,
                appended_count,
                skipped_count,
                fact_count,
                fact_amount,
            )
        )
    return create_dataframe(
        spark,
        report_rows,
        "load_no int, mark_before int, staged_rows bigint, appended_rows bigint,"
        f" skipped_rows bigint, fact_rows bigint, fact_total_amount {exact.SUM_TYPE}",
    )


def _aggregate_by_load(df: DataFrame, agg_expr: Column) -> dict[int, tuple]:
    """Return the row count and the value of `agg_expr` for each load number."""
    return {
        row[0]: row[1:]
        for row in df.groupBy("load_no").agg(F.count("*"), agg_expr).collect()
    }
