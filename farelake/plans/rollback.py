"""Roll back a bad load from the fact table, as if it had never been applied.

A load with future dates advances the watermark and blocks subsequent loads. Each load records its
starting watermark. All rows from the rolled-back load and later loads are dated after that
watermark, so a rollback deletes only those dates and then replays the later loads.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import exact
from farelake.plans.incremental import append_new_days
from farelake.sources.code_lists import CodeLists
from farelake.sources.store import Snapshot, Store, Transaction
from farelake.sources.tables import read_codes, read_each_load
from farelake.warehouse.fact import FACT_TABLE

DEFAULT_WITHDRAWN_LOAD = 5

_WATERMARKS_METADATA_KEY = "marks_met_by_load"


def get_load_watermarks(snapshot: Snapshot) -> dict[int, int]:
    """Return the starting watermark of each load in the fact table, in arrival order."""
    return dict(snapshot.notes.get(_WATERMARKS_METADATA_KEY, ()))


def append_load(
    txn: Transaction, load_no: int, staged_df: DataFrame, codes: CodeLists
) -> None:
    """Append a load's new dates and record its starting watermark so it can be rolled back."""
    watermarks = get_load_watermarks(txn)
    if load_no not in watermarks:
        watermarks[load_no] = append_new_days(txn, staged_df, codes)
        txn.notes[_WATERMARKS_METADATA_KEY] = list(watermarks.items())


def rollback_load(
    store: Store, load_no: int, loads: Mapping[int, DataFrame], codes: CodeLists
) -> Snapshot:
    """Roll back a load and replay the subsequent `loads` in a single commit.

    This is a no-op if the load is unknown or has already been rolled back.
    """
    with store.transaction() as txn:
        watermarks = list(get_load_watermarks(txn).items())
        for index, (applied_load_no, watermark) in enumerate(watermarks):
            if applied_load_no == load_no:
                _delete_after_watermark(txn, watermark)
                txn.notes[_WATERMARKS_METADATA_KEY] = watermarks[:index]
                for later_load_no, _ in watermarks[index + 1 :]:
                    append_load(txn, later_load_no, loads[later_load_no], codes)
    return txn


def _delete_after_watermark(txn: Transaction, watermark: int) -> None:
    """Delete fact rows dated after the watermark, folder by folder.

    Each load writes its own folders, so a folder is rewritten only if it has since been compacted.
    """
    boundary_partition = txn.partitioning(FACT_TABLE).of_date_id(watermark)
    txn.drop_partitions(
        FACT_TABLE, [p for p in txn.partitions(FACT_TABLE) if p > boundary_partition]
    )
    for folder in txn.folders(FACT_TABLE, [boundary_partition]):
        folder_df = txn.read_folders(FACT_TABLE, [folder])
        min_date_id, max_date_id = folder_df.agg(
            F.min("pickup_date_id"), F.max("pickup_date_id")
        ).first()
        if max_date_id > watermark:
            txn.drop_folder(FACT_TABLE, folder)
            if min_date_id <= watermark:
                txn.append(
                    FACT_TABLE, folder_df.filter(F.col("pickup_date_id") <= watermark)
                )


def build_rollback_report(before: Snapshot, after: Snapshot, load_no: int) -> DataFrame:
    """Count rows per pickup date before and after a rollback, and those removed and recovered.

    All rows for a date come from one load, so the rolled-back load owns either all or none of them.
    """
    watermarks = get_load_watermarks(before)
    next_watermarks = dict(
        zip(watermarks, [*list(watermarks.values())[1:], 2**31 - 1], strict=True)
    )
    load_date_range = watermarks.get(load_no, 0) + 1, next_watermarks.get(load_no, 0)
    is_rolled_back = F.col("pickup_date_id").between(*load_date_range)
    before_df, after_df = (
        snapshot.read(FACT_TABLE).withColumn("is_now", F.lit(snapshot is after))
        for snapshot in (before, after)
    )
    return (
        before_df.union(after_df)
        .groupBy("pickup_date_id")
        .agg(
            F.expr("count_if(not is_now) as rows_before"),
            F.count_if(~F.col("is_now") & is_rolled_back).alias("removed_rows"),
            F.expr("count_if(is_now) as rows_after"),
            exact.total("total_amount", "is_now").alias("revenue_after"),
        )
        .selectExpr(
            "pickup_date_id",
            "rows_before",
            "removed_rows",
            "rows_after - rows_before + removed_rows as recovered_rows",
            "rows_after",
            "revenue_after",
        )
    )


def run_load_rollback(
    spark: SparkSession, data_dir: str, load_no: int = DEFAULT_WITHDRAWN_LOAD
) -> DataFrame:
    """Append every load, roll one back and report the removed and recovered rows per day."""
    store = Store.temporary(spark, "warehouse")
    codes = read_codes(spark, data_dir)
    loads = read_each_load(spark, data_dir)
    for current_load_no, load_df in loads.items():
        with store.transaction() as txn:
            append_load(txn, current_load_no, load_df, codes)
    return build_rollback_report(
        store.snapshot(), rollback_load(store, load_no, loads, codes), load_no
    )
