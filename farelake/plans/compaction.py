"""Compact the small files left by repeated appends into a few files per partition."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import exact
from farelake.operators.checksum import ReconciliationError
from farelake.plans.incremental import fact_partitioning
from farelake.session import map_concurrently
from farelake.sources.records import create_dataframe
from farelake.sources.store import ROWS_PER_FILE, Snapshot, Store
from farelake.sources.tables import read_codes, read_each_load
from farelake.warehouse.fact import FACT_TABLE, fact_trips

# Small tables use smaller files to spread work across the cluster's cores, down to this minimum.
MIN_ROWS_PER_FILE = 250_000

# SQL equivalent of `run_fact_compaction`, excluding the file counts; see `farelake.sql_text`.
MONTH_TOTALS_SQL = """
select pickup_date_id // 100 as pickup_month, count(*) as row_count,
    min(pickup_date_id) as first_date_id, max(pickup_date_id) as last_date_id,
    coalesce(sum(total_amount), 0) as revenue
from fact_rows
group by all
"""


class _Fingerprint(NamedTuple):
    rows: int
    hash_sum: int


def compact_table(
    store: Store, table: str, rows_per_file: int = ROWS_PER_FILE
) -> list[int]:
    """Compact the partitions that exceed their target file count, and return those partitions.

    Files are merged without a shuffle. The rewrite is committed only if each partition's row count
    and sum of row hashes are unchanged.
    """
    with store.transaction() as txn:
        file_counts = txn.file_counts(table)
        fingerprints = _fingerprint_partitions(
            txn, table, [part for part in file_counts if file_counts[part] > 1]
        )
        row_counts = {
            part: fingerprint.rows for part, fingerprint in fingerprints.items()
        }
        rows_per_core = (
            sum(row_counts.values()) / store.spark.sparkContext.defaultParallelism
        )
        target_rows_per_file = min(rows_per_file, max(rows_per_core, MIN_ROWS_PER_FILE))
        target_file_counts = {
            part: math.ceil(row_counts[part] / target_rows_per_file)
            for part in row_counts
        }
        fragmented = sorted(
            part
            for part in target_file_counts
            if file_counts[part] > target_file_counts[part]
        )

        def compact_partition(part: int) -> None:
            compacted_df = txn.read(table, [part]).coalesce(target_file_counts[part])
            txn.replace_partitions(table, compacted_df, [part])

        map_concurrently(store.spark, compact_partition, fragmented)
        if _fingerprint_partitions(txn, table, fragmented) != {
            part: fingerprints[part] for part in fragmented
        }:
            raise ReconciliationError("the compacted files differ from the old ones")
    return fragmented


def _fingerprint_partitions(
    snapshot: Snapshot, table: str, partitions: list[int]
) -> dict[int, _Fingerprint]:
    df = snapshot.read(table, partitions)
    partitioning = snapshot.partitioning(table)
    # Keep 20 bits of each hash so the sum can't overflow, even with trillions of identical rows.
    row_hash = F.shiftright(F.xxhash64(*df.columns), 44)
    by_partition = df.groupBy(
        partitioning.of_rows(df) if partitioning else F.lit(0).alias("whole")
    )
    partition_metrics = by_partition.agg(F.count("*"), F.sum(row_hash)).collect()
    return {part: _Fingerprint(*metrics) for part, *metrics in partition_metrics}


def run_fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load's valid trips to a new fact table, compact it and summarize it by month."""
    store = Store.temporary(spark, "warehouse")
    codes = read_codes(spark, data_dir)
    partitioning = fact_partitioning("month")
    loads = [
        fact_trips(load_df, codes)
        for load_df in read_each_load(spark, data_dir).values()
    ]
    with store.transaction() as txn:
        map_concurrently(
            spark, lambda df: txn.append(FACT_TABLE, df, partitioning), loads
        )
    files_before = store.snapshot().file_counts(FACT_TABLE)
    compact_table(store, FACT_TABLE)
    files_after = store.snapshot().file_counts(FACT_TABLE)
    file_counts_df = create_dataframe(
        spark,
        [(month, files_before[month], files_after[month]) for month in files_after],
        "pickup_month int, files_before int, files_after int",
    )
    fact_df = store.read(FACT_TABLE)
    monthly_totals_df = fact_df.groupBy(
        partitioning.of_rows(fact_df).alias("pickup_month")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("pickup_date_id").alias("first_date_id"),
        F.max("pickup_date_id").alias("last_date_id"),
        exact.total("total_amount").alias("revenue"),
    )
    return monthly_totals_df.join(file_counts_df, "pickup_month")
