"""Merge corrections into keyed trip tables: each trip's current row and its version history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.operators.sizing import broadcast_if_small
from farelake.schema import PICKUP, TRIP_COLUMNS, TRIP_KEY, TRIP_KEY_BY_TIME
from farelake.sources.code_lists import CodeLists
from farelake.sources.store import Partitioning, Period, Snapshot, Store, Transaction
from farelake.sources.tables import read_all_loads, read_codes, read_each_load
from farelake.warehouse.rules import with_rule_results

SETTLED_TABLE = "settled_trips"
PENDING_TABLE = "pending_changes"
HISTORY_TABLE = "trip_versions"

# A partition is rewritten once its pending changes reach this fraction of its size.
REWRITE_THRESHOLD = 0.1

# Columns a correction updates. Deduplication within a load keeps the greatest row in this order.
PAYMENT_STATE_COLUMNS = ("total_amount", "tip_amount", "payment_type")
PRECEDENCE_COLUMNS = (*PAYMENT_STATE_COLUMNS, "passenger_count")
_OTHER_COLUMNS = tuple(
    name for name in TRIP_COLUMNS if name not in (*TRIP_KEY, *PRECEDENCE_COLUMNS)
)


def merge_load(
    store: Store,
    load_no: int,
    load_df: DataFrame,
    codes: CodeLists,
    period: Period = "month",
    rewrite_at_share: float = REWRITE_THRESHOLD,
) -> None:
    """Upsert trips that have a valid row in the load and delete those with only invalid rows.

    Every load has a few late rows for every old month, and rewriting those partitions each time
    would cost as much as a rebuild. Changes are buffered in a pending table until they reach
    `rewrite_at_share` of the partition's size; `read_current_trips` merges them on read, so they
    are visible immediately. Rows with a null in the trip key are ignored. `period` sets the
    partitioning only when the table is created.
    """
    trip_expr = (
        f"if(is_valid, struct({', '.join(PRECEDENCE_COLUMNS + _OTHER_COLUMNS)}), null)"
    )
    incoming_df = with_rule_results(load_df.dropna(subset=TRIP_KEY), codes).selectExpr(
        *TRIP_KEY, "true as is_new", f"{load_no:d} as load_no", f"{trip_expr} as trip"
    )
    with store.transaction() as txn:
        if SETTLED_TABLE in txn:
            pending_df = txn.read(PENDING_TABLE).withColumn("is_new", F.lit(False))
            changes_df = _deduplicate_changes(incoming_df.unionByName(pending_df))
            txn.replace(PENDING_TABLE, changes_df, txn.partitioning(SETTLED_TABLE))
            _flush_pending_changes(txn, rewrite_at_share)
        else:
            changes_df, partitioning = _deduplicate_changes(incoming_df), Partitioning(
                PICKUP, period
            )
            txn.create(PENDING_TABLE, changes_df, partitioning)
            txn.append(SETTLED_TABLE, _select_upserts(changes_df), partitioning)


def read_current_trips(snapshot: Snapshot) -> DataFrame:
    """Return each trip's current row and source `load_no`, with pending changes applied."""
    return _apply_changes(snapshot.read(SETTLED_TABLE), snapshot.read(PENDING_TABLE))


def _deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Keep the highest-precedence change per trip key. A null `trip` marks a delete."""
    deduplicated_df = changes_df.groupBy(*TRIP_KEY_BY_TIME).agg(
        F.expr("max(struct(is_new, load_no, trip)) as winner")
    )
    return deduplicated_df.select(*TRIP_KEY, "winner.load_no", "winner.trip")


def _flush_pending_changes(txn: Transaction, rewrite_at_share: float) -> None:
    """Merge pending changes into the partitions that have reached the rewrite threshold."""
    partitions_to_rewrite = [
        partition
        for partition in txn.partitions(PENDING_TABLE)
        if txn.size(PENDING_TABLE, partition)
        >= rewrite_at_share * txn.size(SETTLED_TABLE, partition)
    ]
    if partitions_to_rewrite:
        merged_df = _apply_changes(
            txn.read(SETTLED_TABLE, partitions_to_rewrite),
            txn.read(PENDING_TABLE, partitions_to_rewrite),
        )
        txn.replace_partitions(SETTLED_TABLE, merged_df, partitions_to_rewrite)
        txn.drop_partitions(PENDING_TABLE, partitions_to_rewrite)


def _apply_changes(trips_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply upserts and deletes, without shuffling trips if the changed keys can be broadcast."""
    changed_keys_df = broadcast_if_small(changes_df.select(*TRIP_KEY))
    unchanged_df = trips_df.join(changed_keys_df, list(TRIP_KEY_BY_TIME), "left_anti")
    return _select_upserts(changes_df).unionByName(unchanged_df)


def _select_upserts(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("trip is not null").select(*TRIP_KEY, "load_no", "trip.*")


def build_trip_version_history(loads_df: DataFrame) -> DataFrame:
    """Return one row per trip and payment version, valid from `from_load` until `to_load` (SCD2).

    Each load is first deduplicated to one state per trip, so a trip's window holds at most one row
    per load regardless of how many duplicates were delivered.
    """
    trip_window = Window.partitionBy(*TRIP_KEY_BY_TIME).orderBy("load_no")
    return (
        loads_df.dropna(subset=TRIP_KEY)
        .groupBy(*TRIP_KEY_BY_TIME, "load_no")
        .agg(F.max(F.struct(*PAYMENT_STATE_COLUMNS)).alias("state"))
        .withColumn("previous", F.lag("state").over(trip_window))
        .filter("not state <=> previous")
        .select(
            *TRIP_KEY,
            F.row_number().over(trip_window).alias("version_no"),
            "state.*",
            F.col("load_no").alias("from_load"),
            F.lead("load_no").over(trip_window).alias("to_load"),
        )
    )


def compute_revenue_restatements(history_df: DataFrame) -> DataFrame:
    """Return each pickup date's trip count and revenue as of every load that changed them."""
    opening_delta = "struct(from_load as load_no, 1 as trips, total_amount as amount)"
    closing_delta = "struct(to_load as load_no, -1 as trips, -total_amount as amount)"
    cumulative_window = "over (partition by pickup_date order by load_no)"
    return (
        history_df.withColumn("pickup_date", F.to_date(PICKUP))
        .selectExpr("pickup_date", f"inline(array({opening_delta}, {closing_delta}))")
        .filter("load_no is not null")
        .groupBy("pickup_date", "load_no")
        .agg(
            F.expr("sum(trips) as trips"), F.expr("coalesce(sum(amount), 0) as amount")
        )
        .selectExpr(
            "pickup_date",
            "load_no",
            f"sum(trips) {cumulative_window} as trip_count",
            f"cast(sum(amount) {cumulative_window} as decimal(20,2)) as revenue",
            "cast(amount as decimal(20,2)) as revenue_change",
        )
    )


def run_fact_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load in order into a new keyed table and return the current trips."""
    store = Store.temporary(spark, "merge")
    codes = read_codes(spark, data_dir)
    for load_no, load_df in read_each_load(spark, data_dir).items():
        merge_load(store, load_no, load_df, codes)
        store.discard_replaced()
    return read_current_trips(store.snapshot()).select(
        *TRIP_KEY, "load_no", *PRECEDENCE_COLUMNS
    )


def run_trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of all loads and return the stored result."""
    history_df = build_trip_version_history(read_all_loads(spark, data_dir))
    return Store.temporary(spark, "history").publish(HISTORY_TABLE, history_df)


def run_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how corrections and late-arriving trips changed daily revenue from load to load."""
    return compute_revenue_restatements(
        build_trip_version_history(read_all_loads(spark, data_dir))
    )
