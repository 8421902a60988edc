"""Financial close: deduplicate trips, apply reversals and build a gross-to-net revenue bridge.

Three kinds of rows are removed, in order. Exact duplicates (`copy`) match another row in every
column. Near duplicates (`resent`) have the same route and fare as a trip that started up to a
minute earlier. Reversed trips (`reversed`) are cancelled by a record with the negated total.
Exact duplicates are counted before any shuffle and never self-joined.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import clock, exact
from farelake.operators.checksum import ReconciliationError
from farelake.operators.sizing import broadcast_if_small
from farelake.operators.timelines import bucket_by_day_with_overlap
from farelake.quality.repeats import NEAR_DUPLICATE_KEY
from farelake.schema import PICKUP, TRIP_COLUMNS, TRIP_KEY_BY_TIME
from farelake.session import map_concurrently, run_concurrently
from farelake.sources.code_lists import CodeLists
from farelake.sources.scratch import materialize, release
from farelake.sources.store import Snapshot, Store
from farelake.sources.tables import read_codes, read_table
from farelake.warehouse.rules import valid_trips

NET_TABLE = "net_trips"
REMOVED_TABLE = "removed_trips"
MAX_RESEND_SECONDS = 60

_REMOVAL_REASONS = ("copy", "resent", "reversed")
_CHARGE_KEY = [*TRIP_KEY_BY_TIME, "total_amount"]


def close_books(store: Store, staged_df: DataFrame, codes: CodeLists) -> Snapshot:
    """Atomically overwrite the net and removed trip tables if they reconcile with the valid trips.

    Each removed record has a removal `reason` and the number of `trips` it represents.
    """
    gross_df = valid_trips(staged_df, codes)
    records_df = materialize(_with_reversals(_deduplicate_records(gross_df), staged_df))
    classified_df = _with_removal_reason(records_df)
    duplicate_overrides = {"trips": F.col("trips") - 1, "reason": F.lit("copy")}
    duplicates_df = records_df.filter("trips > 1").withColumns(duplicate_overrides)
    removed_df = classified_df.filter("reason is not null").withColumn(
        "trips", F.lit(1).cast("bigint")
    )
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            lambda: txn.replace(
                NET_TABLE, classified_df.filter("reason is null").select(*TRIP_COLUMNS)
            ),
            lambda: txn.replace(
                REMOVED_TABLE,
                removed_df.union(duplicates_df).select(
                    *TRIP_COLUMNS, "reason", "trips"
                ),
            ),
        )
        source_and_target = (
            gross_df.withColumn("trips", F.lit(1)),
            _read_net_and_removed_trips(txn),
        )
        totals = (
            df.selectExpr("sum(trips)", "sum(trips * total_amount)")
            for df in source_and_target
        )
        expected, actual = map_concurrently(
            store.spark, lambda df: tuple(df.first()), totals
        )
        if actual != expected:
            raise ReconciliationError(
                f"stored trips and revenue are {actual}, not {expected}"
            )
    release(records_df)
    return txn


def _deduplicate_records(trips_df: DataFrame) -> DataFrame:
    """Collapse exact duplicates into a `trips` count and flag near duplicates as `is_resent`."""
    deduplicated_df = trips_df.groupBy(*TRIP_COLUMNS).agg(F.count("*").alias("trips"))
    events_df = deduplicated_df.withColumn("second", clock.to_seconds(PICKUP))
    key_window = Window.partitionBy(*NEAR_DUPLICATE_KEY[::-1], "day").orderBy("second")
    preceding_count = F.count("*").over(
        key_window.rangeBetween(-MAX_RESEND_SECONDS, -1)
    )
    return (
        bucket_by_day_with_overlap(events_df, MAX_RESEND_SECONDS, 0)
        .withColumn("is_resent", preceding_count > 0)
        .filter("is_own")
        .select(*deduplicated_df.columns, "is_resent")
    )


def _with_reversals(records_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Add the number of `reversals` matching each record's trip key and total, or null if none."""
    reversals_df = (
        staged_df.filter("total_amount < 0")
        .withColumn("total_amount", -F.col("total_amount"))
        .groupBy(*_CHARGE_KEY)
        .agg(F.count("*").alias("reversals"))
    )
    return records_df.join(
        broadcast_if_small(materialize(reversals_df)), _CHARGE_KEY, "left"
    )


def _with_removal_reason(records_df: DataFrame) -> DataFrame:
    """Add the removal `reason`, null for retained records. Only reversal candidates are ranked."""
    is_candidate = F.expr("reversals is not null and not is_resent")
    row_number = F.row_number().over(
        Window.partitionBy(*_CHARGE_KEY).orderBy(*TRIP_COLUMNS)
    )
    reversal_reason = F.when(row_number <= F.col("reversals"), "reversed")
    non_candidates_df = records_df.filter(~is_candidate).withColumn(
        "reason", F.when(F.col("is_resent"), "resent")
    )
    return non_candidates_df.union(
        records_df.filter(is_candidate).withColumn("reason", reversal_reason)
    )


def _read_net_and_removed_trips(snapshot: Snapshot) -> DataFrame:
    net_df = snapshot.read(NET_TABLE).selectExpr("*", "'net' as reason", "1L as trips")
    return net_df.unionByName(snapshot.read(REMOVED_TABLE))


def build_revenue_bridge(snapshot: Snapshot) -> DataFrame:
    """Aggregate gross, removed and net trip counts and revenue by pickup date and vendor."""
    step_conditions = {"gross": "true"} | {
        name: f"reason = '{name}'" for name in (*_REMOVAL_REASONS, "net")
    }
    agg_exprs = (
        expr
        for name, condition in step_conditions.items()
        for expr in (
            F.expr(f"sum(if({condition}, trips, 0)) as {name}_trips"),
            exact.grand_total("trips * total_amount", condition).alias(
                f"{name}_revenue"
            ),
        )
    )
    pickup_date = F.to_date(PICKUP).alias("pickup_date")
    return (
        _read_net_and_removed_trips(snapshot)
        .groupBy(pickup_date, "vendor_id")
        .agg(*agg_exprs)
    )


def run_net_revenue_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per vendor, from gross to net of duplicates, resends and reversals."""
    staged_df = read_table(spark, data_dir, "staged_trips")
    snapshot = close_books(
        Store.temporary(spark, "books"), staged_df, read_codes(spark, data_dir)
    )
    return build_revenue_bridge(snapshot)
