"""Audits of the feed over time: outages, drift, changed records and late-arriving rows.

`loads_df` holds trip records with a `load_no` column. The staged trips are load 0.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import clock, exact
from farelake.operators.joins import is_in_keys, prefilter_by_keys
from farelake.operators.ordering import with_running_sums
from farelake.operators.sizing import broadcast_if_small
from farelake.schema import PICKUP, TRIP_COLUMNS, TRIP_KEY
from farelake.sources.records import create_dataframe
from farelake.sources.scratch import materialize, materialize_with_metrics
from farelake.sources.tables import read_all_loads, read_codes, read_table
from farelake.warehouse.rules import valid_trips, with_rule_results

DRIFT_MEASURES = ("trip_distance", "fare_amount", "tip_amount", "total_amount")


def find_vendor_feed_gaps(
    staged_df: DataFrame, vendors_df: DataFrame, max_gap_seconds: int = clock.HOUR
) -> DataFrame:
    """Find periods longer than `max_gap_seconds` in which a known vendor has no pickups.

    `other_vendor_trips` distinguishes an outage from low demand. Pickups are pre-aggregated per
    second, so all later steps scale with the time range rather than the number of trips.
    """
    pickups_df = materialize(
        staged_df.filter(is_in_keys("vendor_id", vendors_df.select("vendor_id")))
        .dropna(subset=PICKUP)
        .groupBy("vendor_id", PICKUP)
        .count()
        .select("vendor_id", clock.to_seconds(PICKUP).alias("second"), "count")
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("latest")
    gaps_df = (
        pickups_df.groupBy("vendor_id", F.expr(f"second div {max_gap_seconds}"))
        .agg(F.min("second").alias("resumed"), F.max("second").alias("latest"))
        .withColumn("paused", F.lag("latest").over(vendor_window))
        .filter(f"resumed - paused > {max_gap_seconds}")
    )
    gap_days_df = gaps_df.selectExpr(
        "*",
        f"explode(sequence(paused div {clock.DAY}, resumed div {clock.DAY})) as day",
    )
    is_within_gap = F.expr(
        f"day = second div {clock.DAY} and second > paused and second < resumed"
    )
    return (
        gap_days_df.join(pickups_df.drop("vendor_id"), is_within_gap, "left")
        .groupBy(
            "vendor_id",
            clock.from_seconds("paused").alias("gap_start"),
            clock.from_seconds("resumed").alias("gap_end"),
            F.expr("resumed - paused as gap_seconds"),
        )
        .agg(F.expr("coalesce(sum(count), 0) as other_vendor_trips"))
    )


def compute_load_drift(loads_df: DataFrame) -> DataFrame:
    """Compute the mean and Kolmogorov-Smirnov distance from load 0 per later load and measure.

    `loads_df` must also have `is_valid`; only valid values are compared. The comparison runs on
    value counts, with the baseline counts replicated for each load.
    """
    value_counts_df, metrics = materialize_with_metrics(
        loads_df.selectExpr(
            "load_no", *(f"if(is_valid, {m}, null) as {m}" for m in DRIFT_MEASURES)
        )
        .unpivot("load_no", list(DRIFT_MEASURES), "measure", "value")
        .groupBy("load_no", "measure", "value")
        .agg(F.count("value").alias("count"))
        # A placeholder value with a count of 0 keeps loads with no valid values in the output.
        .fillna(0),
        later_loads=F.collect_set(F.nullifzero("load_no")),
    )
    load_numbers = F.lit(metrics["later_loads"]).cast("array<int>")
    baseline_df = value_counts_df.filter("load_no = 0").withColumn(
        "load_no", F.explode(load_numbers)
    )
    group_keys = ["load_no", "measure"]
    combined_df = (
        value_counts_df.filter("load_no > 0")
        .selectExpr(*group_keys, "value", "count as own", "0 as base")
        .union(baseline_df.selectExpr(*group_keys, "value", "0", "count"))
        .groupBy(*group_keys, "value")
        .agg(F.sum("own").alias("own"), F.sum("base").alias("base"))
    )
    cdf_diff_sql = (
        "try_divide(running_own, total_own) - try_divide(running_base, total_base)"
    )
    return (
        with_running_sums(
            combined_df,
            group_keys,
            F.expr("floor(value / 1000)"),
            ["value"],
            ["own", "base"],
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(own) as value_count"),
            F.expr("try_divide(double(sum(value * own)), sum(own)) as load_mean"),
            F.expr("try_divide(double(sum(value * base)), sum(base)) as baseline_mean"),
            F.expr(f"max(abs({cdf_diff_sql})) as ks_distance"),
        )
    )


def count_load_changes(loads_df: DataFrame) -> DataFrame:
    """Count each incremental load's null-key, resent, changed and new rows against earlier loads.

    Rows are not matched pairwise. A row is new if no earlier load has its key, and new or changed
    if no earlier load has an identical row. All other rows with a complete key count as resent.
    """
    incremental_df = loads_df.filter("load_no > 0")
    keyed_df = incremental_df.dropna(subset=TRIP_KEY)
    staged_df = prefilter_by_keys(loads_df.filter("load_no = 0"), keyed_df, TRIP_KEY)
    has_null_key = " or ".join(f"{column} is null" for column in TRIP_KEY)
    count_dfs = (
        incremental_df.selectExpr(
            "load_no", "1L as rows", f"bigint({has_null_key}) as unkeyed"
        ),
        _get_first_seen_loads(staged_df, keyed_df, TRIP_COLUMNS).toDF(
            "load_no", "unseen"
        ),
        _get_first_seen_loads(staged_df, keyed_df, TRIP_KEY).toDF("load_no", "new"),
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            count_dfs,
        )
        .fillna(0)
        .groupBy("load_no")
        .agg(
            F.expr("sum(rows) as row_count"),
            F.expr("sum(unkeyed) as unkeyed_rows"),
            F.expr("sum(rows - unkeyed - unseen) as resent_rows"),
            F.expr("sum(unseen - new) as changed_rows"),
            F.expr("sum(new) as new_rows"),
        )
    )


def _get_first_seen_loads(
    staged_df: DataFrame, incremental_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each key first seen after load 0, return its first load and its row count in that load."""
    return (
        incremental_df.groupBy(*keys, "load_no")
        .count()
        .union(staged_df.selectExpr(*keys, "load_no", "0L"))
        .groupBy(*keys)
        .agg(
            F.min("load_no").alias("first_load"),
            F.min_by("count", "load_no").alias("rows"),
        )
        .filter("first_load > 0")
        .select("first_load", "rows")
    )


def count_missed_late_rows(valid_loads_df: DataFrame) -> DataFrame:
    """Count the late-arriving rows that a high-water mark append skips, per load and pickup date.

    A skipped row is `missing` unless an identical one was appended.
    """
    dated_df = valid_loads_df.withColumn("pickup_date", F.to_date(PICKUP))
    watermarked_df = dated_df.join(
        broadcast_if_small(_marks(dated_df)), "load_no"
    ).withColumn("days_behind", F.datediff("mark", "pickup_date"))
    group_keys = ["load_no", "pickup_date", "days_behind"]
    is_skipped = "load_no > 0 and days_behind >= 0"
    skipped_df = materialize(
        watermarked_df.filter(is_skipped).groupBy(*group_keys, *TRIP_COLUMNS).count()
    )
    appended_df = prefilter_by_keys(
        watermarked_df.filter(f"({is_skipped}) is not true"), skipped_df, TRIP_KEY
    )
    # Struct equality is null-safe. Pickup time is the first join key because it sorts quickly.
    record_struct = F.struct(*TRIP_COLUMNS).alias("record")
    appended_records_df = appended_df.select(
        PICKUP, record_struct, F.lit(True).alias("is_appended")
    ).distinct()
    return (
        skipped_df.select(*group_keys, PICKUP, record_struct, "count", "total_amount")
        .join(appended_records_df, [PICKUP, "record"], "left")
        .withColumn("missing", F.expr("if(is_appended, 0, count)"))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("skipped_rows"),
            F.sum("missing").alias("missing_rows"),
            exact.grand_total("total_amount * missing").alias("missing_revenue"),
        )
    )


def _marks(dated_df: DataFrame) -> DataFrame:
    """Return each load's high-water mark: the latest `pickup_date` of earlier loads, or null."""
    watermarks, watermark = [], None
    for load_no, max_date in sorted(
        dated_df.groupBy("load_no").agg(F.max("pickup_date")).collect()
    ):
        watermarks.append((load_no, watermark))
        watermark = max(watermark or max_date, max_date)
    return create_dataframe(dated_df.sparkSession, watermarks, "load_no int, mark date")


def run_vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than an hour in which a vendor reported no trips."""
    staged_df = read_table(spark, data_dir, "staged_trips")
    return find_vendor_feed_gaps(staged_df, read_table(spark, data_dir, "vendor_codes"))


def run_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each incremental load's distances and amounts against the staged trips."""
    loads_df = read_all_loads(spark, data_dir)
    codes = read_codes(spark, data_dir)
    return compute_load_drift(with_rule_results(loads_df, codes))


def run_load_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, resent and changed rows in each incremental load."""
    return count_load_changes(read_all_loads(spark, data_dir))


def run_late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue that a high-water mark append omits from the fact table."""
    loads_df = read_all_loads(spark, data_dir)
    codes = read_codes(spark, data_dir)
    return count_missed_late_rows(valid_trips(loads_df, codes))
