"""Audits of the unfiltered staging table: cleaning rule violations and column profiles."""

from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from farelake.functions import exact
from farelake.operators.checksum import ReconciliationError
from farelake.operators.joins import build_membership_filters, is_orphan
from farelake.schema import PICKUP, TRIP_COLUMNS
from farelake.sources.code_lists import CodeLists
from farelake.sources.store import Store
from farelake.sources.tables import read_codes, read_table
from farelake.warehouse.rules import RULE_NAMES, with_rule_results

REJECTED_TABLE = "rejected_trips"


def rule_violation_counts(staged_df: DataFrame, codes: CodeLists) -> DataFrame:
    """For each rule, count the rows that fail it, fail only it, fail it first and remain after it."""
    flag_columns = [f"passes_{name}" for name in RULE_NAMES]

    def row_count_sql(*conditions: str) -> str:
        return f"coalesce(sum(count) filter (where {' and '.join(conditions)}), 0)"

    def rule_counts_sql(index: int) -> str:
        earlier_flags = flag_columns[:index]
        flag = flag_columns[index]
        later_flags = flag_columns[index + 1 :]
        return f"""struct(
            '{RULE_NAMES[index]}' as rule_name,
            {index + 1} as rule_no,
            {row_count_sql(f"not {flag}")} as failed_rows,
            {row_count_sql(f"not {flag}", *earlier_flags, *later_flags)} as sole_rows,
            {row_count_sql(f"not {flag}", *earlier_flags)} as first_rows,
            {row_count_sql(flag, *earlier_flags)} as remaining_rows)"""

    flag_counts_df = with_rule_results(staged_df, codes).groupBy(*flag_columns).count()
    return flag_counts_df.selectExpr(
        f"inline(array({', '.join(map(rule_counts_sql, range(len(flag_columns))))}))"
    )


def quarantine_rejected(
    store: Store, staged_df: DataFrame, codes: CodeLists
) -> DataFrame:
    """Write rejected rows to the quarantine table, each with all the cleaning rules it fails.

    Valid rows are counted in the same scan. The transaction commits only if the valid and rejected
    counts add up to the staged row count.
    """
    failed_rules_sql = ", ".join(
        f"if(passes_{name}, null, '{name}')" for name in RULE_NAMES
    )
    observation = Observation()
    rejected_df = (
        with_rule_results(staged_df, codes)
        .observe(
            observation,
            F.count("*").alias("staged"),
            F.count_if("is_valid").alias("kept"),
        )
        .selectExpr(
            *TRIP_COLUMNS, f"concat_ws(',', {failed_rules_sql}) as failed_rules"
        )
        .filter("failed_rules <> ''")
    )
    with store.transaction() as txn:
        txn.replace(REJECTED_TABLE, rejected_df)
        quarantined_df = txn.read(REJECTED_TABLE)
        counts = observation.get | {"rejected": quarantined_df.count()}
        if counts["kept"] + counts["rejected"] != counts["staged"]:
            raise ReconciliationError(f"kept and rejected rows don't add up: {counts}")
    return quarantined_df


def find_orphan_codes(staged_df: DataFrame, codes: CodeLists) -> DataFrame:
    """Find codes missing from the code lists, with their row count, pickup range and revenue."""
    membership_filters = build_membership_filters(
        {
            "vendor_id": codes.vendors.select("vendor_id"),
            "payment_type": codes.payment_types.select("payment_type_id"),
            "rate_code_id": codes.rate_codes.select("rate_code_id"),
        }
    )
    orphans = {
        name: F.when(is_orphan(name, membership_filters[name]), F.col(name))
        for name in membership_filters
    }
    return (
        staged_df.withColumns(orphans)
        .unpivot(
            [PICKUP, "total_amount"], list(membership_filters), "column_name", "code"
        )
        .filter("code is not null")
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            F.sum("total_amount").cast(exact.SUM_TYPE).alias("revenue"),
        )
    )


def profile_staging_columns(staged_df: DataFrame) -> DataFrame:
    """Profile numeric columns: null, zero, negative and distinct counts, range, mean and stddev.

    A single scan counts each column's values as unscaled integers. All statistics are derived
    from those counts.
    """
    numeric_fields = [
        field for field in staged_df.schema if isinstance(field.dataType, NumericType)
    ]
    scales = {
        field.name: getattr(field.dataType, "scale", 0) for field in numeric_fields
    }
    unscaled_exprs = (
        exact.to_unscaled_sql(name, scale) if scale else name
        for name, scale in scales.items()
    )
    value_counts_df = (
        staged_df.selectExpr(
            f"posexplode(array({', '.join(unscaled_exprs)})) as (column_no, value)"
        )
        .groupBy("column_no", "value")
        .count()
    )
    non_null_count_sql = "sum(count) filter (where value is not null)"
    means_df = value_counts_df.groupBy("column_no").agg(
        F.expr(f"sum(double(value) * count) / {non_null_count_sql} as mean")
    )
    variance_sql = (
        f"try_divide(sum(pow(value - mean, 2) * count), {non_null_count_sql} - 1)"
    )
    column_no = F.col("column_no")
    return (
        value_counts_df.join(
            F.broadcast(means_df), "column_no"
        )  # Only one row per column to broadcast.
        .groupBy(
            F.lit(list(scales))[column_no].alias("column_name"),
            F.lit([Decimal(10) ** -scale for scale in scales.values()])[
                column_no
            ].alias("unit"),
        )
        .agg(
            F.expr("sum(if(value is null, count, 0)) as null_count"),
            F.expr("sum(if(value = 0, count, 0)) as zero_count"),
            F.expr("sum(if(value < 0, count, 0)) as negative_count"),
            F.expr("count(value) as distinct_count"),
            F.expr("min(value) as min_value"),
            F.expr("max(value) as max_value"),
            F.expr("max(mean) as mean_value"),
            F.expr(f"sqrt({variance_sql}) as stddev_value"),
        )
        .withColumns(
            {
                "min_value": F.expr("cast(min_value * unit as decimal(28,7))"),
                "max_value": F.expr("cast(max_value * unit as decimal(28,7))"),
                "mean_value": F.expr("mean_value * unit"),
                "stddev_value": F.expr("stddev_value * unit"),
            }
        )
        .drop("unit")
    )


def run_rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that each cleaning rule rejects."""
    staged_df = read_table(spark, data_dir, "staged_trips")
    return rule_violation_counts(staged_df, read_codes(spark, data_dir))


def run_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trips that fail the cleaning rules, with their rejection reasons."""
    staged_df = read_table(spark, data_dir, "staged_trips")
    codes = read_codes(spark, data_dir)
    return quarantine_rejected(Store.temporary(spark, "rejected"), staged_df, codes)


def run_orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor, payment and rate codes that are missing from the code lists."""
    return find_orphan_codes(
        read_table(spark, data_dir, "staged_trips"), read_codes(spark, data_dir)
    )


def run_staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric staging column."""
    return profile_staging_columns(read_table(spark, data_dir, "staged_trips"))
