"""Reprocess the stored fact and rejected-rows tables after a change to the cleaning rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock, exact
from farelake.operators.checksum import ReconciliationError
from farelake.plans.incremental import fact_partitioning
from farelake.schema import PICKUP, TRIP_COLUMNS
from farelake.session import run_concurrently
from farelake.sources.code_lists import CodeLists
from farelake.sources.scratch import materialize
from farelake.sources.store import Partitioning, Store, Transaction
from farelake.sources.tables import read_codes, read_table
from farelake.warehouse.fact import FACT_TABLE, to_fact_rows
from farelake.warehouse.rules import RULE_NAMES, with_rule_results

REJECTED_TABLE = "rejected_rows"

_MONTHLY_PARTITIONING = Partitioning(PICKUP, "month")
_RULES_METADATA_KEY = "rule_amendments"


class RuleOverrides(NamedTuple):
    """Overrides to the standard cleaning rules."""

    extra_rate_codes: Sequence[int] = ()
    # Exclusive upper bound on trip duration.
    max_minutes: int | None = None

    def admit(self) -> Column:
        """Return a non-null validity flag for `with_rule_results` rows under these overrides."""
        is_valid = F.expr(
            " and ".join(f"passes_{n}" for n in RULE_NAMES if n != "rate_code")
        )
        is_valid &= F.col("passes_rate_code") | F.col("rate_code_id").isin(
            *self.extra_rate_codes
        )
        if self.max_minutes is not None:
            is_valid &= clock.trip_seconds() < self.max_minutes * clock.MINUTE
        return F.coalesce(is_valid, F.lit(False))


DEFAULT_RULE_OVERRIDES = RuleOverrides(extra_rate_codes=(99,), max_minutes=180)


def split_staging(store: Store, staged_df: DataFrame, codes: CodeLists) -> None:
    """Rebuild the fact and rejected-rows tables from the staged rows using the standard rules."""
    with store.transaction() as txn:
        txn.drop(FACT_TABLE)
        txn.drop(REJECTED_TABLE)
        _append_facts_and_rejects(txn, staged_df, codes, RuleOverrides())


def apply_rule_change(
    store: Store, staged_df: DataFrame, codes: CodeLists, new_rules: RuleOverrides
) -> DataFrame:
    """Apply the new rules to both tables atomically and return the impact per pickup date.

    Only months in which a row's validity changes are reprocessed. They are rebuilt from staging,
    because fact rows lack the timestamp seconds and the flag that rejected rows retain.
    """
    with store.transaction() as txn:
        txn.require(REJECTED_TABLE)
        impact_df = materialize(
            _compute_rule_change_impact(
                staged_df,
                codes,
                RuleOverrides(*txn.notes[_RULES_METADATA_KEY]),
                new_rules,
            )
        )
        affected_dates_df = impact_df.filter("readmitted_rows + withdrawn_rows > 0")
        months = Partitioning("pickup_date", "month").found_in(affected_dates_df)
        txn.drop_partitions(FACT_TABLE, months)
        txn.drop_partitions(REJECTED_TABLE, months)
        _append_facts_and_rejects(
            txn,
            staged_df.filter(_MONTHLY_PARTITIONING.of_rows(staged_df).isin(*months)),
            codes,
            new_rules,
        )
        dfs = (staged_df, txn.read(FACT_TABLE), txn.read(REJECTED_TABLE))
        staged_count, fact_count, rejected_count = run_concurrently(
            store.spark, *(df.count for df in dfs)
        )
        if fact_count + rejected_count != staged_count:
            raise ReconciliationError(
                f"{fact_count} facts and {rejected_count} rejected of {staged_count} staged rows"
            )
    return impact_df


def _append_facts_and_rejects(
    txn: Transaction, staged_df: DataFrame, codes: CodeLists, rules: RuleOverrides
) -> None:
    validated_df = with_rule_results(staged_df, codes)
    facts_df = to_fact_rows(validated_df.filter(rules.admit()))
    rejected_df = validated_df.filter(~rules.admit())
    run_concurrently(
        staged_df.sparkSession,
        lambda: txn.append(FACT_TABLE, facts_df, fact_partitioning()),
        lambda: txn.append(
            REJECTED_TABLE, rejected_df.select(*TRIP_COLUMNS), _MONTHLY_PARTITIONING
        ),
    )
    txn.notes[_RULES_METADATA_KEY] = [list(rules.extra_rate_codes), rules.max_minutes]


def _compute_rule_change_impact(
    staged_df: DataFrame,
    codes: CodeLists,
    old_rules: RuleOverrides,
    new_rules: RuleOverrides,
) -> DataFrame:
    return (
        with_rule_results(staged_df, codes)
        .withColumns({"was_fact": old_rules.admit(), "is_fact": new_rules.admit()})
        .groupBy(F.to_date(PICKUP).alias("pickup_date"))
        .agg(
            F.expr("count_if(was_fact and is_fact) as kept_rows"),
            F.expr("count_if(not was_fact and is_fact) as readmitted_rows"),
            F.expr("count_if(was_fact and not is_fact) as withdrawn_rows"),
            F.expr("count_if(not was_fact and not is_fact) as still_rejected_rows"),
            exact.total("total_amount", "was_fact").alias("revenue_before"),
            exact.total("total_amount", "is_fact").alias("revenue_after"),
        )
    )


def run_rule_change_reprocess(
    spark: SparkSession, data_dir: str, rules: RuleOverrides = DEFAULT_RULE_OVERRIDES
) -> DataFrame:
    """Apply a cleaning rule change and report newly accepted and newly rejected trips per day."""
    store = Store.temporary(spark, "warehouse")
    codes = read_codes(spark, data_dir)
    staged_df = read_table(spark, data_dir, "staged_trips")
    split_staging(store, staged_df, codes)
    return apply_rule_change(store, staged_df, codes, rules)
