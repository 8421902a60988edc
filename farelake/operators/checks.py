"""Declarative data quality checks. All row-level checks on a table share one scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import is_in_keys, is_orphan
from farelake.operators.sizing import coalesce_if_small

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Unique:
    """Uniqueness check: one violation per duplicated value. Nulls pass."""

    column: str
    name: ClassVar[str] = "unique"

    def repeated_values(self, df: DataFrame) -> DataFrame:
        return (
            df.dropna(subset=self.column)
            .groupBy(self.column)
            .count()
            .filter("count > 1")
        )


@dataclass(frozen=True)
class NotNull:
    """Not-null check: a row fails if the column is null."""

    column: str
    name: ClassVar[str] = "not_null"

    def fails(self, relations: Relations) -> Column:
        return F.expr(f"{self.column} is null")


@dataclass(frozen=True)
class Relationship:
    """Foreign key check: a row fails if its key is missing from the parent table. Nulls pass."""

    column: str
    parent: str
    parent_key: str
    name: ClassVar[str] = "relationships"

    def fails(self, relations: Relations) -> Column:
        parent_keys = relations[self.parent].select(self.parent_key)
        return is_orphan(self.column, is_in_keys(self.column, parent_keys))


@dataclass(frozen=True)
class InRange:
    """Range check: a row fails if the SQL condition is false. Nulls pass."""

    column: str
    condition: str
    name: ClassVar[str] = "range"

    def fails(self, relations: Relations) -> Column:
        return F.expr(f"not ({self.condition})")


RowCheck = NotNull | Relationship | InRange
Check = Unique | RowCheck


def run_checks(relations: Relations, suite: Mapping[str, Sequence[Check]]) -> DataFrame:
    """Run a suite of checks, keyed by relation name, and return one result row per check."""
    results = []
    for relation, checks in suite.items():
        df = coalesce_if_small(relations[relation])
        row_checks = [check for check in checks if not isinstance(check, Unique)]
        if row_checks:
            results.append(_count_failing_rows(relations, relation, df, row_checks))
        results += [
            check.repeated_values(df).selectExpr(
                *_build_result_exprs(relation, check, "count(*)")
            )
            for check in checks
            if isinstance(check, Unique)
        ]
    return reduce(DataFrame.union, results).selectExpr("*", "violations = 0 as passed")


def get_failing_rows(
    relations: Relations, relation: str, checks: Sequence[RowCheck]
) -> DataFrame:
    """Return each failing row once per failed check, tagged with `test_name` and `column_name`."""
    df = relations[relation]
    flags = _checks_by_flag(checks)
    failure_exprs = (
        f"if({flag}, struct('{check.name}' as test_name, '{check.column}' as column_name), null)"
        for flag, check in flags.items()
    )
    return (
        _with_failure_flags(df, flags, relations)
        .filter(" or ".join(flags))
        .selectExpr(
            f"inline(array_compact(array({', '.join(failure_exprs)})))", *df.columns
        )
    )


def _checks_by_flag(checks: Sequence[RowCheck]) -> dict[str, RowCheck]:
    return {f"fails_{index}": check for index, check in enumerate(checks)}


def _with_failure_flags(
    df: DataFrame, flags: Mapping[str, RowCheck], relations: Relations
) -> DataFrame:
    return df.withColumns(
        {flag: check.fails(relations) for flag, check in flags.items()}
    )


def _count_failing_rows(
    relations: Relations, relation: str, df: DataFrame, checks: Sequence[RowCheck]
) -> DataFrame:
    flags = _checks_by_flag(checks)
    result_exprs = (
        f"struct({', '.join(_build_result_exprs(relation, flags[flag], flag))})"
        for flag in flags
    )
    return (
        _with_failure_flags(df, flags, relations)
        .selectExpr(*(f"count_if({flag}) as {flag}" for flag in flags))
        .selectExpr(f"inline(array({', '.join(result_exprs)}))")
    )


def _build_result_exprs(relation: str, check: Check, violations_expr: str) -> list[str]:
    return [
        f"'{relation}' as relation_name",
        f"'{check.name}' as test_name",
        f"'{check.column}' as column_name",
        f"{violations_expr} as violations",
    ]
