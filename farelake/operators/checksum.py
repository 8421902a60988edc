"""Checksum for reconciling loads: a row count and three exact sums."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import exact

SUMMED_COLUMNS = ("total_amount", "trip_distance", "fare_amount")
SUMS_SCHEMA = ", ".join(f"sum_{column} {exact.SUM_TYPE}" for column in SUMMED_COLUMNS)
CHECKSUM_SCHEMA = f"row_count bigint, {SUMS_SCHEMA}"


class ReconciliationError(RuntimeError):
    """Raised when a job's output doesn't reconcile with its input. Nothing is published."""


class Checksum(NamedTuple):
    """Control totals that match for any two tables containing the same trips."""

    row_count: int
    sum_total_amount: Decimal
    sum_trip_distance: Decimal
    sum_fare_amount: Decimal


def checksum_columns() -> list[Column]:
    """Return the checksum's aggregate expressions, aliased to the `Checksum` field names."""
    sums = (exact.total(column).alias(f"sum_{column}") for column in SUMMED_COLUMNS)
    return [F.count("*").alias("row_count"), *sums]


def checksum(trips: DataFrame) -> Checksum:
    """Compute the checksum of staged or fact rows in a single scan of three columns."""
    return Checksum(*trips.agg(*checksum_columns()).first())
