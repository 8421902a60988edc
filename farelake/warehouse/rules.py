"""Data cleaning rules shared by filters, audits and data quality tests."""

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock
from farelake.schema import COORDINATE_TYPE, DROPOFF, PICKUP
from farelake.sources.code_lists import CodeLists
from farelake.sources.tables import read_codes, read_table

# Bounding box of the service area in degrees. Bounds are inclusive.
SERVICE_AREA = {
    "longitude": (Decimal("-74.3"), Decimal("-73.7")),
    "latitude": (Decimal("40.5"), Decimal("40.9")),
}


def _degrees_literal(degrees: Decimal) -> str:
    """Return SQL for a coordinate constant that is cheap to compare against.

    Spark stores a decimal literal as a BigDecimal and converts each row's value to match, which
    accounts for a third of scan time. A decimal cast from a seconds interval is backed by a long.
    """
    return f"cast(interval '{degrees}' second as {COORDINATE_TYPE})"


# Predicates that each trip's values must satisfy, in the order that audits report them.
VALUE_RULES = {
    "distance": "trip_distance > 0 and trip_distance < 100",
    "fare": "fare_amount > 0",
    "passengers": "passenger_count > 0",
    "coordinates": " and ".join(
        f"{endpoint}_{axis} >= {_degrees_literal(low)} and {endpoint}_{axis} <= {_degrees_literal(high)}"
        for endpoint in ("pickup", "dropoff")
        for axis, (low, high) in SERVICE_AREA.items()
    ),
    "time_order": f"{DROPOFF} > {PICKUP}",
}

# Columns whose values must exist in a lookup table. An unknown vendor does not invalidate a trip.
CODE_RULES = {"rate_code": "rate_code_id", "payment_type": "payment_type"}

RULE_NAMES = (*VALUE_RULES, *CODE_RULES)

# Durations at or above this limit mean the meter was left running and would distort travel times.
MAX_TRIP_DURATION_MINUTES = 180


def valid_trips(staged: DataFrame, codes: CodeLists) -> DataFrame:
    """Return the staged rows that pass every rule. Nulls fail their rule; duplicates are kept."""
    has_valid_values = F.expr(" and ".join(VALUE_RULES.values()))
    code_predicates = (codes.listed[column] for column in CODE_RULES.values())
    return staged.filter(reduce(operator.and_, code_predicates, has_valid_values))


def with_rule_results(staged: DataFrame, codes: CodeLists) -> DataFrame:
    """Add a non-null `passes_<rule>` flag per rule and `is_valid`, which is true if all pass."""
    rules = {name: F.expr(condition) for name, condition in VALUE_RULES.items()}
    rules |= {name: codes.listed[column] for name, column in CODE_RULES.items()}
    flags = {
        f"passes_{name}": F.coalesce(rule, F.lit(False)) for name, rule in rules.items()
    }
    return staged.withColumns(flags).withColumn("is_valid", F.expr(" and ".join(flags)))


def filter_valid_durations(trips: DataFrame) -> DataFrame:
    """Add the trip duration as `seconds` and keep trips shorter than the maximum duration."""
    with_duration = trips.withColumn("seconds", clock.trip_seconds())
    return with_duration.filter(f"seconds < {MAX_TRIP_DURATION_MINUTES * clock.MINUTE}")


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged trips from `data_dir` and return the valid rows."""
    return valid_trips(
        read_table(spark, data_dir, "staged_trips"), read_codes(spark, data_dir)
    )
