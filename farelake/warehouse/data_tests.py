"""Warehouse data quality tests for nulls, uniqueness, referential integrity and value ranges."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.checks import (
    InRange,
    NotNull,
    Relations,
    Relationship,
    Unique,
    get_failing_rows,
    run_checks,
)
from farelake.schema import COORDINATES, DROPOFF, PICKUP
from farelake.sources.code_lists import CodeLists
from farelake.sources.tables import read_codes, read_table
from farelake.warehouse.dimensions import dim_date, dim_time
from farelake.warehouse.fact import FACT_TABLE, keyed_trips
from farelake.warehouse.rules import VALUE_RULES

FOREIGN_KEYS = (
    Relationship("pickup_date_id", "dim_date", "date_id"),
    Relationship("pickup_time_id", "dim_time", "time_id"),
    Relationship("dropoff_date_id", "dim_date", "date_id"),
    Relationship("dropoff_time_id", "dim_time", "time_id"),
    Relationship("vendor_id", "dim_vendor", "vendor_id"),
    Relationship("payment_type_id", "dim_payment_type", "payment_type_id"),
    Relationship("rate_code_id", "dim_rate_code", "rate_code_id"),
)

RANGE_TESTS = (
    InRange("trip_distance", VALUE_RULES["distance"]),
    InRange("fare_amount", VALUE_RULES["fare"]),
    InRange("passenger_count", VALUE_RULES["passengers"]),
    InRange("coordinates", VALUE_RULES["coordinates"]),
    InRange("trip_duration_min", "trip_duration_min > 0"),
)

FACT_TESTS = (
    *(NotNull(key.column) for key in FOREIGN_KEYS),
    *FOREIGN_KEYS,
    *RANGE_TESTS,
)

WAREHOUSE_TESTS = {
    "dim_vendor": (Unique("vendor_id"), NotNull("vendor_id")),
    "dim_payment_type": (Unique("payment_type_id"), NotNull("payment_type_id")),
    "dim_rate_code": (Unique("rate_code_id"), NotNull("rate_code_id")),
    "dim_date": (Unique("date_id"), NotNull("date_id"), NotNull("full_date")),
    "dim_time": (Unique("time_id"), NotNull("time_id")),
    FACT_TABLE: FACT_TESTS,
}


def evaluate_warehouse_tests(tables: Relations) -> DataFrame:
    """Test the six star schema tables and return one row per test with its violation count."""
    return run_checks(tables, WAREHOUSE_TESTS)


def evaluate_staging_tests(staged: DataFrame, codes: CodeLists) -> DataFrame:
    """Run the fact table tests on unfiltered staged trips to assess data quality before a build."""
    relations = {
        **codes.as_dimensions(),
        "dim_date": dim_date(staged),
        "dim_time": dim_time(staged.sparkSession),
        "keyed_trips": keyed_trips(staged),
    }
    return run_checks(relations, {"keyed_trips": FACT_TESTS}).drop("relation_name")


def find_range_test_failures(staged: DataFrame) -> DataFrame:
    """Return the staged trips that fail each range test, along with the tested values."""
    tested_columns = (
        PICKUP,
        DROPOFF,
        *COORDINATES,
        "passenger_count",
        "trip_distance",
        "fare_amount",
    )
    failures = get_failing_rows(
        {"keyed_trips": keyed_trips(staged)}, "keyed_trips", RANGE_TESTS
    )
    return failures.select("column_name", "vendor_id", *tested_columns)


def run_range_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged trip and failed range test."""
    return find_range_test_failures(read_table(spark, data_dir, "staged_trips"))


def run_staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fact table's data quality tests on the unfiltered staged trips."""
    return evaluate_staging_tests(
        read_table(spark, data_dir, "staged_trips"), read_codes(spark, data_dir)
    )
