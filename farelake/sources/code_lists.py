"""Manually maintained lookup tables for vendors, payment types and rate codes."""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from farelake.operators.joins import build_membership_filters
from farelake.session import map_concurrently
from farelake.sources.records import create_dataframe

CODE_SCHEMAS = {
    "dim_vendor": "vendor_id bigint, vendor_name string",
    "dim_payment_type": "payment_type_id bigint, payment_name string",
    "dim_rate_code": "rate_code_id bigint, rate_name string",
}

# Meter vendors, payment types and rate codes from New York's public trip records. IDs start at 1.
STANDARD_CODES = {
    "dim_vendor": ("Creative Mobile Technologies (CMT)", "VeriFone Inc (VTS)"),
    "dim_payment_type": (
        "Credit card",
        "Cash",
        "No charge",
        "Dispute",
        "Unknown",
        "Voided trip",
    ),
    "dim_rate_code": (
        "Standard rate",
        "JFK",
        "Newark",
        "Nassau or Westchester",
        "Negotiated fare",
        "Group ride",
    ),
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CodeLists:
    """Code lookup tables, each loaded lazily by calling `loader` with its dimension name."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._read = functools.cache(loader)

    @property
    def vendors(self) -> DataFrame:
        return self._read("dim_vendor")

    @property
    def payment_types(self) -> DataFrame:
        return self._read("dim_payment_type")

    @property
    def rate_codes(self) -> DataFrame:
        return self._read("dim_rate_code")

    @functools.cached_property
    def listed(self) -> dict[str, Column]:
        """Predicates checking that staged `rate_code_id` and `payment_type` are known codes."""
        return build_membership_filters(
            {
                "rate_code_id": self.rate_codes.select("rate_code_id"),
                "payment_type": self.payment_types.select("payment_type_id"),
            }
        )

    def as_dimensions(self) -> dict[str, DataFrame]:
        """Return all three lookup tables, keyed by warehouse dimension name."""
        return {name: self._read(name) for name in CODE_SCHEMAS}


def get_standard_codes(spark: SparkSession) -> CodeLists:
    """Return the default lookup tables, for warehouses that do not define their own."""
    return CodeLists(
        lambda name: create_dataframe(
            spark, enumerate(STANDARD_CODES[name], 1), CODE_SCHEMAS[name]
        )
    )


def read_code_csvs(spark: SparkSession, folder: str) -> CodeLists:
    """Read `dim_vendor.csv`, `dim_payment_type.csv` and `dim_rate_code.csv` with declared types.

    A wrong header or a code that is not a number fails the job that uses the list.
    """

    def read_dimension(name: str) -> DataFrame:
        reader = spark.read.options(
            mode="FAILFAST", enforceSchema=False, columnPruning=False
        )
        path = f"{folder}/{name}.csv"
        return reader.csv(path, CODE_SCHEMAS[name], multiLine=True, **_CSV_OPTIONS)

    return CodeLists(read_dimension)


def write_code_csvs(codes: CodeLists, folder: str) -> None:
    """Export the lookup tables to a new directory in the format `read_code_csvs` expects."""
    dimensions = codes.as_dimensions()

    def write_dimension(name: str) -> None:
        dimensions[name].write.csv(f"{folder}/{name}.csv", **_CSV_OPTIONS)

    map_concurrently(codes.vendors.sparkSession, write_dimension, dimensions)
