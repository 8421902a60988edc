"""Convert a delivery of CSV files to typed Parquet, or reject the entire delivery.

No business rules are applied: the output contains every input row. The job only verifies that
casting is lossless. Casting dominates the cost, so it runs once: a quick initial scan validates
the structure, and cast failures are counted while the typed rows are written.
"""

import logging
import math
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.operators.checksum import CHECKSUM_SCHEMA, Checksum, checksum_columns
from farelake.operators.typed_fields import (
    CAST_COLUMNS,
    CAST_FAILURE_COUNT_SQL,
    cast_fields,
)
from farelake.schema import TRIP_COLUMNS
from farelake.session import map_concurrently
from farelake.sources.deliveries import read_deliveries
from farelake.sources.files import FileSystem
from farelake.sources.records import create_dataframe
from farelake.sources.store import Store
from farelake.sources.trip_csv import check_files, read_trip_files

log = logging.getLogger(__name__)

CLEAN_TABLE = "clean_trips"
DEFAULT_FILE_COUNT = 8


class DeliveryRefused(ValueError):
    """Raised when the files can't be loaded as delivered. Not retryable."""


class MalformedRowsError(DeliveryRefused):
    """Raised when some rows do not have exactly 19 fields."""

    def __init__(self, rows: int):
        super().__init__(f"{rows} rows do not have 19 fields")
        self.rows = rows


class CastFailureError(DeliveryRefused):
    """Raised when casting would turn non-blank values into nulls."""

    def __init__(self, by_column: Counter, source_files: Collection[str]):
        counts = ", ".join(f"{column}: {count}" for column, count in by_column.items())
        super().__init__(f"typing would lose values ({counts})")
        self.by_column = by_column
        self.source_files = source_files


class CleanOutput(NamedTuple):
    """The directory and checksum of the Parquet files published by a run."""

    folder: str
    checksum: Checksum


def read_typed(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files into the staging schema, with the audit columns that `CastAudit` requires."""
    typed_df = cast_fields(read_trip_files(spark, paths), "source_file")
    failed_file = F.expr(f"if({CAST_FAILURE_COUNT_SQL} > 0, source_file, null)")
    return typed_df.withColumn("lost_in", failed_file).drop("source_file")


class CastAudit:
    """Collects metrics while `read_typed` output is written. Write `rows`, then call `verify`."""

    def __init__(self, typed_df: DataFrame):
        failure_counts = (
            F.expr(f"count_if(lost_{name}) as lost_{name}") for name in CAST_COLUMNS
        )
        failed_files = F.collect_set("lost_in").alias("files")
        self._seen = Observation()
        observed_df = typed_df.observe(
            self._seen, failed_files, *failure_counts, *checksum_columns()
        )
        self.rows = observed_df.selectExpr(*TRIP_COLUMNS)

    def verify(self) -> Checksum:
        """Return the checksum of the written rows, or raise `CastFailureError` if a cast failed."""
        metrics = self._seen.get
        if metrics["files"]:
            failure_counts = +Counter(
                {name: metrics[f"lost_{name}"] for name in CAST_COLUMNS}
            )
            raise CastFailureError(failure_counts, metrics["files"])
        return Checksum(*(metrics[field] for field in Checksum._fields))


def clean_files(
    output: Store,
    paths: Sequence[str],
    file_count: int = DEFAULT_FILE_COUNT,
    rows_per_file: int | None = None,
) -> CleanOutput:
    """Atomically overwrite the output with the typed rows from the files.

    Raises `MalformedRowsError` before anything is written, and `CastFailureError` before anything
    is committed. Rows are distributed evenly across `file_count` files, omitting empty ones.
    If `rows_per_file` is set, the file count is derived from it instead.
    """
    row_count = _count_well_formed(output.spark, paths)
    if rows_per_file:
        file_count = max(math.ceil(row_count / rows_per_file), 1)
    audit = CastAudit(read_typed(output.spark, paths).repartition(file_count))
    with output.transaction() as txn:
        txn.replace(CLEAN_TABLE, audit.rows)
        checksum = audit.verify()
    (output_dir,) = txn.folders(CLEAN_TABLE)
    log.info("published %s with %s", output_dir, checksum)
    return CleanOutput(output_dir, checksum)


def _count_well_formed(spark: SparkSession, paths: Sequence[str]) -> int:
    """Validate that every file exists and every row has 19 fields, then return the row count."""
    if not paths:
        raise ValueError("a delivery needs at least one file")
    if missing_paths := [
        path for path in paths if not FileSystem(spark, path).exists(path)
    ]:
        raise FileNotFoundError(f"no such file: {', '.join(missing_paths)}")
    checks = check_files(spark, paths)
    for path, check in checks.items():
        if not check.header_ok:
            log.warning(
                "%s has an unexpected header; its fields are read by position", path
            )
    if malformed_count := sum(check.malformed for check in checks.values()):
        raise MalformedRowsError(malformed_count)
    return sum(check.rows for check in checks.values())


def run_clean_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each delivery into a separate output and return its status and checksum as one row."""
    deliveries = read_deliveries(spark, data_dir)
    null_checksum = [None] * len(Checksum._fields)

    def process_delivery(delivery: str) -> tuple:
        paths = list(deliveries[delivery].values())
        try:
            result = clean_files(Store.temporary(spark, "clean"), paths)
        except DeliveryRefused as error:
            log.warning("refused delivery %s: %s", delivery, error)
            if isinstance(error, CastFailureError):
                return delivery, "cast_loss", error.by_column.total(), *null_checksum
            return delivery, "malformed", None, *null_checksum
        return delivery, "published", 0, *result.checksum

    schema = f"delivery string, status string, lost_values bigint, {CHECKSUM_SCHEMA}"
    return create_dataframe(
        spark, map_concurrently(spark, process_delivery, deliveries), schema
    )
