"""The staging table and its two load paths: overwrite from Parquet, or append directly from CSV."""

import logging
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.operators.checksum import (
    CHECKSUM_SCHEMA,
    Checksum,
    checksum,
    checksum_columns,
)
from farelake.plans.clean import (
    DeliveryRefused,
    CastFailureError,
    CastAudit,
    clean_files,
    read_typed,
)
from farelake.schema import STAGING_SCHEMA, TRIP_COLUMNS
from farelake.session import map_concurrently, run_concurrently
from farelake.sources.deliveries import read_deliveries
from farelake.sources.files import FileSystem, without_wildcards
from farelake.sources.records import create_dataframe
from farelake.sources.store import Store
from farelake.sources.tables import read_table
from farelake.sources.trip_csv import check_files, map_source_files_to_paths

log = logging.getLogger(__name__)

STAGING_TABLE = "staging"


class Reconciliation(NamedTuple):
    """The source row count of a reload and the checksum of the staging table after the write."""

    rows_sent: int
    stored: Checksum

    @property
    def counts_match(self) -> bool:
        return self.rows_sent == self.stored.row_count


class FileOutcome(NamedTuple):
    """The load status of a requested file: 'missing', 'loaded', 'failed' or 'not_reached'."""

    status: str
    rows_loaded: int = 0


class AppendReport(NamedTuple):
    """The outcome for each requested path and the staging row count after the append."""

    files: dict[str, FileOutcome]
    staging_rows: int


def create_staging(store: Store) -> None:
    """Create the empty, typed staging table if it does not exist."""
    with store.transaction() as txn:
        txn.create(STAGING_TABLE, create_dataframe(store.spark, [], STAGING_SCHEMA))


def read_clean_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the folders' `*.parquet` files into the staging schema, ignoring other files.

    The schema is read from the files, so a missing column raises an error instead of being filled
    with nulls.
    """
    for folder in folders:
        if not FileSystem(spark, folder).count(folder, "[^._]*.parquet"):
            raise FileNotFoundError(f"no Parquet files in {folder}")
    df = spark.read.parquet(
        *map(without_wildcards, folders), pathGlobFilter="*.parquet"
    )
    return df.select(*TRIP_COLUMNS).to(StructType.fromDDL(STAGING_SCHEMA))


def reload_staging(store: Store, folder: str) -> Reconciliation:
    """Overwrite the staging table from a folder of Parquet files and reconcile the row counts.

    The existing data stays in place until the load commits. A count mismatch only logs a warning.
    """
    with store.transaction() as txn:
        txn.require(STAGING_TABLE)
        source_df = read_clean_folders(store.spark, [folder])
        txn.replace(STAGING_TABLE, source_df)
    staging_df = txn.read(STAGING_TABLE)
    result = Reconciliation(
        *run_concurrently(store.spark, source_df.count, lambda: checksum(staging_df))
    )
    if not result.counts_match:
        log.warning(
            "sent %d rows but staging holds %d",
            result.rows_sent,
            result.stored.row_count,
        )
    return result


def append_csv_files(store: Store, paths: Sequence[str]) -> AppendReport:
    """Append CSV files in order, skipping missing files and stopping at the first invalid one.

    Files before the invalid one are loaded in full. This is not idempotent: appending a file again
    duplicates its rows.
    """
    spark = store.spark
    store.snapshot().require(STAGING_TABLE)
    checks = check_files(
        spark, [path for path in paths if FileSystem(spark, path).exists(path)]
    )
    well_formed_paths = list(takewhile(lambda path: not checks[path].malformed, checks))
    loaded_paths = _append_until_cast_failure(store, well_formed_paths)

    outcomes = dict.fromkeys(paths, FileOutcome("not_reached"))
    for path in outcomes:
        if path not in checks:
            log.warning("skipped %s: no such file", path)
            outcomes[path] = FileOutcome("missing")
        elif path in loaded_paths:
            outcomes[path] = FileOutcome("loaded", checks[path].rows)
        else:
            reason = (
                "rows without 19 fields"
                if checks[path].malformed
                else "values of a wrong type"
            )
            log.warning("stopped at %s: it has %s", path, reason)
            outcomes[path] = FileOutcome("failed")
            break
    staging_row_count = store.read(STAGING_TABLE).count()
    log.info("staging holds %d rows", staging_row_count)
    return AppendReport(outcomes, staging_row_count)


def _append_until_cast_failure(store: Store, paths: Sequence[str]) -> set[str]:
    """Append the files before the first one with a cast failure and return their paths.

    Cast failures are rare, so all files go in a single write that is retried only if any occur.
    """
    while paths:
        audit = CastAudit(read_typed(store.spark, paths))
        try:
            with store.transaction() as txn:
                txn.append(STAGING_TABLE, audit.rows)
                audit.verify()
            break
        except CastFailureError as error:
            log.warning("%s", error)
            failed_paths = set(
                map_source_files_to_paths(
                    store.spark, error.source_files, paths
                ).values()
            )
            paths = paths[: min(map(paths.index, failed_paths))]
    return set(paths)


def compare_load_paths(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, Checksum]:
    """Load the files into an empty staging table per load path and return both checksums."""
    stores = {name: Store.temporary(spark, name) for name in ("direct", "parquet")}
    for store in stores.values():
        create_staging(store)
    append_csv_files(stores["direct"], paths)
    try:
        reload_staging(stores["parquet"], clean_files(stores["parquet"], paths).folder)
    except DeliveryRefused as error:
        log.warning("nothing was loaded through Parquet: %s", error)
    return {name: checksum(store.read(STAGING_TABLE)) for name, store in stores.items()}


def run_load_path_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's checksum for both load paths and whether they match."""
    deliveries = read_deliveries(spark, data_dir)
    delivery_checksums = map_concurrently(
        spark,
        lambda files: compare_load_paths(spark, list(files.values())),
        deliveries.values(),
    )
    rows = [
        (
            delivery,
            load_path,
            *checksum_values,
            checksums["direct"] == checksums["parquet"],
        )
        for delivery, checksums in zip(deliveries, delivery_checksums, strict=True)
        for load_path, checksum_values in checksums.items()
    ]
    schema = f"delivery string, load_path string, {CHECKSUM_SCHEMA}, agrees boolean"
    return create_dataframe(spark, rows, schema)


def run_staging_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and three exact sums of the staged trips for load reconciliation."""
    return read_table(spark, data_dir, "staged_trips").agg(*checksum_columns())
