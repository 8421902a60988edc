"""A Parquet table store with atomic multi-table commits.

Spark's overwrite mode clears a directory before writing, and append mode exposes files one at a
time, so a job that fails midway could lose or duplicate rows. Instead, every write here goes to a
new directory, and a small JSON manifest then lists the directories that make up each table::

    <root>/<table>/write=<id>/[day=20160131/ or month=201601/]*.parquet
    <root>/_commits/<version>.json

Committed files are immutable, so readers keep a consistent snapshot during concurrent writes.
"""

import copy
import json
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from farelake.functions import clock
from farelake.session import session_settings
from farelake.sources.files import SCAN_OPTIONS, FileSystem, without_wildcards
from farelake.sources.records import create_empty_dataframe
from farelake.sources.scratch import new_scratch_path

Period = Literal["day", "month"]
CommitMetadata = dict[str, Any]

# This many trips produce a Parquet file of about 128 MB.
ROWS_PER_FILE = 4_000_000

# Let each task write up to 24 monthly partitions concurrently. Otherwise Spark would first sort
# the task's rows by month in memory, even if they all belong to the same month.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "24"}


class MissingTable(LookupError):
    """Raised when a required table does not exist."""


class ConcurrentWrite(RuntimeError):
    """Raised when another job committed first. Nothing was published; retry the job."""


class Partitioning(NamedTuple):
    """Daily or monthly partitioning on a date, timestamp or yyyymmdd column. Nulls map to 0."""

    column: str
    period: Period

    def of_date_id(self, date_id: int) -> int:
        return date_id if self.period == "day" else date_id // 100

    def of_rows(self, df: DataFrame) -> Column:
        is_date_id = isinstance(df.schema[self.column].dataType, IntegerType)
        date_id = F.col(self.column) if is_date_id else clock.date_id(self.column)
        return F.zeroifnull(
            date_id if self.period == "day" else (date_id / 100).cast("int")
        )

    def found_in(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values in `df`; there is at most one per calendar day."""
        return {row[0] for row in df.select(self.of_rows(df)).distinct().collect()}


@dataclass
class Table:
    """A table's manifest entry. `folders` maps directories to partitions (0 if unpartitioned)."""

    columns: dict[str, str]
    partitioning: Partitioning | None
    file_format: str
    folders: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.partitioning:
            self.partitioning = Partitioning(*self.partitioning)


class Snapshot:
    """A store's tables and commit metadata (`notes`) at a specific version."""

    def __init__(
        self,
        store: "Store",
        version: int,
        tables: dict[str, Table],
        notes: CommitMetadata,
    ):
        self.store = store
        self.version = version
        self.tables = tables
        self.notes = notes

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def require(self, table: str) -> Table:
        """Return the table's manifest entry. Raises `MissingTable` if it does not exist."""
        if table not in self:
            raise MissingTable(f"table {table} does not exist in {self.store.root}")
        return self.tables[table]

    def partitioning(self, table: str) -> Partitioning | None:
        return self.require(table).partitioning

    def partitions(self, table: str) -> list[int]:
        """Return the table's sorted partition values. Unpartitioned data is in partition 0."""
        return sorted(set(self.require(table).folders.values()))

    def folders(
        self, table: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the table's data directories, for tools that read the files directly."""
        return [
            f"{self.store.root}/{table}/{folder}"
            for folder, partition in self.require(table).folders.items()
            if partitions is None or partition in partitions
        ]

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions."""
        return self.read_folders(table, self.folders(table, partitions))

    def read_folders(self, table: str, folders: Collection[str]) -> DataFrame:
        """Read specific data directories of the table, such as those written by one append."""
        entry = self.require(table)
        spark = self.store.spark
        if not folders:
            return create_empty_dataframe(spark, entry.columns.items())
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in entry.columns.items())
        paths = [without_wildcards(folder) for folder in folders]
        return spark.read.schema(schema).load(paths, entry.file_format, **SCAN_OPTIONS)

    def size(self, table: str, partition: int) -> int:
        """Return the total size in bytes of a partition's files."""
        return sum(map(self.store.files.size, self.folders(table, [partition])))

    def file_counts(self, table: str) -> dict[int, int]:
        """Return the number of data files in each of the table's partitions."""
        count = self.store.files.count
        return {
            partition: sum(
                count(folder, "part-*") for folder in self.folders(table, [partition])
            )
            for partition in self.partitions(table)
        }


class Transaction(Snapshot):
    """Uncommitted changes on top of a snapshot. Reads within the transaction see its own writes."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.store, base.version + 1, *copy.deepcopy((base.tables, base.notes))
        )
        self.written: list[str] = []
        self._lock = threading.Lock()

    def create(
        self,
        table: str,
        template_df: DataFrame,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
    ) -> Table:
        """Create an empty table with the schema of `template_df` if it does not already exist."""
        return self.tables.setdefault(
            table, Table(dict(template_df.dtypes), partitioning, file_format)
        )

    def drop(self, table: str) -> None:
        """Drop the table if it exists."""
        self.tables.pop(table, None)

    def drop_partitions(self, table: str, partitions: Collection[int]) -> None:
        """Drop the given partitions from the table."""
        entry = self.require(table)
        with self._lock:
            folders = entry.folders.items()
            entry.folders = {
                folder: part for folder, part in folders if part not in partitions
            }

    def drop_folder(self, table: str, folder: str) -> None:
        """Remove a data directory, as returned by `folders`, from the table's manifest entry."""
        with self._lock:
            del self.require(table).folders[
                folder.removeprefix(f"{self.store.root}/{table}/")
            ]

    def append(
        self, table: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> dict[str, int]:
        """Append `df` to the table and return a mapping of written directories to partitions.

        If the table does not exist, it is created with `partitioning`.
        """
        entry = self.create(table, df, partitioning)
        table_dir = f"{self.store.root}/{table}/"
        if dict(df.dtypes) != entry.columns:
            raise ValueError(
                f"{table} has columns {entry.columns}, not {dict(df.dtypes)}"
            )
        write_dir = self.store.files.new_folder(table_dir, f"write={self.version}")
        self.written.append(write_dir)
        paths = self._write(entry, df.selectExpr(*entry.columns), write_dir)
        new_folders = {
            path.removeprefix(table_dir): partition for path, partition in paths.items()
        }
        with self._lock:
            entry.folders = entry.folders | new_folders
        return paths

    def replace(
        self,
        table: str,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite the table with `df`, which may itself read from the table."""
        self.drop(table)
        self.create(table, df, partitioning, file_format)
        self.append(table, df)

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Collection[int]
    ) -> None:
        """Drop the given partitions from the table, then append `df`."""
        self.drop_partitions(table, partitions)
        self.append(table, df)

    def _write(self, entry: Table, df: DataFrame, write_dir: str) -> dict[str, int]:
        if entry.partitioning is None:
            df.write.save(write_dir, entry.file_format, ignoreNullFields=False)
            return {write_dir: 0}
        period = entry.partitioning.period
        df = df.withColumn(period, entry.partitioning.of_rows(df))
        if period == "day":
            # Without a rebalance, late-arriving rows make every task write a small file per day.
            df = df.hint("rebalance", period)
            df = df.sortWithinPartitions(period, entry.partitioning.column)
        with session_settings(
            df.sparkSession, _CONCURRENT_WRITER_CONF if period == "month" else {}
        ):
            df.write.save(write_dir, entry.file_format, partitionBy=period)
        names = [
            name
            for name in self.store.files.names(write_dir)
            if name.startswith(f"{period}=")
        ]
        return {
            f"{write_dir}/{name}": int(name.removeprefix(f"{period}="))
            for name in names
        }


class Store:
    """A directory of tables that are modified only through atomic commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self._commits = f"{self.root}/_commits"

    @classmethod
    def temporary(cls, spark: SparkSession, prefix: str) -> "Store":
        """Create an empty store in the application's scratch space."""
        return cls(spark, new_scratch_path(spark, prefix))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        latest_commit = self.files.last_name(self._commits, "*.json")
        if latest_commit is None:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.files.read_text(f"{self._commits}/{latest_commit}"))
        tables = {name: Table(**entry) for name, entry in manifest["tables"].items()}
        return Snapshot(
            self, int(latest_commit.removesuffix(".json")), tables, manifest["notes"]
        )

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of the table."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes on success. On error, roll back by deleting its files."""
        base = self.snapshot()
        txn = Transaction(base)
        try:
            yield txn
        except Exception:
            self.files.remove_own(txn.written)
            raise
        if (txn.tables, txn.notes) != (base.tables, base.notes):
            self.commit(txn)

    def commit(self, txn: Transaction) -> None:
        """Commit a transaction. Fails if another with the same base version committed first."""
        tables = {name: asdict(entry) for name, entry in txn.tables.items()}
        manifest = json.dumps({"tables": tables, "notes": txn.notes}, indent=1)
        try:
            self.files.publish_text(
                f"{self._commits}/{txn.version:012d}.json", manifest
            )
        except FileExistsError as error:
            raise ConcurrentWrite(
                f"{self.root} changed while this job was writing"
            ) from error

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and return the committed data."""
        with self.transaction() as txn:
            txn.replace(table, df)
        return txn.read(table)

    def unused_folders(self) -> list[str]:
        """List directories from superseded or aborted writes, for a retention job to expire.

        In-flight writes that could still be committed are excluded.
        """
        snapshot, unused = self.snapshot(), []
        for table in snapshot.tables:
            active_dirs = set(snapshot.folders(table))
            for name in self.files.names(f"{self.root}/{table}"):
                version = name.removeprefix("write=").partition("-")[0]
                if version.isdigit() and int(version) <= snapshot.version:
                    unused += self._unused_within(
                        f"{self.root}/{table}/{name}", active_dirs
                    )
        return unused

    def discard_replaced(self) -> None:
        """Delete this run's superseded writes. Only safe if no reader is still using them."""
        self.files.remove_own(self.unused_folders())

    def _unused_within(self, write_dir: str, active_dirs: set[str]) -> list[str]:
        """Return a write's superseded partitions, or `write_dir` if none of it is in use."""
        if write_dir in active_dirs:
            return []
        partition_dirs = {
            f"{write_dir}/{name}" for name in self.files.names(write_dir) if "=" in name
        }
        return (
            sorted(partition_dirs - active_dirs)
            if partition_dirs & active_dirs
            else [write_dir]
        )
