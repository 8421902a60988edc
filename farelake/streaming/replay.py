"""Replay stored data as a stream to backfill a streaming table or test a job.

A feed copies the data to the application's scratch directory and moves it to a landing directory in
batches (`waves`). The job restarts from its checkpoint for each batch.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schema import PICKUP
from farelake.sources.deliveries import write_delivery_files
from farelake.sources.files import SCAN_OPTIONS, FileSystem, create_file_stream_reader
from farelake.sources.records import create_empty_dataframe
from farelake.sources.scratch import new_scratch_path
from farelake.sources.store import Snapshot, Store
from farelake.sources.tables import read_table
from farelake.sources.trip_csv import stream_trip_files
from farelake.streaming.jobs import StreamJob

NUM_REPLAY_BATCHES = 3


class Feed:
    """A replay source with a `stream` over a landing directory and a queue of pending batches."""

    stream: DataFrame

    def __init__(self, spark: SparkSession):
        feed_dir = new_scratch_path(spark, "feed")
        self._files = FileSystem(spark, feed_dir)
        self._pending = f"{feed_dir}/pending"
        self._landing = f"{feed_dir}/landing"
        self._files.make_folder(self._landing)
        self.waves: list[list[str]] = []

    def land_next_wave(self) -> None:
        for name in self.waves.pop(0) if self.waves else ():
            self._files.move(f"{self._pending}/{name}", f"{self._landing}/{name}")

    def _pending_folders(self) -> list[str]:
        return [name for name in self._files.names(self._pending) if "=" in name]

    def _plan_waves(self, folders: list[str], num_batches: int) -> None:
        batch_size = max(math.ceil(len(folders) / num_batches), 1)
        self.waves = [
            folders[i : i + batch_size] for i in range(0, len(folders), batch_size)
        ]


class RowFeed(Feed):
    """A feed that replays rows as Parquet files, in ascending order of an integer `arrival_order`."""

    def __init__(
        self,
        rows: DataFrame,
        arrival_order: Column,
        num_batches: int = NUM_REPLAY_BATCHES,
    ):
        super().__init__(rows.sparkSession)
        rows.withColumn("arrival", arrival_order).write.partitionBy("arrival").parquet(
            self._pending
        )
        sorted_folders = sorted(
            self._pending_folders(), key=lambda name: int(name.partition("=")[2])
        )
        self._plan_waves(sorted_folders, num_batches)
        reader = (
            create_file_stream_reader(rows.sparkSession)
            .schema(rows.schema)
            .options(**SCAN_OPTIONS)
        )
        self.stream = reader.parquet(self._landing)


class FileFeed(Feed):
    """A feed that replays raw lines as CSV files, grouped by delivery."""

    def __init__(self, lines: DataFrame, num_batches: int = NUM_REPLAY_BATCHES):
        super().__init__(lines.sparkSession)
        write_delivery_files(lines, self._pending)
        self._plan_waves(self._pending_folders(), num_batches)
        self.stream = stream_trip_files(lines.sparkSession, self._landing)


def create_load_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Create a feed that replays the incremental loads from `data_dir` in `load_no` order."""
    return RowFeed(read_table(spark, data_dir, "trip_loads"), F.col("load_no"))


def create_shuffled_feed(trips: DataFrame) -> Feed:
    """Create a feed that hash-partitions trips into batches so they arrive out of order."""
    return RowFeed(trips, F.pmod(F.xxhash64(PICKUP), F.lit(NUM_REPLAY_BATCHES)))


def replay(job: StreamJob, *feeds: Feed) -> Snapshot:
    """Run a job on a temporary store until all feeds are exhausted and return the final snapshot."""
    spark = job.stream.sparkSession
    store = Store.temporary(spark, job.name)
    while any(feed.waves for feed in feeds):
        for feed in feeds:
            feed.land_next_wave()
        job.start(store).awaitTermination()
    if not store.snapshot().tables:
        job.commit_batch(store, create_empty_dataframe(spark, job.stream.dtypes), 0)
    return store.snapshot()
