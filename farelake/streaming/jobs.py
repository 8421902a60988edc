"""Run streaming jobs that write to a store with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.session import session_settings
from farelake.sources.scratch import persisted
from farelake.sources.store import Partitioning, Store, Transaction

BatchStep = Callable[[Transaction, DataFrame], object]

# Renames are already atomic on a mounted file system. Spark's default checkpoint file manager
# spawns several shell commands per checkpoint file to guarantee atomicity.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler that applies each micro-batch to a store's tables.

    Jobs do not set watermarks, because trips can arrive days late and must not be dropped.
    """

    name: str
    stream: DataFrame
    apply_batch: BatchStep
    output_mode: str = "append"

    def start(
        self, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint in the store.

        With a `trigger_interval` such as '1 minute', the query runs until stopped. Otherwise it
        processes all available data and terminates.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.root}/_streams/{self.name}")
            .foreachBatch(
                lambda batch, batch_id: self.commit_batch(store, batch, batch_id)
            )
            .trigger(**trigger)
        )
        # The query copies the session config at startup, so the overrides outlive this block.
        with session_settings(self.stream.sparkSession, self._default_settings(store)):
            return writer.start()

    def commit_batch(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch and record its ID in the same transaction, making replays idempotent."""
        with store.transaction() as txn:
            last_batch_id = txn.notes.get(f"stream:{self.name}", -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the saved progress of {self.name} is behind its tables"
                )
            if batch_id > last_batch_id:
                self.apply_batch(txn, batch)
                txn.notes[f"stream:{self.name}"] = batch_id
            else:
                # Spark only commits a batch's state once the batch has been fully consumed.
                batch.write.format("noop").mode("append").save()

    def _default_settings(self, store: Store) -> dict[str, str]:
        settings = {}
        if store.files.uri(store.root).startswith("file:"):
            settings |= _CHECKPOINT_MANAGER_CONF
        if self.output_mode != "append":
            # Limit the partition count, since each state store partition writes files every batch.
            cores = self.stream.sparkSession.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(min(max(cores, 8), 200))
        return settings


def replace_table(table: str) -> BatchStep:
    """Return a batch handler that overwrites `table`, for streams in complete output mode."""
    return lambda txn, batch: txn.replace(table, batch)


def upsert_into(
    table: str, key_columns: Sequence[str], partitioning: Partitioning
) -> BatchStep:
    """Return a batch handler that upserts on a non-null key, rewriting only affected partitions."""

    def upsert(txn: Transaction, batch: DataFrame) -> None:
        txn.create(table, batch, partitioning)
        with persisted(batch):
            partitions = partitioning.found_in(batch)
            unchanged = txn.read(table, partitions).join(
                batch, list(key_columns), "left_anti"
            )
            txn.replace_partitions(table, unchanged.unionByName(batch), partitions)

    return upsert
