"""Append-only streaming jobs for file ingestion, fact table loading and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import exact
from farelake.plans.incremental import fact_partitioning
from farelake.plans.quarantine import select_invalid_lines, good_rows, validate_lines
from farelake.plans.staging import STAGING_TABLE
from farelake.schema import TRIP_COLUMNS
from farelake.session import run_concurrently
from farelake.sources.code_lists import CodeLists
from farelake.sources.deliveries import FILE_KEY, with_file_key
from farelake.sources.scratch import persisted
from farelake.sources.store import Transaction
from farelake.sources.tables import read_codes, read_table
from farelake.streaming.history import BY_PICKUP_DAY, read_batch_history
from farelake.streaming.jobs import StreamJob
from farelake.streaming.replay import FileFeed, create_load_feed, replay
from farelake.warehouse.fact import to_fact_rows
from farelake.warehouse.rules import valid_trips

ARRIVAL_QUARANTINE_TABLE = "quarantined_arrivals"
INGEST_LOG_TABLE = "ingested_files"
LIVE_FACT_TABLE = "live_fact_trips"
BASELINE_TABLE = "trips_stored_before"
UNSEEN_TABLE = "unseen_trips"


def file_ingest(lines: DataFrame) -> StreamJob:
    """Build a job that stages valid lines, quarantines invalid ones and logs each file.

    `lines` is the output of `stream_trip_files`. All three tables are updated in a single commit.
    Headers are not validated.
    """
    raw_lines = lines.withColumn("header_ok", F.lit(True))
    validated_lines = validate_lines(raw_lines, "source_file")

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        file_stats = batch.groupBy("source_file").agg(
            F.expr("count_if(reason is null) as staged_rows"),
            F.expr("count(reason) as quarantined_rows"),
            exact.total("total_amount", "reason is null").alias("sum_total_amount"),
        )
        with persisted(batch):
            txn.append(STAGING_TABLE, good_rows(batch))
            run_concurrently(
                batch.sparkSession,
                lambda: txn.append(
                    ARRIVAL_QUARANTINE_TABLE, select_invalid_lines(batch)
                ),
                lambda: txn.append(INGEST_LOG_TABLE, file_stats),
            )

    return StreamJob("file_ingest", validated_lines, process_batch)


def fact_append(loads: DataFrame, codes: CodeLists) -> StreamJob:
    """Build a job that appends valid trips as fact rows with `load_no`, including late arrivals."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(LIVE_FACT_TABLE, batch, fact_partitioning())

    return StreamJob(
        "fact_append", to_fact_rows(valid_trips(loads, codes), "load_no"), process_batch
    )


def dedup_trips(records: DataFrame, baseline: DataFrame) -> StreamJob:
    """Build a job that deduplicates incoming records and drops those already in `baseline`.

    The deduplication state is the output table plus a day-partitioned copy of `baseline` written by
    the first batch. Unlike streaming `dropDuplicates`, this removes duplicates within each task
    before the shuffle.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        if BASELINE_TABLE not in txn:
            txn.append(BASELINE_TABLE, baseline.select(*TRIP_COLUMNS), BY_PICKUP_DAY)
        txn.create(UNSEEN_TABLE, batch, BY_PICKUP_DAY)
        with persisted(batch):
            history = read_batch_history(batch, txn, BASELINE_TABLE, UNSEEN_TABLE)
            new_records = (
                history.withColumn("is_known", F.lit(True))
                .union(batch.withColumn("is_known", F.lit(False)))
                .groupBy(*TRIP_COLUMNS)
                .agg(F.bool_or("is_known").alias("is_known"))
                .filter("not is_known")
            )
            txn.append(UNSEEN_TABLE, new_records.drop("is_known"))

    return StreamJob("dedup_trips", records.select(*TRIP_COLUMNS), process_batch)


def run_stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files and return one summary row per file that has data lines."""
    feed = FileFeed(read_table(spark, data_dir, "trip_file_lines"))
    snapshot = replay(file_ingest(feed.stream), feed)
    return (
        with_file_key(snapshot.read(INGEST_LOG_TABLE))
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            F.sum("quarantined_rows").alias("quarantined_rows"),
            exact.grand_total("sum_total_amount").alias("sum_total_amount"),
        )
    )


def run_stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental loads and return the appended fact rows."""
    feed = create_load_feed(spark, data_dir)
    return replay(fact_append(feed.stream, read_codes(spark, data_dir)), feed).read(
        LIVE_FACT_TABLE
    )


def run_stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental loads and return the distinct records not already in staging."""
    feed = create_load_feed(spark, data_dir)
    job = dedup_trips(feed.stream, read_table(spark, data_dir, "staged_trips"))
    return replay(job, feed).read(UNSEEN_TABLE)
