"""Tests for table maintenance jobs: merges, backfills, compaction and incremental summaries."""

from collections import Counter
from contextlib import ExitStack
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from farelake.operators.checksum import ReconciliationError
from farelake.plans import compaction, merge, summaries
from farelake.plans.backfill import backfill_days
from farelake.plans.build import build_star, check_star
from farelake.plans.incremental import fact_partitioning
from farelake.quality.staged_rows import quarantine_rejected
from farelake.session import map_concurrently, session_settings
from farelake.sources.scratch import materialize_with_metrics
from farelake.sources.store import Transaction
from farelake.sql_text import with_shared_ctes
from farelake.warehouse.fact import FACT_TABLE, fact_trips
from tests.builders import make_df, killed_at_commit, trip, write_data_folder
from tests.comparison import assert_same_table, to_multiset, column, run_sql
from tests.odd_rows import EDGE_CASE_LOADS, EDGE_CASE_TRIPS
from tests.stages import measured_stages


@pytest.mark.parametrize("rewrite_at_share", [0, 1000], ids=["rewritten", "pending"])
def test_merge_inserts_updates_deletes_and_reinserts_trips(
    spark, store, codes, rewrite_at_share
):
    def merge_and_read(load_no: int, *trips: dict) -> Counter:
        load_df = make_df(spark, trips)
        merge.merge_load(
            store, load_no, load_df, codes, rewrite_at_share=rewrite_at_share
        )
        current_df = merge.read_current_trips(store.snapshot())
        return to_multiset(current_df.select("vendor_id", "load_no", "total_amount"))

    merge_and_read(0, trip(vendor_id=1), trip(vendor_id=2), trip(vendor_id=None))
    initial_folders = store.snapshot().folders(merge.SETTLED_TABLE)
    changes = (
        trip(vendor_id=1, total_amount=5),
        trip(vendor_id=1, total_amount=None),
        trip(vendor_id=1, total_amount=99, fare_amount=0),
        trip(vendor_id=2, fare_amount=0),
        trip(vendor_id=3),
    )
    with killed_at_commit(store):
        merge_and_read(1, *changes)
    assert (
        merge_and_read(1, *changes)
        == merge_and_read(1, *changes)
        == {(1, 1, 5): 1, (3, 1, 12): 1}
    )
    after_reinsert = merge_and_read(
        2, trip(vendor_id=2), trip(vendor_id=3, passenger_count=0)
    )
    assert after_reinsert == {(1, 1, 5): 1, (2, 2, 12): 1}
    folders_unchanged = store.snapshot().folders(merge.SETTLED_TABLE) == initial_folders
    assert folders_unchanged == (rewrite_at_share > 0)


@pytest.mark.parametrize("period", ["day", "month"])
def test_backfill_overwrites_only_requested_date_range(spark, store, codes, period):
    existing_trips = [
        trip(day) for day in ("2016-01-05", "2016-02-21", "2016-02-22", "2016-02-23")
    ] * 2
    before = build_star(store, make_df(spark, existing_trips), codes, period=period)
    late_trips = [
        trip(pickup)
        for pickup in ("2016-02-21 10:00", "2016-03-03 23:59:59", "2016-03-04")
    ]
    source_df = make_df(spark, [existing_trips[2], existing_trips[2], *late_trips])
    with killed_at_commit(store):
        backfill_days(store, source_df, codes, 20160222, 20160303)
    assert store.read(FACT_TABLE).count() == len(existing_trips)
    for _ in range(2):
        backfill_days(store, source_df, codes, 20160222, 20160303)
        daily_counts = Counter(column(store.read(FACT_TABLE), "pickup_date_id"))
        assert daily_counts == {20160105: 2, 20160221: 2, 20160222: 1, 20160303: 1}
    jan_partitions = before.partitions(FACT_TABLE)[:1]
    assert store.snapshot().folders(FACT_TABLE, jan_partitions) == before.folders(
        FACT_TABLE, jan_partitions
    )
    assert check_star(store.snapshot()).passed


@pytest.fixture
def fragmented(spark, store, codes):
    """Return a store whose fact table has several files for January and one for March."""
    for trips in (EDGE_CASE_TRIPS, [trip(), trip("2016-03-01")], [trip()]):
        with store.transaction() as txn:
            txn.append(
                FACT_TABLE,
                fact_trips(make_df(spark, trips), codes),
                fact_partitioning(),
            )
    return store


def test_compaction_preserves_rows_and_is_idempotent(fragmented):
    before = to_multiset(fragmented.read(FACT_TABLE))
    with killed_at_commit(fragmented):
        compaction.compact_table(fragmented, FACT_TABLE)
    assert to_multiset(fragmented.read(FACT_TABLE)) == before
    rewritten_partitions = compaction.compact_table(fragmented, FACT_TABLE)
    assert 201601 in rewritten_partitions and 201603 not in rewritten_partitions
    assert to_multiset(fragmented.read(FACT_TABLE)) == before
    assert set(fragmented.snapshot().file_counts(FACT_TABLE).values()) == {1}
    assert compaction.compact_table(fragmented, FACT_TABLE) == []


def test_compaction_does_not_commit_if_reconciliation_fails(fragmented, monkeypatch):
    original_append = Transaction.append
    version = fragmented.snapshot().version

    def append_corrupted(txn, table, df):
        return original_append(txn, table, df.withColumn("extra", df.mta_tax))

    monkeypatch.setattr(Transaction, "append", append_corrupted)
    with pytest.raises(ReconciliationError):
        compaction.compact_table(fragmented, FACT_TABLE)
    assert fragmented.snapshot().version == version


def test_partitioned_append_and_compaction_do_not_buffer_rows(spark, store):
    def measure_peak_memory(table: str, row_count: int) -> int:
        load_df = spark.range(0, row_count, 1, 1).selectExpr(
            "int(20160101 + id % 2 * 100) as pickup_date_id",
            "repeat(id % 10, 1000) as note",
        )
        with measured_stages(spark) as stages:
            with store.transaction() as txn:
                append = partial(
                    txn.append, table, partitioning=fact_partitioning("month")
                )
                map_concurrently(spark, append, [load_df, load_df])
            assert compaction.compact_table(store, table) == [201601, 201602]
        return max(
            stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
        )

    assert measure_peak_memory("large", 200_000) <= measure_peak_memory("small", 100)


def test_session_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(session_settings(spark, {key: "3"}))
        first.close()
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key, None) is None


def test_compacted_partitions_contain_valid_rows_from_all_loads(spark, tmp_path):
    write_data_folder(
        tmp_path, staged_trips=EDGE_CASE_TRIPS, trip_loads=EDGE_CASE_LOADS
    )
    months_df = compaction.run_fact_compaction(spark, str(tmp_path))
    assert months_df.filter("files_after not between 1 and files_before").isEmpty()
    reference_sql = with_shared_ctes(compaction.MONTH_TOTALS_SQL)
    actual = months_df.drop("files_before", "files_after").toArrow()
    assert_same_table(actual, run_sql(tmp_path, reference_sql))


def test_summary_merge_is_idempotent_per_load(spark, store, codes):
    initial_df = make_df(spark, [trip(tip_amount=1)])
    late_df = make_df(spark, [trip(tip_amount=0.01)])
    assert summaries.merge_into_summary(store, 1, initial_df, codes)
    with killed_at_commit(store):
        summaries.merge_into_summary(store, 2, late_df, codes)
    assert summaries.merge_into_summary(store, 2, late_df, codes)
    assert not summaries.merge_into_summary(store, 1, initial_df, codes)
    (row,) = summaries.read_summary(store).collect()
    assert (row.trip_count, row.revenue, str(row.avg_tip), row.last_load_no) == (
        2,
        24,
        "0.51",
        2,
    )


def test_calendar_extends_in_both_directions_and_detects_gaps(spark, store):
    wider_range_df = make_df(spark, [trip("2016-02-27"), trip("2016-03-01")])
    for load_no, load_df in enumerate(
        (make_df(spark, []), make_df(spark, [trip("2016-02-28")]), wider_range_df)
    ):
        summaries.extend_calendar(store, load_no, load_df)
    summaries.extend_calendar(store, 3, wider_range_df)
    calendar_df = store.read(summaries.CALENDAR_TABLE)
    expected = [(20160227, 2), (20160228, 1), (20160229, 2), (20160301, 2)]
    assert sorted(calendar_df.select("date_id", "added_by_load").collect()) == expected
    store.publish(summaries.CALENDAR_TABLE, calendar_df.filter("date_id <> 20160229"))
    with pytest.raises(ReconciliationError, match="lacks 1 days"):
        summaries.extend_calendar(store, 4, wider_range_df)


def test_calendar_covers_outlier_dates_before_gregorian_cutover(spark, store):
    summaries.extend_calendar(
        store, 0, make_df(spark, [trip("1582-10-10"), trip("1582-10-20")])
    )
    assert store.read(summaries.CALENDAR_TABLE).count() == 11


def test_task_retry_does_not_double_count_rows(spark, store, codes):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    staged_df = make_df(spark, [trip(), trip(fare_amount=0)] * 20)
    flaky_df = staged_df.mapInArrow(fail_first_attempt, staged_df.schema)
    assert (
        column(quarantine_rejected(store, flaky_df, codes), "failed_rules")
        == ["fare"] * 20
    )
    assert materialize_with_metrics(flaky_df, rows=F.count("*"))[1] == {"rows": 40}
