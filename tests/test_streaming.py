"""Tests for streaming jobs: crash recovery and late or out-of-order data."""

from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelake.schema import LOAD_SCHEMA
from farelake.sources.store import Store
from farelake.streaming import corrections, ingest, monitors
from farelake.streaming.jobs import StreamJob, replace_table
from tests.builders import make_arrow_table, make_df, trip
from tests.comparison import to_multiset, column


class LandingZone:
    """A landing directory for Parquet loads and the stream that reads from it."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self._folder = folder
        self.stream = spark.readStream.schema(LOAD_SCHEMA).parquet(str(folder))

    def add(self, load_no: int, *trips: dict) -> None:
        table = make_arrow_table(
            ({"load_no": load_no} | row for row in trips), LOAD_SCHEMA
        )
        pq.write_table(table, self._folder / f"{uuid4()}.parquet")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def run_to_completion(job, store) -> None:
    job.start(store).awaitTermination()


def simulate_crash(job, store, after_publishing: bool) -> None:
    """Fail the job's next micro-batch before Spark marks it as committed in the checkpoint."""
    original_commit = Store.commit

    def failing_commit(self, change):
        if after_publishing:
            original_commit(self, change)
        raise OSError("the machine is gone")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="the machine is gone"):
            run_to_completion(job, store)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_fact_append_is_exactly_once_after_crash(
    landing, store, codes, after_publishing
):
    job = ingest.fact_append(landing.stream, codes)
    landing.add(1, trip(), trip(), trip(fare_amount=0))
    simulate_crash(job, store, after_publishing)
    landing.add(2, trip("2015-01-01"))
    run_to_completion(job, store)
    run_to_completion(job, store)
    assert column(store.read(ingest.LIVE_FACT_TABLE), "load_no") == [1, 1, 2]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_hourly_revenue_recovers_state_after_crash(
    landing, store, codes, after_publishing
):
    job = monitors.hourly_revenue(landing.stream, codes)
    landing.add(1, trip())
    simulate_crash(job, store, after_publishing)
    landing.add(2, trip(total_amount=None, tip_amount=0.8))
    run_to_completion(job, store)
    run_to_completion(job, store)
    revenue_df = store.read(monitors.HOURLY_REVENUE_TABLE)
    assert to_multiset(revenue_df) == {
        (datetime(2016, 1, 15, 12), "Credit card", 2, 12, 3): 1
    }


def test_checkpoint_reset_fails_instead_of_skipping_rows(spark, landing, store):
    job = StreamJob("copy", landing.stream, replace_table("copy"))
    job.commit_batch(store, spark.range(1), 5)
    landing.add(1, trip())
    with pytest.raises(StreamingQueryException, match="behind its tables"):
        run_to_completion(job, store)


def test_deduplicates_trips_across_restarts(spark, landing, store):
    existing_trip = trip(vendor_id=1)
    undated_trip = trip(vendor_id=2, tpep_pickup_datetime=None)
    job = ingest.dedup_trips(landing.stream, make_df(spark, [existing_trip]))
    landing.add(1, existing_trip, undated_trip, undated_trip)
    run_to_completion(job, store)
    landing.add(2, undated_trip, trip(vendor_id=1, tip_amount=None))
    run_to_completion(job, store)
    assert column(store.read(ingest.UNSEEN_TABLE), "vendor_id") == [1, 2]


def test_late_pickup_merges_two_sessions(landing, store, codes):
    job = monitors.pickup_sessions(landing.stream, codes)
    landing.add(
        1,
        trip("2016-03-13 01:50"),
        trip("2016-03-13 02:10"),
        trip("2016-03-13 02:20:01"),
    )
    run_to_completion(job, store)
    assert column(monitors.read_sessions(store.snapshot()), "trip_count") == [1, 1, 1]
    landing.add(2, trip("2016-03-13 02:00"))
    run_to_completion(job, store)
    assert column(monitors.read_sessions(store.snapshot()), "trip_count") == [1, 3]


def test_session_spans_midnight(landing, store, codes):
    landing.add(
        1,
        trip("2016-01-31 23:55"),
        trip("2016-02-01 00:05"),
        trip("2016-02-01 00:15:01"),
    )
    run_to_completion(monitors.pickup_sessions(landing.stream, codes), store)
    first_session = (
        monitors.read_sessions(store.snapshot()).orderBy("first_pickup").first()
    )
    assert first_session[2:] == (
        datetime(2016, 1, 31, 23, 55),
        datetime(2016, 2, 1, 0, 5),
        2,
    )


@pytest.mark.parametrize("name", ["dedup", "revenue", "join", "sessions"])
def test_batch_does_not_read_or_rewrite_other_partitions(spark, store, codes, name):
    def make_job(day: str) -> StreamJob:
        batch_df = make_df(spark, [{"load_no": 1} | trip(day)], LOAD_SCHEMA)
        return {
            "dedup": lambda: ingest.dedup_trips(
                batch_df, make_df(spark, [trip("2016-01-10 08:00")])
            ),
            "revenue": lambda: corrections.corrected_revenue(batch_df),
            "join": lambda: corrections.correction_join(batch_df, batch_df),
            "sessions": lambda: monitors.pickup_sessions(batch_df, codes),
        }[name]()

    first_job = make_job("2016-01-10")
    second_job = make_job("2016-01-11")
    first_job.commit_batch(store, first_job.stream, 0)
    files = set(Path(store.root).glob("*/*/day=20160110/*.parquet"))
    for file in files:
        file.write_bytes(b"corrupted for the test, so that reading it fails")
    second_job.commit_batch(store, second_job.stream, 1)
    assert files and set(Path(store.root).glob("*/*/day=20160110/*.parquet")) == files
    assert list(Path(store.root).glob("*/*/day=20160111"))


def test_pickup_is_counted_in_four_sliding_windows(landing, store, codes):
    landing.add(
        1, trip("2016-01-15 11:59:59"), trip("2016-01-15 12:00", passenger_count=3)
    )
    run_to_completion(monitors.sliding_demand(landing.stream, codes), store)
    demand = store.read(monitors.SLIDING_DEMAND_TABLE).orderBy("window_start").collect()
    assert [
        (f"{row.window_start:%H:%M}", row.trip_count, row.passengers) for row in demand
    ] == [
        ("11:00", 1, 1),
        ("11:15", 2, 4),
        ("11:30", 2, 4),
        ("11:45", 2, 4),
        ("12:00", 1, 3),
    ]


def test_alerts_only_when_invalid_rate_exceeds_five_percent(landing, store, codes):
    invalid_trip = trip(fare_amount=None, store_and_fwd_flag="Y")
    landing.add(1, invalid_trip, *[trip(store_and_fwd_flag="y")] * 19)
    landing.add(2, invalid_trip, *[trip()] * 18, trip(vendor_id=None))
    run_to_completion(monitors.quality_alerts(landing.stream, codes), store)
    assert to_multiset(store.read(monitors.ALERT_TABLE)) == {
        (1, 1, 20, 1, 1, False): 1,
        (2, 1, 19, 1, 1, True): 1,
        (2, None, 1, 0, 0, False): 1,
    }


def test_out_of_order_load_does_not_overwrite_newer_correction(landing, store):
    job = corrections.corrected_revenue(landing.stream)
    for load_no, amount, revenue, corrected_count in (
        (2, 20, 20, 0),
        (1, 30, 20, 1),
        (3, 5, 5, 1),
    ):
        landing.add(load_no, trip(total_amount=amount))
        run_to_completion(job, store)
        totals_df = store.read(corrections.CORRECTED_REVENUE_TABLE)
        assert to_multiset(totals_df) == {
            (date(2016, 1, 15), 1, revenue, corrected_count): 1
        }


def test_join_matches_correction_arriving_before_original(
    spark, landing, store, tmp_path
):
    originals_landing = LandingZone(spark, tmp_path / "originals")
    job = corrections.correction_join(originals_landing.stream, landing.stream)
    landing.add(1, trip(total_amount=15), trip())
    run_to_completion(job, store)
    for _ in range(2):
        originals_landing.add(0, trip())
        run_to_completion(job, store)
        assert column(store.read(corrections.CORRECTION_TABLE), "difference") == [3]


def test_late_data_cutoff_uses_only_earlier_loads_and_survives_restart(
    landing, store, codes
):
    job = corrections.late_routing(landing.stream, codes)
    landing.add(1, trip("2016-03-05 12:00"))
    run_to_completion(job, store)
    landing.add(1, trip("2016-03-01"))
    landing.add(2, trip("2016-03-04 12:00"), trip("2016-03-04 11:59:59", vendor_id=2))
    run_to_completion(job, store)
    assert column(store.read(corrections.LATE_TABLE), "vendor_id") == [2]
    assert column(store.read(corrections.ON_TIME_TABLE), "on_time_trips") == [1, 1, 1]
