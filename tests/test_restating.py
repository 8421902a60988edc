"""Test warehouse restatements: load rollbacks, rule changes and the financial close."""

from datetime import date

from farelake.plans import closing, reprocess, rollback
from farelake.warehouse.fact import FACT_TABLE
from tests.builders import make_df, killed_at_commit, trip
from tests.comparison import to_multiset, column


def test_rollback_removes_load_and_backfills_previously_skipped_trips(
    spark, store, codes
):
    days = {
        1: ["01-10"],
        2: ["02-05"],
        3: ["02-06", "07-01"],
        4: ["02-05", "02-06", "07-02"],
    }
    loads = {
        n: make_df(spark, [trip(f"2016-{day}", vendor_id=n) for day in days[n]])
        for n in days
    }
    for load_id, load_df in loads.items():
        with store.transaction() as txn:
            rollback.append_load(txn, load_id, load_df, codes)
    before = store.snapshot()
    with killed_at_commit(store):
        rollback.rollback_load(store, 3, loads, codes)
    after = rollback.rollback_load(store, 3, loads, codes)
    assert column(store.read(FACT_TABLE), "vendor_id") == [1, 2, 4, 4]
    assert after.folders(FACT_TABLE)[:2] == before.folders(FACT_TABLE)[:2]
    assert rollback.build_rollback_report(before, after, 3).orderBy(
        "pickup_date_id"
    ).collect() == [
        (20160110, 1, 0, 0, 1, 12),
        (20160205, 1, 0, 0, 1, 12),
        (20160206, 1, 1, 1, 1, 12),
        (20160701, 1, 1, 0, 0, 0),
        (20160702, 1, 0, 0, 1, 12),
    ]
    for missing_load_id in (3, 9):
        rollback.rollback_load(store, missing_load_id, loads, codes)
    assert store.snapshot().version == after.version


def test_rule_change_is_idempotent_and_skips_unaffected_partitions(spark, store, codes):
    trips = [
        trip("2016-02-01"),
        trip(seconds=10799),
        trip(seconds=10800),
        trip(rate_code_id=99),
    ]
    staged_df = make_df(spark, [*trips, trip(rate_code_id=99, fare_amount=0)])
    reprocess.split_staging(store, staged_df, codes)
    february_folders = store.snapshot().folders(FACT_TABLE, [201602])
    with killed_at_commit(store):
        reprocess.apply_rule_change(
            store, staged_df, codes, reprocess.DEFAULT_RULE_OVERRIDES
        )
    for expected_counts in ((1, 1, 1, 1), (2, 0, 0, 2)):
        report_df = reprocess.apply_rule_change(
            store, staged_df, codes, reprocess.DEFAULT_RULE_OVERRIDES
        )
        assert report_df.orderBy("pickup_date").first() == (
            date(2016, 1, 15),
            *expected_counts,
            24,
            24,
        )
        assert column(store.read(FACT_TABLE), "rate_code_id") == [1, 1, 99]
        assert column(store.read(reprocess.REJECTED_TABLE), "fare_amount") == [0, 9]
    assert store.snapshot().folders(FACT_TABLE, [201602]) == february_folders


def test_close_books_removes_duplicates_then_resends_then_reversed_trips(
    spark, store, codes
):
    original = trip("2016-01-15 23:59:30")
    reversed_trip = trip("2016-01-16 12:00", total_amount=30)
    trips = [
        original,
        original,
        trip("2016-01-16 00:00:30"),
        trip("2016-01-16 00:01:31"),
    ]
    trips += [reversed_trip, reversed_trip | {"passenger_count": 2}]
    trips.append(trip("2016-01-16 12:00", fare_amount=-9, total_amount=-30))
    for _ in range(2):
        closed_books = closing.close_books(store, make_df(spark, trips), codes)
    assert to_multiset(
        closing.build_revenue_bridge(closed_books).drop("vendor_id")
    ) == {
        (date(2016, 1, 15), 2, 24, 1, 12, 0, 0, 0, 0, 1, 12): 1,
        (date(2016, 1, 16), 4, 84, 0, 0, 1, 12, 1, 30, 2, 42): 1,
    }
    assert column(store.read(closing.REMOVED_TABLE), "reason") == [
        "copy",
        "resent",
        "reversed",
    ]
