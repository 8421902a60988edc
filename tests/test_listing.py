"""Tests for offset and cursor pagination of the fact table."""

from collections import Counter

import pytest

from farelake.analytics import listing
from farelake.analytics.listing import PageRequest, list_trips_after_cursor, list_trips
from farelake.sources.scratch import materialize
from farelake.warehouse.fact import fact_trips
from tests.builders import make_df, generate_city_trips, trip
from tests.comparison import to_multiset


@pytest.fixture(scope="module")
def fact(spark, codes):
    """Build a fact table with sparse trips, a busy day and a minute of ties and duplicates."""
    busy_day_trips = [trip(f"2016-01-15 13:{minute:02}") for minute in range(45)]
    ties = [trip(tip_amount=tip) for tip in (None, 1, 2)] * 10
    return materialize(
        fact_trips(
            make_df(spark, generate_city_trips(30) + busy_day_trips + ties), codes
        )
    )


@pytest.mark.parametrize("ranked_together", [1000, 10], ids=["quiet", "crowded"])
def test_page_is_slice_of_filtered_and_sorted_trips(fact, monkeypatch, ranked_together):
    monkeypatch.setattr(listing, "MAX_TRIPS_RANKED_TOGETHER", ranked_together)
    matching_rows = fact.filter(
        "vendor_id = 1 and pickup_date_id >= 20160115"
    ).collect()
    sorted_rows = sorted(
        matching_rows, key=lambda row: [(value is None, value or 0) for value in row]
    )
    page = list_trips(fact, PageRequest(20, 15, vendor_id=1, pickup_date_from=20160115))
    assert page[:3] == (20, 15, 20)
    assert page.items.collect() == sorted_rows[15:35]


def test_offset_past_end_returns_empty_page(fact):
    page = list_trips(fact, PageRequest(offset=105))
    assert page[:3] == (50, 105, 0) and page.items.isEmpty()


@pytest.mark.parametrize(
    ("limit", "offset", "reason"),
    [(0, 0, "limit"), (501, 0, "limit"), (1, -1, "offset")],
)
def test_out_of_range_request_raises_with_reason(fact, limit, offset, reason):
    with pytest.raises(ValueError, match=reason):
        list_trips(fact, PageRequest(limit, offset))


def test_cursor_pagination_returns_every_trip_exactly_once(fact):
    seen = Counter()
    page = list_trips_after_cursor(fact, None, limit=20)
    while page.next_cursor:
        seen += to_multiset(page.items)
        page = list_trips_after_cursor(fact, page.next_cursor, limit=20)
    assert seen == to_multiset(fact)
