"""Offset and keyset (cursor) pagination over the fact table.

Fact rows have no primary key, so offset pages are sorted by all 21 columns. Tied rows are
identical, which makes pages deterministic. Fact rows derived from staging on the fly should also
include the pickup timestamp: unlike the date key, it supports Parquet predicate pushdown.
"""

import logging
from collections.abc import Iterator
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.operators.ordering import with_running_sums, with_range_partitions
from farelake.operators.sizing import broadcast_if_small
from farelake.schema import FACT_COLUMNS, PICKUP
from farelake.sources.records import create_dataframe
from farelake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from farelake.sources.tables import TABLE_SCHEMAS, read_table
from farelake.warehouse.fact import to_fact_rows, day_of, picked_up_within
from farelake.warehouse.rules import read_valid_trips

log = logging.getLogger(__name__)

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 500

# If the minutes a page spans contain more trips than this, ranking is distributed across tasks.
MAX_TRIPS_RANKED_TOGETHER = 100_000

# The date range grows by this factor with each scan needed to fill a cursor page.
_SEARCH_GROWTH_FACTOR = 16

_INVALID_LIMIT_MESSAGE = f"the limit must be between 1 and {MAX_PAGE_SIZE}"
_INVALID_OFFSET_MESSAGE = "the offset must not be negative"

_DAY, _MINUTE = "pickup_date_id", "pickup_time_id"
_FILTER_COLUMNS = ("vendor_id", "payment_type_id")
_MATCHES_FILTERS_SQL = " and ".join(
    f"(wanted.{column} is null or wanted.{column} = {column})"
    for column in _FILTER_COLUMNS
)


class PageRequest(NamedTuple):
    """An offset pagination request. Filters set to `None` are ignored; dates are yyyymmdd."""

    limit: int = DEFAULT_PAGE_SIZE
    offset: int = 0
    vendor_id: int | None = None
    payment_type_id: int | None = None
    pickup_date_from: int | None = None
    pickup_date_to: int | None = None


class Page(NamedTuple):
    """One page of sorted rows and its row count."""

    limit: int
    offset: int
    row_count: int
    items: DataFrame


class PageResults(NamedTuple):
    """Batch results: `pages` has one row per request, and `items` one row per trip on each page."""

    pages: DataFrame
    items: DataFrame


class Cursor(NamedTuple):
    """A trip's sort key for keyset pagination."""

    pickup_date_id: int
    pickup_time_id: int
    pickup_longitude: Decimal
    pickup_latitude: Decimal
    dropoff_longitude: Decimal
    dropoff_latitude: Decimal

    def __str__(self) -> str:
        return ",".join(map(str, self))

    @classmethod
    def parse(cls, text: str) -> "Cursor":
        """Parse a cursor from the comma-separated format produced by `str`."""
        date_id, time_id, *coordinates = text.split(",")
        return cls(int(date_id), int(time_id), *map(Decimal, coordinates))


class CursorPage(NamedTuple):
    """One page of rows and the next page's cursor, which is `None` if this page is empty."""

    items: DataFrame
    next_cursor: Cursor | None


def fetch_pages(fact: DataFrame, requests: DataFrame) -> PageResults:
    """Fetch a batch of pages at arbitrary offsets using two scans and no global sort.

    The first scan counts trips per minute to locate the days, then the minutes, that each page
    spans. The second fetches only those. Out-of-range requests get an error message in `refusal`.
    """
    requests = requests.selectExpr(
        "request_id",
        f"coalesce(page_limit, {DEFAULT_PAGE_SIZE}) as page_limit",
        "coalesce(page_offset, 0) as page_offset",
        f"struct({', '.join(_FILTER_COLUMNS)}) as wanted",
        "pickup_date_from",
        "pickup_date_to",
        f"""case when page_limit < 1 or page_limit > {MAX_PAGE_SIZE} then '{_INVALID_LIMIT_MESSAGE}'
                 when page_offset < 0 then '{_INVALID_OFFSET_MESSAGE}' end as refusal""",
    )
    counts = materialize(fact.groupBy(_DAY, _MINUTE, *_FILTER_COLUMNS).count())
    page_minutes, metrics = materialize_with_metrics(
        _find_page_minutes(
            counts, _find_page_days(counts, requests.filter("refusal is null"))
        ),
        days=F.collect_set(_DAY),
        is_crowded=F.expr(f"bool_or(candidates > {MAX_TRIPS_RANKED_TOGETHER})"),
    )
    pages = (
        requests.join(
            page_minutes.filter("is_first").drop("wanted"), "request_id", "left"
        )
        .select("request_id", "page_limit", "page_offset", "page_count", "refusal")
        .fillna(0, "page_count")
    )
    pruned_fact = fact.filter(F.col(_DAY).isin(metrics["days"]))
    if PICKUP in fact.columns:
        date_ranges = ((day, day) for day in map(day_of, metrics["days"]))
        pruned_fact = pruned_fact.filter(picked_up_within(date_ranges))
    return PageResults(
        pages, _fetch_page_items(pruned_fact, page_minutes, metrics["is_crowded"])
    )


def _find_page_days(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the days that each page spans."""
    daily_counts = counts.groupBy(_DAY, *_FILTER_COLUMNS).agg(
        F.sum("count").alias("count")
    )
    for column in _FILTER_COLUMNS:
        # Also emit each count under a null key to match requests that don't set this filter.
        daily_counts = daily_counts.withColumn(
            column, F.expr(f"explode(array_distinct(array({column}, null)))")
        )
    matched_counts = (
        daily_counts.withColumn("wanted", F.struct(*_FILTER_COLUMNS))
        .join(broadcast_if_small(requests), "wanted")
        .filter(f"({_DAY} < pickup_date_from or {_DAY} > pickup_date_to) is not true")
    )
    return _find_page_periods(matched_counts.withColumn("ahead", F.lit(0)), _DAY)


def _find_page_minutes(counts: DataFrame, days: DataFrame) -> DataFrame:
    """Find the minutes each page spans, with its row count and its offset (`skip`) within them."""
    matched_counts = counts.join(days, _DAY).filter(_MATCHES_FILTERS_SQL)
    over_request = "over (partition by request_id)"
    return _find_page_periods(matched_counts, _DAY, _MINUTE).selectExpr(
        "request_id",
        "wanted",
        _DAY,
        _MINUTE,
        "ahead <= page_offset as is_first",
        f"sum(trips) {over_request} as candidates",
        f"page_offset - min(ahead) {over_request} as skip",
        f"int(least(page_limit, max(ahead + trips) {over_request} - page_offset)) as page_count",
    )


def _find_page_periods(matched_counts: DataFrame, *period: str) -> DataFrame:
    """Find the periods each page spans, with trip counts in (`trips`) and before (`ahead`) each."""
    running_window = Window.partitionBy("request_id").orderBy(*period)
    preceding_count = (
        F.min("ahead").over(running_window)
        + F.sum("trips").over(running_window)
        - F.col("trips")
    )
    return (
        matched_counts.groupBy(
            "request_id", "page_limit", "page_offset", "wanted", *period
        )
        .agg(F.sum("count").alias("trips"), F.min("ahead").alias("ahead"))
        .withColumn("ahead", preceding_count)
        .filter("ahead + trips > page_offset and ahead - page_offset < page_limit")
    )


def _fetch_page_items(
    fact: DataFrame, page_minutes: DataFrame, is_crowded: bool
) -> DataFrame:
    """Rank the trips in `page_minutes` and return each page's rows. Duplicates rank as a group."""
    sort_order = [F.asc_nulls_last(column) for column in FACT_COLUMNS]
    candidates = (
        fact.join(broadcast_if_small(page_minutes), [_DAY, _MINUTE])
        .filter(_MATCHES_FILTERS_SQL)
        .groupBy("request_id", "skip", "page_count", *FACT_COLUMNS)
        .count()
    )
    if is_crowded:
        partitioned = with_range_partitions(candidates, ["request_id", *sort_order])
        ranked = with_running_sums(
            partitioned, ["request_id"], partitioned.range_no, ["position"], ["count"]
        )
    else:
        running_window = Window.partitionBy("request_id").orderBy(*sort_order)
        ranked = candidates.withColumn(
            "running_count", F.sum("count").over(running_window)
        )
    return (
        ranked.withColumn(
            "first_place", F.expr("greatest(running_count - count + 1 - skip, 1)")
        )
        .withColumn("last_place", F.expr("least(running_count - skip, page_count)"))
        .filter("first_place <= last_place")
        .selectExpr(
            "request_id",
            "explode(sequence(int(first_place), int(last_place))) as page_position",
            "page_count",
            *FACT_COLUMNS,
        )
    )


def list_trips(fact: DataFrame, request: PageRequest) -> Page:
    """Fetch a single page. Raises `ValueError` if the limit or offset is out of range."""
    _check_limit(request.limit)
    if request.offset < 0:
        raise ValueError(_INVALID_OFFSET_MESSAGE)
    filters = {
        "vendor_id =": request.vendor_id,
        "payment_type_id =": request.payment_type_id,
        f"{_DAY} >=": request.pickup_date_from,
        f"{_DAY} <=": request.pickup_date_to,
    }
    for comparison, value in filters.items():
        if value is not None:
            fact = fact.filter(f"{comparison} {value:d}")
    requests = create_dataframe(
        fact.sparkSession, [(0, *request)], TABLE_SCHEMAS["page_requests"]
    )
    pages, items = fetch_pages(fact, requests)
    sorted_items = items.orderBy("page_position").select(*FACT_COLUMNS)
    return Page(request.limit, request.offset, pages.first().page_count, sorted_items)


def list_trips_after_cursor(
    fact: DataFrame, cursor: Cursor | None, limit: int = MAX_PAGE_SIZE
) -> CursorPage:
    """Return the first `limit` trips after the cursor, plus any ties on the last sort key.

    Following `next_cursor` returns every later trip exactly once. The cursor's day is scanned
    first because it nearly always fills the page, followed by exponentially larger date ranges. One
    extra row is fetched to detect a tie at the page boundary, the only case that needs a rescan.
    """
    _check_limit(limit)
    key_columns, top_rows = Cursor._fields, fact.limit(0)
    for candidates in iter_scans_after_cursor(fact, cursor):
        top_rows = materialize(
            top_rows.union(candidates).orderBy(*key_columns).limit(limit + 1)
        )
        keys = sorted(Cursor(*row) for row in top_rows.select(*key_columns).collect())
        if len(keys) > limit:
            break
    if not keys:
        return CursorPage(top_rows.select(*FACT_COLUMNS), None)
    last_key = keys[:limit][-1]
    if keys[limit:] == [last_key]:
        on_last_day = F.col(_DAY) == last_key.pickup_date_id
        top_rows = top_rows.filter(~on_last_day).union(candidates.filter(on_last_day))
    return CursorPage(
        top_rows.filter(~_is_after_cursor(last_key))
        .select(*FACT_COLUMNS)
        .orderBy(*key_columns),
        last_key,
    )


def iter_scans_after_cursor(
    fact: DataFrame, cursor: Cursor | None
) -> Iterator[DataFrame]:
    """Yield the trips after a cursor in exponentially growing date ranges, up to `date.max`."""
    if cursor is None:
        yield fact
        return
    start = day_of(cursor.pickup_date_id).toordinal()
    num_days = 1
    while start <= date.max.toordinal():
        end = min(start + num_days - 1, date.max.toordinal())
        start_date = date.fromordinal(start)
        end_date = date.fromordinal(end)
        if PICKUP in fact.columns:
            in_date_range = picked_up_within([(start_date, end_date)])
        else:
            in_date_range = F.expr(
                f"{_DAY} between {start_date:%Y%m%d} and {end_date:%Y%m%d}"
            )
        yield fact.filter(in_date_range & _is_after_cursor(cursor))
        start = end + 1
        num_days = num_days * _SEARCH_GROWTH_FACTOR


def _is_after_cursor(cursor: Cursor) -> Column:
    """Build the `sort key > cursor` condition, expanded per column to allow predicate pushdown."""
    condition = F.lit(False)
    for name, value in reversed(cursor._asdict().items()):
        condition = (F.col(name) > value) | ((F.col(name) == value) & condition)
    return condition


def _check_limit(limit: int) -> None:
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(_INVALID_LIMIT_MESSAGE)


def read_listed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid staged trips in `data_dir` as fact rows, including the pickup timestamp."""
    return to_fact_rows(read_valid_trips(spark, data_dir), PICKUP)


def _fetch_requested_pages(spark: SparkSession, data_dir: str) -> PageResults:
    requests = read_table(spark, data_dir, "page_requests")
    return fetch_pages(read_listed_trips(spark, data_dir), requests)


def run_list_trips(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Return each requested page's trips and write page sizes and errors to a new directory."""
    results = _fetch_requested_pages(spark, data_dir)
    report = report or new_scratch_path(spark, "pages")
    results.pages.write.json(report)
    log.info(
        "each page's limit, offset and count, or why it is refused, is in %s", report
    )
    return results.items


def run_list_trip_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the limit, offset, row count and any validation error for each page request."""
    return _fetch_requested_pages(spark, data_dir).pages


# Noon on the last day of January, in the middle of the service area.
DEFAULT_CURSOR = Cursor.parse("20160131,720,-74.05,40.7,-74.0,40.7")


def run_list_trips_keyset(
    spark: SparkSession, data_dir: str, cursor: Cursor = DEFAULT_CURSOR
) -> DataFrame:
    """Return a maximum-size page of valid trips after the cursor and log the next cursor."""
    page = list_trips_after_cursor(read_listed_trips(spark, data_dir), cursor)
    log.info("next cursor: %s", page.next_cursor)
    return page.items
