"""The command line. Results go to standard output as JSON lines, messages to standard error.

The exit status is 1 if input was refused or a data test failed, so a scheduler can stop on it.
"""

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from decimal import Decimal
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import listing
from farelake.analytics.reports import (
    STANDARD_REPORTS,
    build_standard_report,
    trip_measures,
)
from farelake.catalog import discover_jobs
from farelake.plans import build, staging
from farelake.plans.access import open_warehouse
from farelake.plans.backfill import backfill_days
from farelake.plans.clean import CLEAN_TABLE, DEFAULT_FILE_COUNT, clean_files
from farelake.plans.compaction import compact_table
from farelake.plans.exports import WIDE_TABLE, publish_exports
from farelake.plans.incremental import read_fact_days
from farelake.plans.monthly import (
    RETRY_DELAY_SECONDS,
    read_delivery_results,
    load_deliveries,
)
from farelake.quality.files import PREVIEW_ROWS, profile_source_files
from farelake.session import get_session
from farelake.sources.code_lists import CodeLists, read_code_csvs, get_standard_codes
from farelake.sources.deliveries import find_deliveries
from farelake.sources.lease import AlreadyRunning, only_active_run
from farelake.sources.store import ConcurrentWrite, MissingTable, Snapshot, Store
from farelake.sources.trip_csv import preview_csv_file, stream_trip_files
from farelake.streaming.ingest import file_ingest
from farelake.warehouse.fact import FACT_TABLE

log = logging.getLogger(__name__)

Options = argparse.Namespace


class JobFailed(RuntimeError):
    """A job ran to its end, but found something that the caller should stop on."""


_EXPECTED_ERRORS = (
    AlreadyRunning,
    AnalysisException,
    ConcurrentWrite,
    FileNotFoundError,
    JobFailed,
    MissingTable,
    ValueError,
)


def profile(spark: SparkSession, options: Options) -> None:
    """Show the first rows of CSV files, and each column's apparent type and counts."""
    for path in options.files:
        rows = preview_csv_file(spark, path)
        _print_rows(rows.limit(PREVIEW_ROWS))
        _print_rows(profile_source_files(rows))


def clean(spark: SparkSession, options: Options) -> None:
    """Turn CSV files into typed Parquet, or refuse them all."""
    store = Store(spark, options.output)
    output = clean_files(
        store, options.files, options.file_count, options.rows_per_file
    )
    _print_json({"folder": output.folder, **output.checksum._asdict()})


def create_staging(spark: SparkSession, options: Options) -> None:
    """Create the empty staging table unless it exists."""
    staging.create_staging(Store(spark, options.warehouse))


def reload_staging(spark: SparkSession, options: Options) -> None:
    """Replace staging with clean Parquet files and reconcile the counts."""
    folder = _resolve_parquet_path(spark, options.source)
    result = staging.reload_staging(Store(spark, options.warehouse), folder)
    counts = {"rows_sent": result.rows_sent, "counts_match": result.counts_match}
    _print_json(counts | result.stored._asdict())


def append_csv(spark: SparkSession, options: Options) -> None:
    """Append CSV files straight to staging, stopping at a faulty one."""
    result = staging.append_csv_files(Store(spark, options.warehouse), options.files)
    for path, outcome in result.files.items():
        _print_json({"file": path, **outcome._asdict()})
    _print_json({"staging_rows": result.staging_rows})
    if any(outcome.status == "failed" for outcome in result.files.values()):
        raise JobFailed("a faulty file stopped the load")


def build_warehouse(spark: SparkSession, options: Options) -> None:
    """Build the star schema from staging, then test it."""
    store = Store(spark, options.warehouse)
    codes = _load_code_lists(spark, options)
    staged = store.read(staging.STAGING_TABLE)
    built = build.build_star(
        store, staged, codes, options.full_refresh, options.partition_by
    )
    _print_rows(build.count_table_rows(build.read_star_tables(built)))
    _require_passed(build.check_star(built))


def check(spark: SparkSession, options: Options) -> None:
    """Run the data tests on the stored star schema."""
    verdict = build.check_star(_load_warehouse_snapshot(spark, options))
    for result in verdict.results:
        _print_json(result.asDict())
    _require_passed(verdict)


def monthly(spark: SparkSession, options: Options) -> None:
    """Clean, stage, build and test each delivery that is not loaded yet."""
    store = Store(spark, options.warehouse)
    deliveries = find_deliveries(spark, options.deliveries)
    earlier = read_delivery_results(store.snapshot()).values()
    results = load_deliveries(
        store, deliveries, _load_code_lists(spark, options), options.retry_delay
    )
    for result in results:
        _print_json(result._asdict())
    if any(result.status == "refused" for result in results):
        raise JobFailed("some deliveries were refused")
    if any(result.failed_tests for result in results if result not in earlier):
        raise JobFailed("some data tests failed")


def report(spark: SparkSession, options: Options) -> None:
    """Print one of the standing reports."""
    star = build.read_star_tables(_load_warehouse_snapshot(spark, options))
    _print_rows(
        build_standard_report(options.name, trip_measures(star[FACT_TABLE]), star)
    )


def trips(spark: SparkSession, options: Options) -> None:
    """Print a page of trips."""
    request = listing.PageRequest(
        *(getattr(options, name) for name in listing.PageRequest._fields)
    )
    days = request.pickup_date_from, request.pickup_date_to
    page = listing.list_trips(
        read_fact_days(_load_warehouse_snapshot(spark, options), *days), request
    )
    items = [row.asDict() for row in page.items.collect()]
    _print_json(
        {
            "limit": page.limit,
            "offset": page.offset,
            "count": page.row_count,
            "items": items,
        }
    )


def trips_after(spark: SparkSession, options: Options) -> None:
    """Print the page of trips after a cursor, and the cursor of the next page."""
    first_day = options.cursor and options.cursor.pickup_date_id
    fact = read_fact_days(_load_warehouse_snapshot(spark, options), first_day, None)
    page = listing.list_trips_after_cursor(fact, options.cursor, options.limit)
    _print_rows(page.items)
    _print_json({"next_cursor": page.next_cursor and str(page.next_cursor)})


def sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL query on the stored tables and the views stg_trips and keyed_trips."""
    open_warehouse(spark, options.warehouse)
    _print_rows(spark.sql(options.query))


def dashboard(spark: SparkSession, options: Options) -> None:
    """Publish the five standing reports as JSON, each at its fixed path in a folder."""
    _print_json(
        publish_exports(
            _load_warehouse_snapshot(spark, options), options.output, STANDARD_REPORTS
        )
    )


def export(spark: SparkSession, options: Options) -> None:
    """Export one flat Parquet table for BI tools, at its fixed path in a folder."""
    paths = publish_exports(
        _load_warehouse_snapshot(spark, options), options.output, [WIDE_TABLE]
    )
    _print_json({"folder": paths[WIDE_TABLE]})


def backfill(spark: SparkSession, options: Options) -> None:
    """Replace a range of days in the fact table by all that was received for them."""
    store = Store(spark, options.warehouse)
    folders = [_resolve_parquet_path(spark, source) for source in options.sources]
    received = staging.read_clean_folders(spark, folders)
    codes = CodeLists(store.snapshot().read)
    backfill_days(store, received, codes, options.first_day, options.last_day)


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite a table's fragmented partitions into few files."""
    _print_json(
        {"rewritten": compact_table(Store(spark, options.warehouse), options.table)}
    )


def watch(spark: SparkSession, options: Options) -> None:
    """Load each CSV file that arrives in a folder into staging, exactly once."""
    job = file_ingest(stream_trip_files(spark, options.landing))
    job.start(Store(spark, options.warehouse), options.every).awaitTermination()


def status(spark: SparkSession, options: Options) -> None:
    """Show the folders of each table, the deliveries so far and the folders no longer in use."""
    tables = _load_warehouse_snapshot(spark, options)
    for table in tables.tables:
        _print_json({"table": table, "folders": tables.folders(table)})
    for result in read_delivery_results(tables).values():
        _print_json(result._asdict())
    _print_json(
        {"version": tables.version, "unused_folders": tables.store.unused_folders()}
    )


def job(spark: SparkSession, options: Options) -> None:
    """Run any audit, analysis or model on a folder of input tables."""
    result = discover_jobs()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _print_rows(result)


# The commands that change a store, each with the option that names it. The monthly chain and the
# exports take their lease themselves.
_OUTPUT_OPTION_BY_COMMAND = {clean: "output"} | dict.fromkeys(
    (
        create_staging,
        reload_staging,
        append_csv,
        build_warehouse,
        backfill,
        compact,
        watch,
    ),
    "warehouse",
)


def _writer_lock(spark: SparkSession, options: Options) -> AbstractContextManager:
    if options.run not in _OUTPUT_OPTION_BY_COMMAND:
        return nullcontext()
    return only_active_run(
        Store(spark, getattr(options, _OUTPUT_OPTION_BY_COMMAND[options.run]))
    )


def _load_warehouse_snapshot(spark: SparkSession, options: Options) -> Snapshot:
    return Store(spark, options.warehouse).snapshot()


def _load_code_lists(spark: SparkSession, options: Options) -> CodeLists:
    return (
        read_code_csvs(spark, options.codes)
        if options.codes
        else get_standard_codes(spark)
    )


def _resolve_parquet_path(spark: SparkSession, path: str) -> str:
    """The path itself, or the latest files if it is the output of `clean`."""
    cleaned = Store(spark, path).snapshot()
    return cleaned.folders(CLEAN_TABLE)[0] if CLEAN_TABLE in cleaned else path


def _require_passed(verdict: build.Verdict) -> None:
    if not verdict.passed:
        raise JobFailed(
            f"{len(verdict.failures)} of {len(verdict.results)} data tests failed"
        )


def _print_json(record: Mapping[str, Any]) -> None:
    def plain(value: object) -> float | str:
        return float(value) if isinstance(value, Decimal) else str(value)

    print(json.dumps(record, default=plain, ensure_ascii=False))


def _print_rows(frame: DataFrame) -> None:
    for row in frame.toLocalIterator():
        _print_json(row.asDict())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Options], None], warehouse: bool = True
    ) -> Callable:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        if warehouse:
            own.add_argument(
                "--warehouse", required=True, help="folder of the warehouse's tables"
            )
        return own.add_argument

    codes = "folder of the three code lists as CSV; without it, the built-in lists"
    parquet = "a folder of clean Parquet files, or the output folder of clean"

    add = command(profile, warehouse=False)
    add("files", nargs="+")

    add = command(clean, warehouse=False)
    add("files", nargs="+")
    add("--output", required=True)
    add("--file-count", type=int, default=DEFAULT_FILE_COUNT)
    add(
        "--rows-per-file",
        type=int,
        help="size the files by rows instead of counting them",
    )

    command(create_staging)

    add = command(reload_staging)
    add("source", help=parquet)

    add = command(append_csv)
    add("files", nargs="+")

    add = command(build_warehouse)
    add("--codes", help=codes)
    add(
        "--full-refresh",
        action="store_true",
        help="keep nothing of the fact table and calendar",
    )
    add("--partition-by", choices=("day", "month"), default="month")

    command(check)

    add = command(monthly)
    add("deliveries", help="folder with one subfolder of CSV files per delivery")
    add("--codes", help=codes)
    add("--retry-delay", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS")

    add = command(report)
    add("name", choices=STANDARD_REPORTS)

    add = command(trips)
    add("--limit", type=int, default=listing.DEFAULT_PAGE_SIZE)
    add("--offset", type=int, default=0)
    add("--vendor-id", type=int)
    add("--payment-type-id", type=int)
    add("--pickup-date-from", type=int, metavar="YYYYMMDD")
    add("--pickup-date-to", type=int, metavar="YYYYMMDD")

    add = command(trips_after)
    add("--cursor", type=listing.Cursor.parse, help="without it, the first page")
    add("--limit", type=int, default=listing.DEFAULT_PAGE_SIZE)

    add = command(sql)
    add("query")

    for publish in (dashboard, export):
        add = command(publish)
        add("--output", required=True)

    add = command(backfill)
    add("sources", nargs="+", help=f"each {parquet}")
    add("--first-day", type=int, required=True, metavar="YYYYMMDD")
    add("--last-day", type=int, required=True, metavar="YYYYMMDD")

    add = command(compact)
    add("--table", default=FACT_TABLE)

    add = command(watch)
    add("landing")
    add(
        "--every",
        help="such as '1 minute'; without it, take in what has arrived and stop",
    )

    command(status)

    add = command(job, warehouse=False)
    add("name", choices=discover_jobs(), metavar="NAME", help="one of: %(choices)s")
    add("data", help="folder of the input tables")
    add(
        "--output",
        help="a new folder for the result as Parquet; without it, rows are printed",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    spark = get_session()
    try:
        with _writer_lock(spark, options):
            options.run(spark, options)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
