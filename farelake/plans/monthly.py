"""The monthly pipeline: clean a delivery, reload staging, load the warehouse and run data tests.

Every stage is atomic and idempotent, so an interrupted run can simply be restarted. Cleaning
doesn't depend on the warehouse, so later deliveries are cleaned while earlier ones load. Each
delivery's cleaned files are retained for backfills.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, TypeVar
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.build import build_star, check_star
from farelake.plans.clean import CleanOutput, DeliveryRefused, clean_files
from farelake.plans.staging import STAGING_TABLE, create_staging, reload_staging
from farelake.session import run_concurrently, started_jobs
from farelake.sources.code_lists import CodeLists
from farelake.sources.deliveries import read_deliveries
from farelake.sources.lease import only_active_run
from farelake.sources.records import create_dataframe
from farelake.sources.store import ROWS_PER_FILE, Snapshot, Store
from farelake.sources.tables import read_codes
from farelake.warehouse.fact import FACT_TABLE

log = logging.getLogger(__name__)

Result = TypeVar("Result")

RETRY_DELAY_SECONDS = 300.0


class WarehouseState(NamedTuple):
    """The staging and fact row counts, and the fact table's high-water mark."""

    staging_rows: int
    fact_rows: int
    mark: int


class DeliveryResult(NamedTuple):
    """A delivery's status ('loaded' or 'refused') and the resulting warehouse state."""

    delivery: str
    status: str
    appended_rows: int
    staging_rows: int
    fact_rows: int
    mark: int
    failed_tests: int = 0

    @property
    def state(self) -> WarehouseState:
        return WarehouseState(self.staging_rows, self.fact_rows, self.mark)


def load_deliveries(
    store: Store,
    deliveries: Mapping[str, Sequence[str]],
    codes: CodeLists,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> list[DeliveryResult]:
    """Run the pipeline for each delivery in name order, holding an exclusive lease on the store.

    A rejected delivery changes no table and doesn't block the next one; a later run retries it. A
    delivery loaded by an earlier run is skipped and its recorded result is returned. Failed data
    tests do not trigger a rollback.
    """

    def clean_with_retry(name: str) -> CleanOutput:
        return _run_with_retry(retry_delay, _clean, store, name, deliveries[name])

    with only_active_run(store):
        create_staging(store)
        tables = store.snapshot()
        results = read_delivery_results(tables)
        loaded = {name for name, result in results.items() if result.status == "loaded"}
        pending = sorted(deliveries.keys() - loaded)
        state = WarehouseState(tables.read(STAGING_TABLE).count(), *_fact_state(tables))
        with started_jobs(store.spark, clean_with_retry, pending) as futures:
            for name, future in zip(pending, futures, strict=True):
                try:
                    results[name] = _load_delivery(
                        store, name, future.result(), codes, state, retry_delay
                    )
                    state = results[name].state
                except DeliveryRefused as error:
                    log.warning("refused delivery %s: %s", name, error)
                    results.setdefault(name, DeliveryResult(name, "refused", 0, *state))
                _record_result(store, results[name])
    return [results[name] for name in sorted(deliveries)]


def get_clean_store(store: Store, delivery: str) -> Store:
    """Return the store that holds a delivery's cleaned, typed Parquet files."""
    return Store(store.spark, f"{store.root}/clean/delivery={quote(delivery, safe='')}")


def _clean(store: Store, delivery: str, paths: Sequence[str]) -> CleanOutput:
    return clean_files(
        get_clean_store(store, delivery), paths, rows_per_file=ROWS_PER_FILE
    )


def read_delivery_results(tables: Snapshot) -> dict[str, DeliveryResult]:
    """Return the recorded result of every fully loaded or rejected delivery."""
    return {
        name: DeliveryResult(*row)
        for name, row in tables.notes.get("deliveries", {}).items()
    }


def _load_delivery(
    store: Store,
    name: str,
    clean_output: CleanOutput,
    codes: CodeLists,
    before: WarehouseState,
    retry_delay: float,
) -> DeliveryResult:
    staging_result = _run_with_retry(
        retry_delay, reload_staging, store, clean_output.folder
    )
    with store.transaction() as txn:
        # Keep the first attempt's count: after a restart, the rows may already be appended.
        baseline_counts = txn.notes.setdefault("fact_rows_before", {})
        baseline_count = baseline_counts.setdefault(name, before.fact_rows)
    warehouse = _run_with_retry(
        retry_delay, build_star, store, store.read(STAGING_TABLE), codes
    )
    check_result, (fact_count, watermark) = run_concurrently(
        store.spark,
        lambda: _run_with_retry(retry_delay, check_star, warehouse),
        lambda: _run_with_retry(retry_delay, _fact_state, warehouse),
    )
    after = WarehouseState(staging_result.stored.row_count, fact_count, watermark)
    return DeliveryResult(
        name, "loaded", fact_count - baseline_count, *after, len(check_result.failures)
    )


def _run_with_retry(
    delay_seconds: float, stage: Callable[..., Result], *args: object
) -> Result:
    """Run a stage, retrying once after a delay. `DeliveryRefused` is not retried."""
    try:
        return stage(*args)
    except DeliveryRefused:
        raise
    except Exception:
        log.exception(
            "%s failed; retrying once in %.0f s", stage.__name__, delay_seconds
        )
        time.sleep(delay_seconds)
        return stage(*args)


def _record_result(store: Store, result: DeliveryResult) -> None:
    with store.transaction() as txn:
        txn.notes.get("fact_rows_before", {}).pop(result.delivery, None)
        txn.notes.setdefault("deliveries", {})[result.delivery] = list(result)


def _fact_state(tables: Snapshot) -> tuple[int, int]:
    """Return the fact table's row count and latest pickup date, or zeros before the first build."""
    if FACT_TABLE not in tables:
        return 0, 0
    stats_df = tables.read(FACT_TABLE).selectExpr(
        "count(*)", "coalesce(max(pickup_date_id), 0)"
    )
    return tuple(stats_df.first())


def run_monthly_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly pipeline on an empty warehouse and return one result row per delivery."""
    delivery_files = read_deliveries(spark, data_dir)
    deliveries = {name: list(files.values()) for name, files in delivery_files.items()}
    store = Store.temporary(spark, "warehouse")
    results = load_deliveries(
        store, deliveries, read_codes(spark, data_dir), retry_delay=0
    )
    schema = (
        "delivery string, status string, appended_rows bigint, staging_rows bigint,"
        " fact_rows bigint, mark int, failed_tests int"
    )
    return create_dataframe(spark, results, schema).drop("failed_tests")
