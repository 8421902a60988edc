"""Test the monthly pipeline with rejected deliveries, stage failures and restarts."""

import pytest

from farelake.plans import monthly
from farelake.sources.lease import AlreadyRunning, only_active_run
from farelake.warehouse.fact import FACT_TABLE
from tests.builders import killed_at_commit, line, trip, write_csv
from tests.comparison import column

REFUSED = ("2015-12", "refused", 0, 0, 0, 0, 0)
LOADED = ("2016-01", "loaded", 2, 3, 2, 20160131, 1)


@pytest.fixture
def deliveries(tmp_path):
    """Write one malformed delivery and one with an invalid trip and an unknown vendor."""
    january_trips = (trip(), trip("2016-01-31", vendor_id=9), trip(fare_amount=0))
    return {
        "2016-01": [write_csv(tmp_path / "january.csv", *map(line, january_trips))],
        "2015-12": [write_csv(tmp_path / "december.csv", "1,2,3")],
    }


def inject_stage_failures(monkeypatch, stage_name: str, times: int) -> None:
    original_stage = getattr(monthly, stage_name)
    errors = [OSError("the disk is away")] * times

    def run_flaky_stage(*args):
        if errors:
            raise errors.pop()
        return original_stage(*args)

    monkeypatch.setattr(monthly, stage_name, run_flaky_stage)


@pytest.mark.parametrize("commit", [3, 5, 6], ids=["staging", "building", "recording"])
def test_restart_after_crash_matches_uninterrupted_run(
    store, deliveries, codes, commit
):
    with killed_at_commit(store, commit):
        monthly.load_deliveries(store, deliveries, codes)
    assert monthly.load_deliveries(store, deliveries, codes) == [REFUSED, LOADED]
    assert column(store.read(FACT_TABLE), "pickup_date_id") == [20160115, 20160131]


def test_failed_stage_is_retried_and_rerun_is_idempotent(
    store, deliveries, codes, monkeypatch
):
    inject_stage_failures(monkeypatch, "build_star", times=1)
    assert monthly.load_deliveries(store, deliveries, codes, retry_delay=0) == [
        REFUSED,
        LOADED,
    ]
    version = store.snapshot().version
    assert monthly.load_deliveries(store, deliveries, codes) == [REFUSED, LOADED]
    assert store.snapshot().version == version


def test_exhausted_retries_stop_downstream_stages(
    store, deliveries, codes, monkeypatch
):
    inject_stage_failures(monkeypatch, "reload_staging", times=2)
    with pytest.raises(OSError, match="the disk is away"):
        monthly.load_deliveries(store, deliveries, codes, retry_delay=0)
    assert FACT_TABLE not in store.snapshot()


def test_concurrent_run_is_rejected(store, deliveries, codes):
    with only_active_run(store), pytest.raises(AlreadyRunning):
        monthly.load_deliveries(store, deliveries, codes)
