"""Prevent concurrent runs with an expiring lease, so that a crash cannot leave a stale lock."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from farelake.sources.store import Store

LEASE_SECONDS = 120.0


class AlreadyRunning(RuntimeError):
    """Raised when another run holds the lease on the store."""


@contextmanager
def only_active_run(
    store: Store, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold an exclusive lease on the store until the context exits, or raise `AlreadyRunning`.

    A heartbeat renews the lease by touching the run's marker file. Each run creates its marker
    before checking for others, so two concurrent runs cannot both acquire the lease. A marker
    that is not renewed expires after `lease_seconds`.
    """
    fs = store.files
    runs_dir = f"{store.root}/_runs"
    run_id = uuid.uuid4().hex
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            fs.touch(f"{runs_dir}/{run_id}")

    with fs.marker(f"{runs_dir}/{run_id}"):
        mtimes = fs.modification_times(runs_dir)
        now = mtimes.pop(run_id)
        if active_runs := [
            run for run, mtime in mtimes.items() if now - mtime < lease_seconds
        ]:
            raise AlreadyRunning(f"run {active_runs[0]} is active in {store.root}")
        heartbeat = threading.Thread(target=renew_lease, daemon=True)
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
