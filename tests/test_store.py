"""Test atomic table commits, concurrency control and the location of scratch files."""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from farelake.schema import PICKUP
from farelake.session import session_settings
from farelake.sources import scratch
from farelake.sources.lease import AlreadyRunning, only_active_run
from farelake.sources.store import (
    ConcurrentWrite,
    MissingTable,
    Partitioning,
    Store,
    Transaction,
)
from tests.builders import make_df, killed_at_commit, trip
from tests.comparison import column


def test_multi_table_transaction_is_atomic_and_snapshots_are_isolated(spark, store):
    store.publish("a", spark.range(1))
    before = store.snapshot()
    with store.transaction() as txn:
        txn.replace("a", spark.range(2))
        txn.append("b", spark.range(3))
        assert "b" not in store.snapshot()
    assert (store.read("a").count(), store.read("b").count()) == (2, 3)
    assert before.read("a").count() == 1


def test_failed_transaction_rolls_back_and_deletes_its_files(spark, store):
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.append("a", spark.range(1))
        raise ZeroDivisionError
    assert not list(Path(store.root).rglob("*.parquet"))
    with pytest.raises(MissingTable, match="table a does not exist"):
        store.read("a")


def test_orphan_files_from_killed_job_are_ignored_and_listed_for_expiry(spark, store):
    with killed_at_commit(store):
        store.publish("a", spark.range(5))
    assert column(store.publish("a", spark.range(2)), "id") == [0, 1]
    assert len(store.unused_folders()) == 1


def test_cleanup_deletes_only_files_written_by_current_run(spark, store):
    Store(spark, store.root).publish("a", spark.range(1))
    previous_run_folders = store.snapshot().folders("a")
    store.publish("a", spark.range(2))
    store.publish("a", spark.range(3))
    store.discard_replaced()
    assert store.unused_folders() == previous_run_folders
    assert store.read("a").count() == 3


def test_only_dropped_partition_is_listed_for_expiry(spark, store):
    with store.transaction() as txn:
        df = make_df(spark, [trip("2016-01-01"), trip("2016-02-01")])
        txn.append("trips", df, Partitioning(PICKUP, "month"))
    january_folders = txn.folders("trips", [201601])
    with store.transaction() as txn:
        txn.drop_partitions("trips", [201601])
    assert store.unused_folders() == january_folders


def test_store_is_readable_after_old_commit_files_expire(spark, store):
    for num_rows in (1, 2):
        store.publish("a", spark.range(num_rows))
    min(Path(store.root, "_commits").glob("*.json")).unlink()
    assert store.snapshot().version == store.read("a").count() == 2


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentWrite), store.transaction() as txn:
        txn.append("a", spark.range(5))
        Store(spark, store.root).publish("a", spark.range(1))
    assert store.read("a").count() == 1


def test_exactly_one_concurrent_commit_succeeds_and_is_persisted(store):
    barrier = threading.Barrier(4)

    def try_commit(writer_id: int) -> bool:
        txn = Transaction(store.snapshot())
        txn.notes["writer"] = writer_id
        barrier.wait()
        try:
            store.commit(txn)
        except ConcurrentWrite:
            return False
        return True

    with ThreadPoolExecutor(4) as pool:
        for _ in range(25):
            committed = list(pool.map(try_commit, range(4)))
            assert sum(committed) == 1 and committed[store.snapshot().notes["writer"]]


def test_append_rejects_schema_mismatch(spark, store):
    store.publish("a", spark.range(1))
    with pytest.raises(ValueError, match="has columns"), store.transaction() as txn:
        txn.append("a", spark.range(1).selectExpr("string(id)"))


def test_null_dates_are_written_to_default_partition(spark, store):
    with store.transaction() as txn:
        df = make_df(spark, [trip(), trip(**{PICKUP: None})])
        written_partitions = txn.append("trips", df, Partitioning(PICKUP, "day"))
    assert set(written_partitions.values()) == {0, 20160115}
    assert store.snapshot().read("trips", [0]).first()[PICKUP] is None


def test_skewed_partition_is_written_by_multiple_tasks(spark, store):
    day_expr = "int(if(id % 3 = 0, 20160131, 20160101 + id % 29)) as day_id"
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        day_expr, "xxhash64(id) as content"
    )
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    with session_settings(spark, small_partition_conf), store.transaction() as txn:
        txn.append("trips", df, Partitioning("day_id", "day"))
    assert txn.file_counts("trips")[20160131] >= 4
    assert store.read("trips").count() == 60_000


def test_lease_is_renewed_during_run_and_released_on_exit(store):
    with only_active_run(store, lease_seconds=3):
        time.sleep(4)
        with pytest.raises(AlreadyRunning), only_active_run(store, lease_seconds=3):
            pass
    with only_active_run(store):
        pass


def test_lease_of_crashed_run_expires(store):
    lease_file = Path(store.root, "_runs", "crashed")
    lease_file.parent.mkdir(parents=True)
    lease_file.touch()
    os.utime(lease_file, (0, time.time() - 600))
    with only_active_run(store):
        assert lease_file.exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
