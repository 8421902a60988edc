"""End-to-end CLI tests, from CSV files to reports. Malformed lines are synthetic."""

import json
import os
import re
import time
from pathlib import Path

import pytest

from farelake.catalog import discover_jobs
from farelake.cli import main
from tests.builders import line, trip, write_csv


@pytest.fixture
def farelake(spark, capsys):
    """Run a CLI command, assert its exit status and return the JSON records it printed."""

    def run(*args: object, status: int = 0) -> list[dict]:
        assert main([str(arg) for arg in args]) == status
        return [json.loads(text) for text in capsys.readouterr().out.splitlines()]

    return run


@pytest.fixture
def warehouse(tmp_path):
    return f"--warehouse={tmp_path / 'warehouse'}"


def test_commands_run_end_to_end_from_csv_to_reports(farelake, warehouse, tmp_path):
    january_csv = write_csv(
        tmp_path / "january.csv", line(), line(trip(payment_type=2))
    )
    (cleaned,) = farelake("clean", january_csv, "--output", tmp_path / "clean")
    assert (cleaned["row_count"], cleaned["sum_total_amount"]) == (2, 24)
    farelake("reload-staging", warehouse, tmp_path / "clean", status=1)
    farelake("create-staging", warehouse)
    assert farelake("reload-staging", warehouse, tmp_path / "clean")[0]["counts_match"]
    assert farelake("append-csv", warehouse, january_csv)[-1] == {"staging_rows": 4}
    assert farelake("build-warehouse", warehouse)[-1]["row_count"] == 4
    assert len(farelake("check", warehouse)) == 30

    expected_row = {
        "hour_of_day": 12,
        "trip_count": 4,
        "avg_revenue": 12,
        "total_revenue": 48,
    }
    assert farelake("report", warehouse, "revenue_by_hour") == [expected_row]
    (page,) = farelake("trips", warehouse, "--payment-type-id", 2, "--offset", 1)
    assert (page["limit"], page["count"], page["items"][0]["payment_type_id"]) == (
        50,
        1,
        2,
    )
    assert (
        farelake("trips", warehouse, "--pickup-date-from", 20160201)[0]["items"] == []
    )
    *items, page_info = farelake("trips-after", warehouse, "--limit", 1)
    assert len(items) == 4
    next_page = farelake("trips-after", warehouse, "--cursor", page_info["next_cursor"])
    assert next_page == [{"next_cursor": None}]
    query = "select min(payment_name) as name from keyed_trips natural join dim_payment_type"
    assert farelake("sql", warehouse, query) == [{"name": "Cash"}]
    assert len(farelake("dashboard", warehouse, "--output", tmp_path / "out")[0]) == 5
    (exported,) = farelake("export", warehouse, "--output", tmp_path / "out")
    assert list(Path(exported["folder"]).glob("*.parquet"))

    assert farelake("compact", warehouse) == [{"rewritten": [201601]}]
    date_range_args = ("--first-day=20160115", "--last-day=20160115")
    farelake("backfill", warehouse, cleaned["folder"], *date_range_args)
    assert farelake("report", warehouse, "revenue_by_hour")[0]["trip_count"] == 2


def test_monthly_run_reports_rejected_delivery_in_status(farelake, warehouse, tmp_path):
    write_csv(tmp_path / "inbox" / "2016-01" / "trips.csv", line())
    assert farelake("monthly", warehouse, tmp_path / "inbox")[0]["appended_rows"] == 1
    write_csv(
        tmp_path / "inbox" / "2016-02" / "trips.csv", line() + ",a field too many"
    )
    farelake("monthly", warehouse, tmp_path / "inbox", status=1)
    statuses = [
        row["status"] for row in farelake("status", warehouse) if "delivery" in row
    ]
    assert statuses == ["loaded", "refused"]


def test_watch_ingests_each_file_once_regardless_of_age(farelake, store, tmp_path):
    for days_old in (0, 400):
        path = write_csv(
            tmp_path / "landing" / f"{days_old}.csv", line(), line(extra="none")
        )
        os.utime(path, (0, time.time() - days_old * 86400))
        farelake("watch", "--warehouse", store.root, tmp_path / "landing")
    farelake("compact", "--warehouse", store.root, "--table", "staging")
    assert store.snapshot().file_counts("staging") == {0: 1}
    assert (
        store.read("staging").count() == store.read("quarantined_arrivals").count() == 2
    )


def test_profile_accepts_arbitrary_csv_schema(farelake, tmp_path):
    path = write_csv(
        tmp_path / "other.csv", *(f"{n},{n}.5" for n in range(7)), header="no,km.h"
    )
    records = farelake("profile", path)
    assert [record["no"] for record in records[:5]] == list("01234")
    actual = {
        row["column_name"]: (row["inferred_type"], row["row_count"])
        for row in records[5:]
    }
    assert actual == {"no": ("integer", 7), "km.h": ("decimal", 7)}


def test_job_does_not_overwrite_existing_output(spark, farelake, samples, tmp_path):
    args = (
        "job",
        "rule_violation_counts",
        samples / "sf0.001",
        "--output",
        tmp_path / "out",
    )
    farelake(*args)
    farelake(*args, status=1)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parent.parent / "JOBS.md").read_text(encoding="utf-8")
    assert set(re.findall(r"(?m)^\| `(\w+)`", jobs_doc)) == set(discover_jobs())


def test_missing_file_logs_error_instead_of_raising(farelake, tmp_path, caplog):
    farelake("clean", tmp_path / "absent.csv", "--output", tmp_path / "clean", status=1)
    assert "no such file" in caplog.text
