"""Tests for loading CSV files into clean Parquet and the staging table."""

from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from farelake.functions.csv_lines import field_count
from farelake.plans import clean, staging
from farelake.plans.by_header import FILE_LOG_TABLE, ingest_by_header
from farelake.plans.quarantine import QUARANTINE_TABLE, ingest_with_quarantine
from farelake.session import session_settings
from farelake.sources.records import create_dataframe
from farelake.sources.store import MissingTable
from farelake.sources.tables import TABLE_SCHEMAS
from farelake.sources.trip_csv import (
    check_files,
    read_validated_files,
    split_lines,
    stream_trip_files,
)
from farelake.streaming.ingest import ARRIVAL_QUARANTINE_TABLE, file_ingest
from tests.builders import HEADER, make_df, killed_at_commit, line, trip, write_csv
from tests.comparison import to_multiset, column
from tests.odd_rows import EDGE_CASE_TRIPS

# Synthetic, deliberately corrupted CSV lines.
SHORT_LINE = line().rpartition(",")[0]
LONG_LINE = line() + ",1"
LOSSY_LINE = line(passenger_count="7.9", fare_amount="abc")


@pytest.fixture
def staged(store):
    """Return a store with an empty staging table."""
    staging.create_staging(store)
    return store


def test_csv_to_staging_preserves_values_except_trimmed_flag(spark, staged, tmp_path):
    path = write_csv(tmp_path / "odd [1].csv", "", *map(line, EDGE_CASE_TRIPS), "  ")
    output = clean.clean_files(staged, [path], file_count=3)
    assert len(list(Path(output.folder).glob("*.parquet"))) == 3
    result = staging.reload_staging(staged, output.folder)
    assert result.counts_match and result.stored == output.checksum
    expected_df = make_df(spark, EDGE_CASE_TRIPS).withColumn(
        "store_and_fwd_flag", F.trim("store_and_fwd_flag")
    )
    assert to_multiset(staged.read(staging.STAGING_TABLE)) == to_multiset(expected_df)


@pytest.mark.parametrize(
    ("sizing", "files"),
    [
        ({"file_count": 1}, 1),
        ({"file_count": 3}, 3),
        ({}, 8),
        ({"rows_per_file": 20}, 5),
    ],
)
def test_output_has_requested_file_count(store, tmp_path, sizing, files):
    paths = [write_csv(tmp_path / f"{name}.csv", *[line()] * 30) for name in "abc"]
    output = clean.clean_files(store, paths, **sizing)
    assert len(list(Path(output.folder).glob("*.parquet"))) == files
    assert output.checksum == (90, 1080, 180, 810)


# File name -> (header, line placed between two valid rows, that line's rejection reason).
EDGE_CASE_FILES = {
    "empty first line": ("", "", None),
    "byte-order mark": (f"\ufeff{HEADER}", "", None),
    "tab": (HEADER, "\t", "short_row"),
    "run together": (HEADER, ",".join([line()] * 1200), "long_row"),
    "quote": (HEADER, line(total_amount='""""'), "cast_loss"),
}


@pytest.fixture
def awkward(tmp_path):
    return {
        name: write_csv(
            tmp_path / "landing" / f"{name}.csv",
            line(),
            edge_case_line,
            line(),
            header=header,
        )
        for name, (header, edge_case_line, _) in EDGE_CASE_FILES.items()
    }


@pytest.mark.parametrize("name", EDGE_CASE_FILES)
def test_both_load_paths_are_atomic_for_edge_case_files(spark, awkward, name):
    checksums = staging.compare_load_paths(spark, [awkward[name]])
    expected = 0 if EDGE_CASE_FILES[name][2] else 2
    assert [checksum.row_count for checksum in checksums.values()] == [
        expected,
        expected,
    ]


def test_strict_read_agrees_with_streaming_and_batch_quarantines(
    spark, store, awkward, tmp_path
):
    valid_df, rejected_files = read_validated_files(spark, list(awkward.values()))
    assert rejected_files.keys() == {
        awkward[name] for name in ("empty first line", "tab", "run together")
    }
    assert column(valid_df, "total_amount") == ['"', "12", "12", "12", "12"]
    expected = {
        (reason, text): 1 for _, text, reason in EDGE_CASE_FILES.values() if reason
    }

    stream_df = stream_trip_files(spark, str(tmp_path / "landing"), batch_bytes=10_000)
    file_ingest(stream_df).start(store).awaitTermination()
    assert (
        store.snapshot().version > 1 and store.read(staging.STAGING_TABLE).count() == 10
    )
    assert (
        to_multiset(store.read(ARRIVAL_QUARANTINE_TABLE).select("reason", "line_text"))
        == expected
    )

    lines = (
        {"delivery": "d", "file_name": name, "line_no": line_no, "line_text": text}
        for name, path in awkward.items()
        for line_no, text in enumerate(
            Path(path).read_text(encoding="utf-8").splitlines()
        )
    )
    lines_df = make_df(spark, lines, TABLE_SCHEMAS["trip_file_lines"])
    quarantine_df = ingest_with_quarantine(store, lines_df)
    assert to_multiset(quarantine_df.select("reason", "line_text")) == expected | {
        ("bad_header", line()): 2
    }


def test_ingest_by_header_maps_columns_by_name_and_is_idempotent(store, tmp_path):
    paths = [
        write_csv(tmp_path / "a.csv", line()),
        write_csv(
            tmp_path / "b.csv",
            "7,x,2",
            "7,x",
            header="\ufeff TOTAL_amount ,note,vendorid",
        ),
        write_csv(tmp_path / "c.csv", "1,2", header="extra,extra"),
    ]
    for _ in range(2):
        ingest_by_header(store, paths)
    staged_df = store.read(staging.STAGING_TABLE).select(
        "vendor_id", "fare_amount", "total_amount"
    )
    assert to_multiset(staged_df) == {(1, 9, 12): 1, (2, None, 7): 1}
    quarantine_df = store.read(QUARANTINE_TABLE).select("reason", "line_text")
    assert to_multiset(quarantine_df) == {
        ("short_row", "7,x"): 1,
        ("bad_header", "1,2"): 1,
    }
    assert column(store.read(FILE_LOG_TABLE), "layout") == [
        "adapted",
        "standard",
        "unusable",
    ]


def test_header_only_file_produces_empty_output(store, tmp_path):
    assert clean.clean_files(store, [write_csv(tmp_path / "a.csv")]).checksum == (
        0,
        0,
        0,
        0,
    )


def test_unexpected_header_only_logs_warning(store, tmp_path, caplog):
    path = write_csv(tmp_path / "a.csv", line(), header="other,names")
    assert clean.clean_files(store, [path]).checksum.row_count == 1
    assert "unexpected header" in caplog.text


def test_file_ignored_by_spark_raises_instead_of_loading_empty(store, tmp_path):
    with pytest.raises(ValueError, match="_january.csv"):
        clean.clean_files(store, [write_csv(tmp_path / "_january.csv", line())])


def test_malformed_rows_raise_before_any_write(store, tmp_path):
    path = write_csv(tmp_path / "a.csv", line(), SHORT_LINE, LONG_LINE, LOSSY_LINE)
    with pytest.raises(clean.MalformedRowsError, match="2 rows"):
        clean.clean_files(store, [path])
    assert not Path(store.root).exists()


def test_cast_failures_report_columns_and_preserve_previous_output(store, tmp_path):
    previous_output = clean.clean_files(store, [write_csv(tmp_path / "a.csv", line())])
    invalid_csv = write_csv(
        tmp_path / "b.csv", LOSSY_LINE, line(fare_amount="NaN", extra=" ")
    )
    with pytest.raises(
        clean.CastFailureError, match=r"\(passenger_count: 1, fare_amount: 2\)"
    ):
        clean.clean_files(store, [invalid_csv])
    assert store.snapshot().folders(clean.CLEAN_TABLE) == [previous_output.folder]
    assert list(Path(previous_output.folder).parent.iterdir()) == [
        Path(previous_output.folder)
    ]


def test_strict_read_reports_rejected_files_regardless_of_column_pruning(
    spark, tmp_path
):
    swapped_header = HEADER.replace("extra,mta_tax", "mta_tax,extra")
    valid_csv = write_csv(tmp_path / "good.csv", line(), HEADER, header=HEADER.upper())
    short_row_csv = write_csv(tmp_path / "short.csv", line(), SHORT_LINE)
    bad_header_csv = write_csv(
        tmp_path / "other.csv", HEADER, line(), header=swapped_header
    )
    valid_df, rejected_files = read_validated_files(
        spark, [valid_csv, short_row_csv, bad_header_csv]
    )
    assert column(valid_df, "vendorid") == ["1", "vendorid"]
    assert rejected_files.keys() == {short_row_csv, bad_header_csv}
    assert (
        "19 fields" in rejected_files[short_row_csv]
        and "first line" in rejected_files[bad_header_csv]
    )


def test_field_count_matches_split_lines_for_any_quote_placement(spark):
    prefixes = (
        "".join(chars)
        for length in range(7)
        for chars in product('a," ', repeat=length)
    )
    texts = [
        prefix + ",1" * extra_fields
        for prefix in prefixes
        for extra_fields in (16, 17, 18)
    ]
    split_df = split_lines(
        create_dataframe(spark, zip(texts), "line_text string").repartition(8)
    )
    mismatched_df = split_df.filter(f"{field_count('line_text')} <> field_count")
    assert column(mismatched_df, "line_text") == []


def test_header_is_skipped_once_across_input_splits(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", *[line()] * 50, SHORT_LINE, header="too,short")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert check_files(spark, [path]) == {path: (51, 1, False)}


def test_interrupted_reload_keeps_old_rows_and_rerun_overwrites_them(
    spark, staged, tmp_path
):
    staged.publish(staging.STAGING_TABLE, make_df(spark, [trip(vendor_id=9)]))
    folder = tmp_path / "clean"
    trips_df = make_df(spark, [trip(), trip()])
    trips_df.select(*reversed(trips_df.columns)).write.parquet(str(folder))
    (folder / "notes.txt").write_text("not data")
    with killed_at_commit(staged):
        staging.reload_staging(staged, str(folder))
    assert column(staged.read(staging.STAGING_TABLE), "vendor_id") == [9]
    for _ in range(2):
        assert staging.reload_staging(staged, str(folder)) == (2, (2, 24, 4, 18))
    assert to_multiset(staged.read(staging.STAGING_TABLE)) == to_multiset(trips_df)


def test_row_count_mismatch_only_logs_warning(
    spark, staged, tmp_path, monkeypatch, caplog
):
    make_df(spark, [trip()]).write.parquet(str(tmp_path / "clean"))
    monkeypatch.setattr(
        staging, "checksum", lambda _: staging.Checksum(0, *[Decimal(0)] * 3)
    )
    assert not staging.reload_staging(staged, str(tmp_path / "clean")).counts_match
    assert "sent 1 rows but staging holds 0" in caplog.text


def test_reload_requires_parquet_files_with_all_columns(spark, staged, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(FileNotFoundError, match="no Parquet files"):
        staging.reload_staging(staged, str(tmp_path))
    make_df(spark, [trip()]).drop("extra").write.parquet(str(tmp_path / "narrow"))
    with pytest.raises(AnalysisException, match="extra"):
        staging.reload_staging(staged, str(tmp_path / "narrow"))


def test_both_load_paths_require_staging_table(store, tmp_path):
    with pytest.raises(MissingTable):
        staging.reload_staging(store, str(tmp_path))
    with pytest.raises(MissingTable):
        staging.append_csv_files(store, [write_csv(tmp_path / "a.csv", line())])


@pytest.mark.parametrize("fault", [LONG_LINE, LOSSY_LINE], ids=["malformed", "lossy"])
def test_append_skips_missing_files_and_stops_at_first_invalid_file(
    staged, tmp_path, fault
):
    paths = [
        str(tmp_path / "absent.csv"),
        write_csv(tmp_path / "z.csv", line(), line()),
        write_csv(tmp_path / "y.csv", line(), fault),
        write_csv(tmp_path / "x.csv", line()),
    ]
    outcomes = [("missing", 0), ("loaded", 2), ("failed", 0), ("not_reached", 0)]
    assert staging.append_csv_files(staged, paths) == (
        dict(zip(paths, outcomes, strict=True)),
        2,
    )
    assert staging.append_csv_files(staged, paths[3:]).staging_rows == 3


def test_rerun_overwrites_clean_and_quarantined_rows(spark, store):
    def ingest(*texts: str):
        file_key = {"delivery": "d", "file_name": "f"}
        lines = (
            file_key | {"line_no": n, "line_text": text} for n, text in enumerate(texts)
        )
        return ingest_with_quarantine(
            store, make_df(spark, lines, TABLE_SCHEMAS["trip_file_lines"])
        )

    ingest(HEADER, line(), line(), SHORT_LINE)
    quarantine_df = ingest(HEADER, line(), "", LOSSY_LINE)
    assert to_multiset(quarantine_df.drop("delivery", "file_name")) == {
        (3, "cast_loss", "passenger_count,fare_amount", LOSSY_LINE): 1
    }
    assert to_multiset(store.read(clean.CLEAN_TABLE)) == to_multiset(
        make_df(spark, [trip()])
    )
