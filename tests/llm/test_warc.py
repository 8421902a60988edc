"""Tests that WARC normalisation preserves record bytes and supports random access by offset."""

import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest

from farelake.llm import warc
from farelake.llm.corpus import PAGE_SCHEMA
from farelake.llm.warc_records import extract_page_id, build_page_records
from farelake.sources.records import create_dataframe
from tests.llm import texts


def record(record_id, block, record_type="resource"):
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nwarc-record-id:<urn:test:{record_id}>\r\n"
        f"WARC-Target-URI: http://a.example/\r\n\t{record_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    b"plain",
    record(99, b"within a block"),
    random.Random(1).randbytes(5_000_000),
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]
WARC_BYTES = b"".join(RECORDS)
SOURCES = {
    "one stream%20[1].warc.gz": gzip.compress(WARC_BYTES, 1),
    "members.warc.gz": gzip.compress(WARC_BYTES[:70])
    + gzip.compress(WARC_BYTES[70:], 1),
    "plain.warc": WARC_BYTES,
    # These three archives are intentionally corrupt.
    "cut.warc.gz": gzip.compress(WARC_BYTES, 1)[:-100],
    "short.warc": RECORDS[0] + RECORDS[1][:-6],
    "other.warc": b"<html>\r\n\r\n",
}


@pytest.fixture(scope="module")
def normalised(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawl")
    output_dir = tmp_path_factory.mktemp("normalised")
    for name, content in SOURCES.items():
        (crawl_dir / name).write_bytes(content)
    archives_df = warc.list_archives(spark, str(crawl_dir))
    sources_df = archives_df.union(archives_df).union(
        create_dataframe(spark, [(None,)], "path string")
    )
    warc.normalise_archives(archives_df, str(output_dir))
    report = warc.normalise_archives(
        texts.with_conflicting_columns(sources_df), str(output_dir)
    ).collect()
    return output_dir, {Path(row.source).name: row for row in report}


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, normalised):
    output_dir, _ = normalised
    index = warc.read_index(spark, str(output_dir)).orderBy("offset").collect()
    for archive in output_dir.glob("*.warc.gz"):
        content = archive.read_bytes()
        entries = [entry for entry in index if entry.archive.endswith(archive.name)]
        assert [
            gzip.decompress(content[e.offset :][: e.length]) for e in entries
        ] == RECORDS
        assert gzip.decompress(content) == WARC_BYTES


def test_corrupt_sources_are_reported_and_rerun_is_idempotent(normalised):
    output_dir, report = normalised
    assert [report[name].records for name in SOURCES] == [4, 4, 4, None, None, None]
    assert [bool(report[name].error) for name in SOURCES] == [False] * 3 + [True] * 3
    assert Counter(path.suffix for path in output_dir.iterdir()) == {
        ".gz": 3,
        ".idx": 3,
    }


def test_published_file_is_never_overwritten(tmp_path):
    (tmp_path / "file").write_bytes(b"earlier")
    with pytest.raises(FileExistsError), warc.published_file(
        str(tmp_path / "file")
    ) as stream:
        stream.write(b"other")
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"earlier"]


def test_reads_individual_records_via_index(spark, normalised):
    entries_df = warc.read_index(spark, str(normalised[0])).filter(
        "record_id = '<urn:test:2>'"
    )
    actual = [(row.url, row.payload) for row in warc.read_records(entries_df).collect()]
    assert actual == [("http://a.example/ 2", BLOCKS[2])] * 3


def test_pages_round_trip_with_revisit_records_for_large_duplicate_payloads(
    spark, tmp_path
):
    large, small = "é" * 500, "x" * 999
    pages = [(1, large), (3, large), (3, large), (None, large), (4, small), (5, small)]
    pages += [(6, None), (7, ""), (8, "\r\n\r\nWARC/1.1\r\n" * 100_000)]
    urls = ["http://a.example/a b\r\nWARC-Type: forged", None]
    pages_df = create_dataframe(
        spark, [(n, urls[(n or 0) % 2], html) for n, html in pages], PAGE_SCHEMA
    )
    records = build_page_records(texts.with_conflicting_columns(pages_df)).collect()
    (tmp_path / "pages.warc.gz").write_bytes(
        gzip.compress(b"".join(r.record for r in records))
    )
    warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path)), str(tmp_path / "out")
    )
    result_df = warc.read_records(warc.read_index(spark, str(tmp_path / "out"))).select(
        *(extract_page_id("record_id"), "record_type", extract_page_id("refers_to")),
        *("payload", "payload_bytes", "payload_digest"),
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        fields = (
            ("revisit", 3, b"") if page_id in (1, None) else ("response", None, payload)
        )
        return (
            page_id,
            *fields,
            len(payload),
            f"sha1:{hashlib.sha1(payload).hexdigest()}",
        )

    assert Counter(map(tuple, result_df.collect())) == Counter(
        build_expected_row(*page) for page in pages
    )


def test_empty_inputs_return_no_records(spark, tmp_path):
    assert build_page_records(create_dataframe(spark, [], PAGE_SCHEMA)).collect() == []
    assert warc.normalise_archives(
        create_dataframe(spark, [], "path string"), str(tmp_path)
    ).isEmpty()
    assert warc.read_records(warc.read_index(spark, str(tmp_path))).collect() == []
