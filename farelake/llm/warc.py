"""Normalise web archives to per-record gzip compression, and read them through an offset index.

A monolithic gzip stream is not splittable, so one task must read it sequentially. The normaliser
decompresses it once, writes each record as a separate gzip member, and stores the member offsets in
a sidecar index. This allows random access to records and parallel reads of a single archive.

Executors open the files directly, so paths must be on a file system that Arrow supports, such as
a shared mount, HDFS or S3.
"""

import functools
import gzip
import hashlib
import io
import itertools
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.runtime import BATCH_BYTES, prepare_workers, stored, task_count
from farelake.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    parse_block_length,
    read_header,
)
from farelake.operators.sizing import MEGABYTE
from farelake.sources.files import FileSystem, without_wildcards

INDEX_SUFFIX = ".idx"
# Size of the contiguous range of compressed archive bytes that one task reads sequentially.
READ_SPAN_BYTES = 4 * MEGABYTE

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of every non-empty `.warc` or `.warc.gz` file in `folder`."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(without_wildcards(folder)).select("path")


def normalise_archives(sources: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Rewrite the archive at each `path` to `folder`, with one gzip member per record and an index.

    Sources may be single-member gzip, multi-member gzip or uncompressed. Records are streamed
    unchanged in chunks, so memory use is bounded regardless of record or file size. Output files
    are committed atomically under deterministic names, so task retries and reruns are idempotent.
    Existing files are never overwritten: use a different folder if a source has changed.

    Returns each `source` with its output `archive` and `records` count. A corrupt source gets an
    `error` instead and leaves no files. Null and duplicate paths and other columns are ignored.
    """
    spark = sources.sparkSession
    prepare_workers(spark)
    filesystem = FileSystem(spark, folder)
    filesystem.make_folder(folder)
    normalise = functools.partial(
        _normalise_archive, folder=filesystem.absolute(folder), level=level
    )

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [normalise(path) for path in batch["path"].to_pylist()]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    paths = sources.select("path").dropna().distinct().repartition(task_count(spark))
    return stored(
        paths.mapInArrow(normalise_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    reader = spark.read.schema(_INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    path_prefix = F.lit(f"{FileSystem(spark, folder).absolute(folder)}/")
    entries = reader.json(without_wildcards(folder))
    return entries.withColumn("archive", F.concat(path_prefix, "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by `read_index` rows. Filter the index first to reduce I/O.

    `payload` is the content block without its HTTP header. Revisit records have no payload, so
    their `payload_bytes` comes from the HTTP `Content-Length`.
    """
    spark = index.sparkSession
    prepare_workers(spark)
    return (
        index.select("archive", "offset", "length")
        .repartition(
            task_count(spark), "archive", F.expr(f"offset div {READ_SPAN_BYTES}")
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(_fetch_records, from_arrow_schema(_RECORD_SCHEMA))
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}" if separator else path
    authority, _, relative_path = rest.removeprefix("/").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{relative_path}"


@contextmanager
def published_file(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to `path` on success.

    A file already committed by an earlier attempt is never overwritten.
    """
    filesystem, target = _resolve_filesystem(path)
    temp_path = f"{target.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=MEGABYTE
        ) as stream:
            yield stream
        temp_info, target_info = filesystem.get_file_info([temp_path, target])
        if not target_info.is_file:
            filesystem.move(temp_path, target)
        elif target_info.size != temp_info.size:
            raise FileExistsError(f"{path} exists with other content")
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


@contextmanager
def _open_decompressed(path: str) -> Iterator[BinaryIO]:
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_stream(fs_path, compression=None) as file:
        stream = io.BufferedReader(file, MEGABYTE)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek().startswith(_GZIP_MAGIC)
            else stream
        )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    archive = f"{folder}/{name}"
    offset = 0
    record_count = 0
    try:
        # The index is committed last, so it never references a missing archive.
        with (
            _open_decompressed(source) as stream,
            published_file(archive + INDEX_SUFFIX) as index,
            published_file(archive) as output,
        ):
            while (header := read_header(stream))[0]:
                length = _write_gzip_member(
                    _iter_record_chunks(stream, *header), output, level
                )
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": length,
                } | _extract_record_identifiers(header[1])
                index.write(f"{json.dumps(entry)}\n".encode())
                offset, record_count = offset + length, record_count + 1
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        return {"source": source, "error": f"after {record_count} records: {error}"}
    return {"source": source, "archive": archive, "records": record_count}


def _iter_record_chunks(
    stream: BinaryIO, header: bytes, fields: dict[str, str]
) -> Iterator[bytes]:
    remaining = parse_block_length(header, fields)
    yield header
    while remaining and (chunk := stream.read(min(remaining, MEGABYTE))):
        remaining -= len(chunk)
        yield chunk
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise CorruptArchiveError("a record does not have its declared length")
    yield RECORD_END


def _write_gzip_member(chunks: Iterator[bytes], output: BinaryIO, level: int) -> int:
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    bytes_written = sum(output.write(compressor.compress(chunk)) for chunk in chunks)
    return bytes_written + output.write(compressor.flush())


def _extract_record_identifiers(fields: dict[str, str]) -> dict:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    buffered_rows, buffered_bytes = [], 0
    for archive, archive_entries in itertools.groupby(
        entries, lambda entry: entry["archive"]
    ):
        filesystem, fs_path = _resolve_filesystem(archive)
        with filesystem.open_input_file(fs_path) as file:
            for entry in archive_entries:
                member = file.read_at(entry["length"], entry["offset"])
                record = zlib.decompress(member, _GZIP_FORMAT)
                buffered_rows.append(entry | _parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)
                    buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    _, fields = read_header(stream)
    is_http = fields.get("content-type", "").startswith("application/http")
    content_length = read_header(stream)[1].get("content-length", "") if is_http else ""
    payload = record[stream.tell() : -len(RECORD_END)]
    payload_omitted = (
        fields.get("warc-type") == "revisit" and content_length.isdecimal()
    )
    return _extract_record_identifiers(fields) | {
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": int(content_length) if payload_omitted else len(payload),
        "payload": payload,
    }
