"""Read trip CSV files using the declared schema of 19 string fields.

All loaders read raw text lines first and parse them here. Spark's built-in CSV reader would treat
a trip record as the header after an empty first line, skip lines of control characters and fail
on very long lines.

The trip readers return the same columns: `line_text`, `field_count` and the fields as strings.
A path is either a file or a directory of one file's parts, each starting with the header.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelake.functions import csv_lines
from farelake.schema import RAW_COLUMNS
from farelake.sources.files import (
    BATCH_BYTES,
    HIDDEN_PREFIXES,
    to_uris,
    create_file_stream_reader,
    without_wildcards,
)
from farelake.sources.records import create_dataframe

log = logging.getLogger(__name__)

# SQL predicate over the output of `read_lines`.
IS_DATA_LINE = "not is_first and trim(line_text) <> ''"


class FileCheck(NamedTuple):
    """A file's data line count, malformed line count (not 19 fields) and header validity."""

    rows: int
    malformed: int
    header_ok: bool


class StrictRead(NamedTuple):
    """Rows from the files that passed validation, and the reason for each rejected path."""

    rows: DataFrame
    refused: dict[str, str]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line of the given literal paths as `source_file`, `line_text` and `is_first`."""
    if not paths:
        return create_dataframe(
            spark, [], "source_file string, line_text string, is_first boolean"
        )
    return _flag_first_lines(
        spark.read.text(_escape_glob_paths(paths), recursiveFileLookup=True)
    )


def read_trip_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read trip rows and their `source_file` from literal paths, without validating headers."""
    return _parse_trip_rows(read_lines(spark, paths))


def preview_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV file as string columns named by its header, for inspection before loading."""
    df = spark.read.csv(without_wildcards(path), header=True, escape='"')
    return df.select(F.lit(path).alias("source_file"), "*")


def stream_trip_files(
    spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream trip rows from files moved into the landing directory or its subdirectories."""
    return _parse_trip_rows(
        _flag_first_lines(
            create_file_stream_reader(spark, batch_bytes).text(landing_dir)
        )
    )


def split_lines(lines_df: DataFrame, positions_col: str | None = None) -> DataFrame:
    """Parse `line_text`, adding `field_count` and the 19 trip fields. Empty fields become null.

    Uses the first 19 fields, unless `positions_col` names an array column of 1-based positions.
    """
    positions = (
        f"{positions_col}[{i}] - 1" if positions_col else i
        for i in range(len(RAW_COLUMNS))
    )
    field_exprs = (
        f"nullif(get(fields, {position}), '') as {name}"
        for position, name in zip(positions, RAW_COLUMNS, strict=True)
    )
    struct_lambda = (
        f"fields -> struct(size(fields) as field_count, {', '.join(field_exprs)})"
    )
    # A generator keeps the optimizer from duplicating the split in every downstream filter, and
    # from fusing it with the casts into one generated method too large for the JVM to optimize.
    split_expr = f"transform(array({csv_lines.fields('line_text')}), {struct_lambda})"
    return lines_df.selectExpr("*", f"inline({split_expr})")


def map_source_files_to_paths(
    spark: SparkSession, source_files: Iterable[str], paths: Sequence[str]
) -> dict[str, str]:
    """Map each `source_file` URI to the entry in `paths` that it was read from."""
    input_paths = {
        _uri_to_path(uri): path
        for uri, path in zip(to_uris(spark, paths), paths, strict=True)
    }

    def find_input_path(source_file: str) -> str:
        file_path = _uri_to_path(source_file)
        return next(
            input_paths[path]
            for path in (file_path, *file_path.parents)
            if path in input_paths
        )

    return {source_file: find_input_path(source_file) for source_file in source_files}


def check_files(spark: SparkSession, paths: Sequence[str]) -> dict[str, FileCheck]:
    """Validate the structure of all files in one scan, which is fast because no line is split."""
    check_rows = _compute_file_checks(spark, paths).collect() if paths else []
    path_by_source_file = map_source_files_to_paths(
        spark, (part.source_file for part in check_rows), paths
    )
    parts_by_path: dict[str, list[Row]] = {path: [] for path in paths}
    for part in check_rows:
        parts_by_path[path_by_source_file[part.source_file]].append(part)
    return {
        path: FileCheck(
            rows=sum(part.rows for part in parts),
            malformed=sum(part.malformed for part in parts),
            header_ok=bool(parts) and all(part.header_ok for part in parts),
        )
        for path, parts in parts_by_path.items()
    }


def read_validated_files(spark: SparkSession, paths: Sequence[str]) -> StrictRead:
    """Read the files with a valid header and no malformed lines, and reject the rest.

    Validation runs as a separate scan, so downstream column pruning cannot affect the result.
    """
    rejections = {}
    for path, check in check_files(spark, paths).items():
        if not check.header_ok:
            rejections[path] = (
                "its first line does not name the 19 trip fields in order"
            )
        elif check.malformed:
            rejections[path] = f"{check.malformed} lines do not have 19 fields"
    for path, reason in rejections.items():
        log.warning("refused %s: %s", path, reason)
    valid_df = read_trip_files(
        spark, [path for path in paths if path not in rejections]
    )
    return StrictRead(valid_df.drop("line_text", "field_count"), rejections)


def _compute_file_checks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Compute `FileCheck` metrics per non-empty path, each with a representative `source_file`."""
    is_malformed = f"{csv_lines.field_count('line_text')} <> {len(RAW_COLUMNS)}"
    part_checks_df = (
        read_lines(spark, paths)
        .groupBy("source_file")
        .agg(
            F.expr(f"count_if({IS_DATA_LINE}) as rows"),
            F.expr(f"count_if({IS_DATA_LINE} and {is_malformed}) as malformed"),
            F.expr(
                f"bool_or(is_first and {csv_lines.is_header('line_text')}) as header_ok"
            ),
        )
    )
    # Part files that share their first `max_depth` URI segments belong to the same input path.
    max_depth = max(len(re.split("/+", uri)) for uri in to_uris(spark, paths))
    return part_checks_df.groupBy(
        F.slice(F.split("source_file", "/+"), 1, max_depth)
    ).agg(
        F.min("source_file").alias("source_file"),
        F.sum("rows").alias("rows"),
        F.sum("malformed").alias("malformed"),
        F.bool_and("header_ok").alias("header_ok"),
    )


def _escape_glob_paths(paths: Sequence[str]) -> list[str]:
    if hidden_paths := [
        path for path in paths if PurePosixPath(path).name.startswith(HIDDEN_PREFIXES)
    ]:
        raise ValueError(
            f"Spark would pass over these files because of their names: {hidden_paths}"
        )
    return sorted(set(map(without_wildcards, paths)))


def _uri_to_path(uri: str) -> PurePosixPath:
    parts = urlsplit(uri)
    return PurePosixPath(parts.netloc + unquote(parts.path))


def _flag_first_lines(text_df: DataFrame) -> DataFrame:
    """Flag each file's first line without sending line text to Python workers.

    Spark has no built-in function for this. Lines in a file's first split get a nonzero file ID,
    and all others get 0. A task reads its splits sequentially, so a first line is one where the ID
    changes to a nonzero value.
    """

    @F.arrow_udf("boolean")
    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = 0
        for batch in batches:
            file_ids = np.append(previous_id, batch.to_numpy())
            previous_id = file_ids[-1]
            yield pa.array((file_ids[1:] != file_ids[:-1]) & (file_ids[1:] != 0))

    file_id = F.expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0)"
    )
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line_text"),
        is_first_line.asNondeterministic()(file_id).alias("is_first"),
    )


def _parse_trip_rows(lines_df: DataFrame) -> DataFrame:
    return split_lines(lines_df.filter(IS_DATA_LINE).drop("is_first"))
