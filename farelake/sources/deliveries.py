"""Read delivered files stored as a table of lines, and write them out as CSV files.

The table has the columns `delivery`, `file_name`, `line_no` and `line_text`. The line with the
lowest `line_no` in each file is its header. Each file is written as a directory of parts that all
start with the header, so that large files can be written in parallel::

    <folder>/delivery=<name>/file_name=<name>/part=<n>/
"""

from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.csv_lines import is_header
from farelake.operators.sizing import broadcast_if_small, is_broadcastable
from farelake.sources.files import HIDDEN_PREFIXES, FileSystem
from farelake.sources.scratch import materialize_with_metrics, new_scratch_path
from farelake.sources.tables import read_table

FILE_KEY = ("delivery", "file_name")
LINES_PER_PART = 250_000

# Maps delivery -> file name -> path, with both levels sorted by name.
Deliveries = dict[str, dict[str, str]]

# The placeholder Spark uses in directory names for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_headers(lines_df: DataFrame) -> DataFrame:
    """Add each file's `header_line` number and `header_ok`, true if it matches the trip fields."""
    first_lines_df = lines_df.groupBy(*FILE_KEY).agg(F.min("line_no").alias("line_no"))
    headers_df, can_broadcast = _lookup_line_text(lines_df, first_lines_df)
    checks_df = headers_df.selectExpr(
        *FILE_KEY, "line_no as header_line", f"{is_header('line_text')} as header_ok"
    )
    return lines_df.join(
        F.broadcast(checks_df) if can_broadcast else checks_df, list(FILE_KEY)
    )


def _lookup_line_text(
    lines_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, bool]:
    """Return `keys_df` joined to its line text, and whether it is small enough to broadcast.

    Headers have low line numbers, so an upper bound on `line_no` lets the scan skip most data.
    """
    keys_df, metrics = materialize_with_metrics(
        keys_df, last=F.expr("coalesce(max(line_no), 0)")
    )
    pruned_df = lines_df.filter(F.col("line_no") <= metrics["last"])
    return pruned_df.join(
        broadcast_if_small(keys_df), [*FILE_KEY, "line_no"]
    ), is_broadcastable(keys_df)


def write_delivery_files(
    lines_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> Deliveries:
    """Write the lines unchanged as CSV files in a new directory, one subdirectory per delivery."""
    partition_cols = [*FILE_KEY, "part"]
    chunked_df = lines_df.withColumn("part", F.expr(f"line_no div {lines_per_part}"))
    parts_df = (
        chunked_df.groupBy(*partition_cols)
        .agg(F.min("line_no").alias("part_start"))
        .withColumn("line_no", F.min("part_start").over(Window.partitionBy(*FILE_KEY)))
    )
    headers_df, _ = _lookup_line_text(lines_df, parts_df)
    repeated_headers_df = headers_df.filter("part_start > line_no").select(
        *partition_cols, "line_text"
    )
    (
        chunked_df.unionByName(repeated_headers_df, allowMissingColumns=True)
        .withColumns({name: F.url_encode(name) for name in FILE_KEY})
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"))
        .select(*partition_cols, "line_text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(folder)
    )
    fs = FileSystem(lines_df.sparkSession, folder)
    return {
        delivery: _list_partition_folders(fs, path, "file_name")
        for delivery, path in _list_partition_folders(fs, folder, "delivery").items()
    }


def read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Write the `trip_file_lines` table to scratch space as CSV files and return their paths."""
    return write_delivery_files(
        read_table(spark, data_dir, "trip_file_lines"),
        new_scratch_path(spark, "deliveries"),
    )


def find_deliveries(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return `*.csv` paths grouped by subdirectory name, omitting subdirectories with none."""
    fs, deliveries = FileSystem(spark, folder), {}
    for delivery in fs.names(folder):
        path = f"{folder}/{delivery}"
        if fs.count(path, "[^._]*.csv"):
            names = (
                name for name in fs.names(path) if not name.startswith(HIDDEN_PREFIXES)
            )
            deliveries[delivery] = [
                f"{path}/{name}" for name in names if name.endswith(".csv")
            ]
    if not deliveries:
        raise FileNotFoundError(f"no subfolder of {folder} holds CSV files")
    return deliveries


def with_file_key(df: DataFrame) -> DataFrame:
    """Replace `source_file` with the `delivery` and `file_name` partition values in its path."""

    def partition_value_expr(name: str) -> str:
        # Values are encoded three times: by `write_delivery_files`, as partition directory names,
        # and in the file URI.
        encoded = (
            f"substring_index(substring_index(source_file, '/{name}=', -1), '/', 1)"
        )
        return f"replace(url_decode(url_decode(url_decode({encoded}))), '{_HIVE_DEFAULT_PARTITION}') as {name}"

    return df.selectExpr(*map(partition_value_expr, FILE_KEY), "*").drop("source_file")


def _list_partition_folders(
    fs: FileSystem, folder: str, partition_col: str
) -> dict[str, str]:
    paths = {}
    for name in fs.names(folder):
        key, _, value = name.partition("=")
        if key == partition_col:
            paths[unquote_plus(unquote(value)).replace(_HIVE_DEFAULT_PARTITION, "")] = (
                f"{folder}/{name}"
            )
    return dict(sorted(paths.items()))
