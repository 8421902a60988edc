"""Pre-load audits of trip files: CSV structure, inferred types and cast failures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import casts
from farelake.functions.csv_lines import field_count
from farelake.operators.typed_fields import (
    CAST_COLUMNS,
    CAST_FAILURE_COUNT_SQL,
    cast_fields,
)
from farelake.schema import TIMESTAMP_TYPE, FIELDS, TRIP_COLUMNS
from farelake.sources.deliveries import (
    FILE_KEY,
    read_deliveries,
    with_file_key,
    with_headers,
)
from farelake.sources.tables import read_table
from farelake.sources.trip_csv import read_validated_files

PREVIEW_ROWS = 5


def preview_source_files(
    lines_df: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each file's header (`row_no` 0) and next `num_rows` lines, with its `line_count`.

    Spark applies the limit inside each task first, so only a few lines per task are shuffled.
    """
    file_window = Window.partitionBy(*FILE_KEY).orderBy("line_no")
    line_counts_df = lines_df.groupBy(*FILE_KEY).agg(F.count("*").alias("line_count"))
    return (
        lines_df.withColumn("place", F.row_number().over(file_window))
        .filter(F.col("place") <= num_rows + 1)
        .join(line_counts_df, list(FILE_KEY))
        .selectExpr(*FILE_KEY, "line_count", "place - 1 as row_no", "line_text")
    )


def profile_source_files(raw_df: DataFrame) -> DataFrame:
    """Profile each file's raw columns: row, blank and distinct counts, type and maximum length.

    Values are pre-aggregated, so a frequent value is shuffled once per task and classified once.
    """
    columns = [column for column in raw_df.columns if column != "source_file"]
    value_counts_df = (
        raw_df.select(
            "source_file", F.posexplode(F.array(*(f"`{name}`" for name in columns)))
        )
        .groupBy("source_file", "pos", F.expr("coalesce(trim(col), '') as value"))
        .agg(F.count("*").alias("copies"))
    )

    def all_match_sql(condition: str) -> str:
        return f"bool_and(value = '' or {condition})"

    inferred_type_sql = f"""
        case when bool_and(value = '') then 'empty'
             when {all_match_sql(casts.matches("value", casts.INTEGER_PATTERN))} then 'integer'
             when {all_match_sql(casts.matches("value", casts.DECIMAL_PATTERN))} then 'decimal'
             when {all_match_sql(casts.strict_cast("value", TIMESTAMP_TYPE) + " is not null")}
             then 'timestamp' else 'string' end"""
    return value_counts_df.groupBy(
        "source_file", F.lit(columns)[F.col("pos")].alias("column_name")
    ).agg(
        F.expr("sum(copies) as row_count"),
        F.expr("sum(if(value = '', copies, 0)) as blank_count"),
        F.expr(f"{inferred_type_sql} as inferred_type"),
        F.expr("count_if(value <> '') as distinct_values"),
        F.expr("max(length(value)) as max_length"),
    )


def audit_csv_structure(lines_df: DataFrame) -> DataFrame:
    """Validate each file's header and count its blank, well-formed, short and long data lines."""
    expected_fields = len(FIELDS)
    field_count_sql = f"""
        case when line_no = header_line then null
             when trim(line_text) = '' then 0
             else {field_count("line_text")} end"""
    return (
        with_headers(lines_df)
        .withColumn("fields", F.expr(field_count_sql))
        .groupBy(*FILE_KEY, "header_ok")
        .agg(
            F.expr("count(*) as line_count"),
            F.expr("count_if(fields = 0) as blank_lines"),
            F.expr(f"count_if(fields = {expected_fields}) as good_rows"),
            F.expr(
                f"count_if(fields > 0 and fields < {expected_fields}) as short_rows"
            ),
            F.expr(f"count_if(fields > {expected_fields}) as long_rows"),
            F.expr(
                f"min(if(fields not in (0, {expected_fields}), line_no, null)) as first_bad_line"
            ),
        )
    )


def cast_raw_trips(raw_df: DataFrame) -> DataFrame:
    """Cast raw rows to the staging schema and count the cast failures in each row."""
    typed_df = cast_fields(raw_df, "source_file")
    return typed_df.selectExpr(
        "source_file", *TRIP_COLUMNS, f"{CAST_FAILURE_COUNT_SQL} as lost_values"
    )


def audit_cast_losses(raw_df: DataFrame) -> DataFrame:
    """Count blank values and cast failures per file and typed column in a single scan."""
    file_counts_df = (
        cast_fields(raw_df, "source_file")
        .groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"),
            *(F.expr(f"count({name}) as typed_{name}") for name in CAST_COLUMNS),
            *(F.expr(f"count_if(lost_{name}) as lost_{name}") for name in CAST_COLUMNS),
        )
    )
    column_structs = (
        f"struct('{name}' as column_name, row_count,"
        f" row_count - typed_{name} - lost_{name} as blank_count, lost_{name} as lost_count)"
        for name in CAST_COLUMNS
    )
    file_passes_sql = " and ".join(f"lost_{name} = 0" for name in CAST_COLUMNS)
    return file_counts_df.selectExpr(
        "source_file",
        f"inline(array({', '.join(column_structs)}))",
        f"{file_passes_sql} as file_passes",
    )


def run_source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each delivered file: its header, first five data lines and line count."""
    return preview_source_files(read_table(spark, data_dir, "trip_file_lines"))


def run_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every raw file."""
    return profile_source_files(read_table(spark, data_dir, "raw_trips"))


def run_csv_structure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV structure errors for each delivered file."""
    return audit_csv_structure(read_table(spark, data_dir, "trip_file_lines"))


def run_read_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows from the delivered files that have a valid header and no malformed lines."""
    deliveries = read_deliveries(spark, data_dir)
    paths = [path for files in deliveries.values() for path in files.values()]
    return with_file_key(read_validated_files(spark, paths).rows)


def run_typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and rename the raw trip columns to match the staging schema."""
    return cast_raw_trips(read_table(spark, data_dir, "raw_trips"))


def run_cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trip values that casting would silently convert to null."""
    return audit_cast_losses(read_table(spark, data_dir, "raw_trips"))
