"""Load valid lines from delivered files and quarantine invalid ones with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.checksum import ReconciliationError
from farelake.operators.sizing import repartition_if_small
from farelake.operators.typed_fields import CAST_FAILURE_COLUMNS_SQL, cast_fields
from farelake.plans.clean import CLEAN_TABLE
from farelake.schema import FIELDS, TRIP_COLUMNS
from farelake.session import run_concurrently
from farelake.sources.deliveries import FILE_KEY, with_headers
from farelake.sources.scratch import materialize, release
from farelake.sources.store import Store
from farelake.sources.tables import read_table
from farelake.sources.trip_csv import split_lines

QUARANTINE_TABLE = "quarantined_lines"


def validate_lines(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast the fields of split lines and tag each invalid line with the first matching `reason`.

    `raw_df` must include `header_ok`. `line_text` is kept only for invalid lines, and
    `lost_columns` is populated only when the reason is 'cast_loss'.
    """
    reason_expr = f"""
        case when not header_ok then 'bad_header'
             when field_count < {len(FIELDS)} then 'short_row'
             when field_count > {len(FIELDS)} then 'long_row'
             when lost_columns <> '' then 'cast_loss' end"""
    return (
        cast_fields(raw_df, *raw_df.columns, prefix="typed_")
        .withColumn("lost_columns", F.expr(CAST_FAILURE_COLUMNS_SQL))
        .withColumn("reason", F.expr(reason_expr))
        .withColumn("line_text", F.expr("if(reason is null, null, line_text)"))
        .selectExpr(
            *passthrough_columns,
            "reason",
            "if(reason = 'cast_loss', lost_columns, null) as lost_columns",
            "line_text",
            *(f"typed_{name} as {name}" for name in TRIP_COLUMNS),
        )
    )


def good_rows(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation, in the staging schema."""
    return validated_df.filter("reason is null").select(*TRIP_COLUMNS)


def select_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, for the quarantine table."""
    return validated_df.filter("reason is not null").drop(*TRIP_COLUMNS)


def ingest_with_quarantine(store: Store, lines_df: DataFrame) -> DataFrame:
    """Atomically overwrite the clean and quarantine tables and return the quarantined lines.

    Lines are parsed once. Nothing is committed unless each data line ends up in exactly one table.
    """
    with_headers_df = with_headers(repartition_if_small(lines_df))
    data_lines_df = with_headers_df.filter(
        "line_no > header_line and trim(line_text) <> ''"
    )
    validated_df = materialize(
        validate_lines(split_lines(data_lines_df), *FILE_KEY, "line_no")
    )
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            lambda: txn.replace(CLEAN_TABLE, good_rows(validated_df)),
            lambda: txn.replace(
                QUARANTINE_TABLE, select_invalid_lines(validated_df).hint("rebalance")
            ),
        )
        loaded_count, quarantined_count, input_count = run_concurrently(
            store.spark,
            txn.read(CLEAN_TABLE).count,
            txn.read(QUARANTINE_TABLE).count,
            lambda: _count_data_lines(lines_df),
        )
        if loaded_count + quarantined_count != input_count:
            raise ReconciliationError(
                f"{loaded_count} loaded and {quarantined_count} quarantined of {input_count}"
            )
    release(validated_df)
    return txn.read(QUARANTINE_TABLE)


def _count_data_lines(lines_df: DataFrame) -> int:
    """Count data lines directly from the input, independently of the load being reconciled."""
    nonblank_line_no = "if(trim(line_text) <> '', line_no, null)"
    count_per_file = F.expr(
        f"count({nonblank_line_no}) - int(min({nonblank_line_no}) <=> min(line_no)) as data_lines"
    )
    return (
        lines_df.groupBy(*FILE_KEY)
        .agg(count_per_file)
        .agg(F.sum("data_lines"))
        .first()[0]
        or 0
    )


def run_ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered lines and return those that were quarantined."""
    lines_df = read_table(spark, data_dir, "trip_file_lines")
    return ingest_with_quarantine(Store.temporary(spark, "ingest"), lines_df)
