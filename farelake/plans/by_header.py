"""Ingest CSV files by header name to handle schema drift: reordered, missing or extra columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import csv_lines, exact
from farelake.operators.checksum import ReconciliationError
from farelake.operators.sizing import broadcast_if_small
from farelake.operators.typed_fields import CAST_FAILURE_COUNT_SQL, cast_fields
from farelake.plans.quarantine import QUARANTINE_TABLE, select_invalid_lines, good_rows
from farelake.plans.staging import STAGING_TABLE
from farelake.schema import RAW_COLUMNS, TRIP_COLUMNS
from farelake.session import run_concurrently
from farelake.sources.deliveries import FILE_KEY, read_deliveries, with_file_key
from farelake.sources.scratch import materialize, materialize_with_metrics, release
from farelake.sources.store import Snapshot, Store
from farelake.sources.trip_csv import IS_DATA_LINE, read_lines, split_lines

FILE_LOG_TABLE = "file_layouts"

_SUMMED_COLUMNS = ("tip_amount", "tolls_amount", "total_amount")


def file_layouts(lines_df: DataFrame) -> DataFrame:
    """Parse the header and count the `data_lines` of each `source_file` from `read_lines`.

    The header gives the column count (`width`), the positions of the 19 expected fields (`places`,
    1-based, or 0 if absent), the `missing_columns` and the `layout`: 'standard', 'adapted', or
    'unusable' if it contains none of the expected fields or repeats one.
    """
    header_sql = f"ltrim('{csv_lines.BYTE_ORDER_MARK}', header)"
    expected_sql = f"array{RAW_COLUMNS}"
    names_sql = (
        f"transform({csv_lines.fields(header_sql)}, name -> lower(trim(name))) as names"
    )
    matched_sql = f"filter(names, name -> array_contains({expected_sql}, name))"
    return (
        lines_df.groupBy("source_file")
        .agg(
            F.expr("collect_list(if(is_first, line_text, null))[0] as header"),
            F.expr(f"count_if({IS_DATA_LINE}) as data_lines"),
        )
        .selectExpr("*", names_sql)
        .selectExpr(
            "source_file",
            "data_lines",
            "size(names) as width",
            f"transform({expected_sql}, name -> int(array_position(names, name))) as places",
            f"nullif(array_join(array_except({expected_sql}, names), ','), '') as missing_columns",
            f"""case when names = {expected_sql} then 'standard'
                     when size({matched_sql}) > 0 and {matched_sql} = array_distinct({matched_sql}) then 'adapted'
                     else 'unusable' end as layout""",
        )
    )


def ingest_by_header(store: Store, paths: Sequence[str]) -> Snapshot:
    """Ingest the files, atomically overwriting the staging, quarantine and file log tables.

    A line is staged if its file has a usable header, its field count matches that header and it
    has no cast failures. All other lines are quarantined. Missing columns are set to null and
    unknown columns are ignored.
    """
    lines_df = read_lines(store.spark, paths)
    layouts_df, metrics = materialize_with_metrics(
        file_layouts(lines_df), lines=F.sum("data_lines")
    )
    validated_df = materialize(
        _validate_lines(lines_df.filter(IS_DATA_LINE), layouts_df)
    )
    totals_df = validated_df.groupBy("source_file").agg(
        F.expr("count_if(reason is null) as loaded_rows"),
        F.expr("count(reason) as quarantined_rows"),
        *(
            exact.total(name, "reason is null").alias(f"sum_{name}")
            for name in _SUMMED_COLUMNS
        ),
    )
    file_log_df = (
        layouts_df.drop("places").join(totals_df, "source_file", "left").fillna(0)
    )
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            lambda: txn.replace(STAGING_TABLE, good_rows(validated_df)),
            lambda: txn.replace(
                QUARANTINE_TABLE, select_invalid_lines(validated_df).hint("rebalance")
            ),
            lambda: txn.replace(FILE_LOG_TABLE, file_log_df),
        )
        written_count = (
            txn.read(STAGING_TABLE).count() + txn.read(QUARANTINE_TABLE).count()
        )
        if written_count != (metrics["lines"] or 0):
            raise ReconciliationError(
                f"{written_count} lines are stored of {metrics['lines']}"
            )
    release(validated_df)
    return txn


def _validate_lines(data_lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    structure_error_sql = """
        case when layout = 'unusable' then 'bad_header'
             when field_count < width then 'short_row'
             when field_count > width then 'long_row' end as fault"""
    joined_df = data_lines_df.join(broadcast_if_small(layouts_df), "source_file")
    raw_df = split_lines(joined_df, "places").selectExpr("*", structure_error_sql)
    return (
        cast_fields(raw_df, "source_file", "line_text", "fault")
        .withColumn(
            "reason",
            F.expr(
                f"coalesce(fault, if({CAST_FAILURE_COUNT_SQL} > 0, 'cast_loss', null))"
            ),
        )
        .withColumn("line_text", F.expr("if(reason is null, null, line_text)"))
        .select("source_file", "reason", "line_text", *TRIP_COLUMNS)
    )


def run_ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files by header and return each file's layout, row counts and totals."""
    paths = [
        path
        for files in read_deliveries(spark, data_dir).values()
        for path in files.values()
    ]
    snapshot = ingest_by_header(Store.temporary(spark, "ingest"), paths)
    return (
        with_file_key(snapshot.read(FILE_LOG_TABLE))
        .groupBy(*FILE_KEY, "layout", "missing_columns")
        .agg(
            F.sum("loaded_rows").alias("loaded_rows"),
            F.sum("quarantined_rows").alias("quarantined_rows"),
            *(
                exact.grand_total(f"sum_{name}").alias(f"sum_{name}")
                for name in _SUMMED_COLUMNS
            ),
        )
    )
