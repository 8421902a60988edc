"""Read input tables with explicit schemas. Each table is one Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schema import COORDINATE_TYPE, LOAD_SCHEMA, RAW_SCHEMA, STAGING_SCHEMA
from farelake.sources.code_lists import CODE_SCHEMAS, CodeLists
from farelake.sources.files import SCAN_OPTIONS

CODE_TABLES = {
    "dim_vendor": "vendor_codes",
    "dim_payment_type": "payment_codes",
    "dim_rate_code": "rate_codes",
}

TABLE_SCHEMAS = {
    "staged_trips": STAGING_SCHEMA,
    "trip_loads": LOAD_SCHEMA,
    "raw_trips": f"source_file string, {RAW_SCHEMA}",
    "trip_file_lines": "delivery string, file_name string, line_no bigint, line_text string",
    **{table: CODE_SCHEMAS[dimension] for dimension, table in CODE_TABLES.items()},
    "zone_shapes": (
        "zone_id bigint, zone_name string, borough string,"
        f" ring array<struct<longitude: {COORDINATE_TYPE}, latitude: {COORDINATE_TYPE}>>"
    ),
    "page_requests": (
        "request_id bigint, page_limit int, page_offset int, vendor_id bigint,"
        " payment_type_id bigint, pickup_date_from int, pickup_date_to int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    reader = spark.read.schema(TABLE_SCHEMAS[name]).options(**SCAN_OPTIONS)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_codes(spark: SparkSession, data_dir: str) -> CodeLists:
    """Read the three code lookup tables from the data directory."""
    return CodeLists(
        lambda dimension: read_table(spark, data_dir, CODE_TABLES[dimension])
    )


def read_all_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all received trip records with their `load_no`. Staged trips are load 0."""
    initial_df = read_table(spark, data_dir, "staged_trips").selectExpr(
        "0 as load_no", "*"
    )
    return initial_df.unionByName(read_table(spark, data_dir, "trip_loads"))


def get_load_numbers(loads_df: DataFrame) -> list[int]:
    """Return the distinct load numbers in arrival order."""
    return sorted(
        row.load_no for row in loads_df.select("load_no").distinct().collect()
    )


def read_each_load(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Return each load's trips, keyed by load number in arrival order. Staged trips are load 0."""
    incremental_df = read_table(spark, data_dir, "trip_loads")
    return {0: read_table(spark, data_dir, "staged_trips")} | {
        load_no: incremental_df.filter(F.col("load_no") == load_no).drop("load_no")
        for load_no in get_load_numbers(incremental_df)
    }
