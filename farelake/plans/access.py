"""Expose a stored warehouse as SQL views whose names are stable across rebuilds."""

from pyspark.sql import DataFrame, SparkSession

from farelake.functions import exact
from farelake.plans.build import register_views, write_star_schema
from farelake.plans.staging import STAGING_TABLE
from farelake.sources.records import create_dataframe
from farelake.sources.store import MissingTable, Store
from farelake.sources.tables import read_all_loads, read_codes, read_table
from farelake.warehouse.fact import FACT_TABLE

# Each dimension's primary key and the matching foreign key in the fact table.
_DIMENSION_KEYS = {
    "dim_vendor": ("vendor_id", "vendor_id"),
    "dim_payment_type": ("payment_type_id", "payment_type_id"),
    "dim_rate_code": ("rate_code_id", "rate_code_id"),
    "dim_date": ("date_id", "pickup_date_id"),
    "dim_time": ("time_id", "pickup_time_id"),
}


def open_warehouse(spark: SparkSession, location: str) -> list[str]:
    """Register every stored table, `stg_trips` and `keyed_trips` as views, and return the names.

    No data is copied. All views are pinned to the same commit until the warehouse is reopened.
    Raises `MissingTable` if there is no warehouse at `location`.
    """
    snapshot = Store(spark, location).snapshot()
    if not snapshot.tables:
        raise MissingTable(f"there is no warehouse in {location}")
    for table in snapshot.tables:
        snapshot.read(table).createOrReplaceTempView(table)
    views = (
        register_views(snapshot.read(STAGING_TABLE))
        if STAGING_TABLE in snapshot
        else {}
    )
    return [*snapshot.tables, *views]


def summarize_relations(spark: SparkSession) -> DataFrame:
    """Return the row count, trip count and revenue for each relation in an open warehouse."""
    trip_sources = {name: name for name in ("stg_trips", "keyed_trips", FACT_TABLE)} | {
        name: f"{FACT_TABLE} left semi join {name} on {name}.{primary_key} = {FACT_TABLE}.{foreign_key}"
        for name, (primary_key, foreign_key) in _DIMENSION_KEYS.items()
    }
    queries = (
        f"""select '{name}' as relation_name, (select count(*) from {name}) as row_count, *
            from (select count(*) as trip_count,
                      cast(coalesce(sum(total_amount), 0) as {exact.SUM_TYPE}) as revenue
                  from {source})"""
        for name, source in trip_sources.items()
    )
    return spark.sql(" union all ".join(queries))


def run_warehouse_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each relation from a new session, before and after a rebuild from all loads."""
    store = Store.temporary(spark, "warehouse")
    codes = read_codes(spark, data_dir)
    initial_df = read_table(spark, data_dir, "staged_trips")
    summary_rows = []
    for state_no, staged_df in enumerate(
        (initial_df, read_all_loads(spark, data_dir).drop("load_no")), 1
    ):
        with store.transaction() as txn:
            txn.replace(STAGING_TABLE, staged_df)
            write_star_schema(txn, txn.read(STAGING_TABLE), codes, full_refresh=True)
        reader_session = spark.newSession()
        open_warehouse(reader_session, store.root)
        summary_rows += [
            (state_no, *row) for row in summarize_relations(reader_session).collect()
        ]
    schema = "state_no int, relation_name string, row_count bigint, trip_count bigint"
    return create_dataframe(spark, summary_rows, f"{schema}, revenue {exact.SUM_TYPE}")
