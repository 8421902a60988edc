"""Helpers to run queries and compare results against DuckDB or pure Python references."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from farelake.sources.tables import TABLE_SCHEMAS
from farelake.sql_text import with_shared_ctes

Query = Callable[[SparkSession, str], DataFrame]


def run_sql(folder: Path, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a data folder."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return pa.table(conn.sql(sql))


class City(NamedTuple):
    """A data folder and its valid trips, computed independently of Spark."""

    folder: Path
    trips: pd.DataFrame

    @classmethod
    def read(cls, folder: Path) -> "City":
        block_columns = ", ".join(
            f"floor({endpoint}_{coordinate} * 1000)::int as {endpoint}_block_{axis}"
            for endpoint in ("pickup", "dropoff")
            for axis, coordinate in (("x", "longitude"), ("y", "latitude"))
        )
        sql = with_shared_ctes(
            f"select * exclude (record, trip), {block_columns} from valid_trips"
        )
        return cls(folder, run_sql(folder, sql).to_pandas())

    def cells(self, endpoint: str) -> list[tuple[int, int]]:
        return get_xy_pairs(self.trips, endpoint)

    def blocks(self, endpoint: str) -> list[tuple[int, int]]:
        return get_xy_pairs(self.trips, f"{endpoint}_block")


def get_xy_pairs(df: pd.DataFrame, prefix: str) -> list[tuple[int, int]]:
    """Return the (`<prefix>_x`, `<prefix>_y`) pair for each row."""
    return list(zip(df[f"{prefix}_x"], df[f"{prefix}_y"], strict=True))


@contextmanager
def running(
    spark: SparkSession, queries: Iterable[Query], folder: Path
) -> Iterator[Callable[[Query], pa.Table]]:
    """Run the queries concurrently and yield a function that blocks on a given query's result."""

    def run_query(query: Query) -> pa.Table:
        return query(spark, str(folder)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures: dict[Query, Future] = {
            query: pool.submit(run_query, query) for query in queries
        }
        yield lambda query: futures[query].result()
        pool.shutdown(cancel_futures=True)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and comparing floats with tolerance."""
    assert actual.column_names == expected.column_names
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    order = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = (
        actual.sort_by(order).to_pydict(),
        expected.sort_by(order).to_pydict(),
    )
    actual_rows, expected_rows = (
        Counter(zip(*(table[name] for name in exact_cols), strict=True))
        for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:3]
        == list(expected_rows - actual_rows)[:3]
        == []
    )
    for name in float_cols:
        approx = [
            x if x is None else pytest.approx(x, rel=1e-9, abs=1e-9)
            for x in expected[name]
        ]
        assert actual[name] == approx, name


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.collect()))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order."""
    return sorted(row[0] for row in df.select(name).collect())
