"""Create small DataFrames from values already on the driver."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from records via Arrow, so that reading it starts no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_empty_dataframe(
    spark: SparkSession, dtypes: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame with the given columns and types that the optimizer knows is empty."""
    null_exprs = (f"cast(null as {dtype}) as `{name}`" for name, dtype in dtypes)
    return spark.range(0).selectExpr(*null_exprs).limit(0)
