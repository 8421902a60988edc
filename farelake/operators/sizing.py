"""Query optimizations that are only safe for small DataFrames, each guarded by a size check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

MEGABYTE = 1024 * 1024

BROADCAST_LIMIT_BYTES = 10 * MEGABYTE
IN_MEMORY_LIMIT_BYTES = 100 * MEGABYTE
SINGLE_PARTITION_LIMIT_BYTES = 1 * MEGABYTE
# The smallest split size Spark uses when reading files.
MIN_SPLIT_BYTES = 4 * MEGABYTE


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its size on disk.

    The estimate ignores rows added by `explode`, so materialize exploded DataFrames first.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's in-memory size. This scans the data."""
    return (
        df.agg(F.sum(_estimate_value_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size as an 8-byte slot plus any variable-length data it points to."""
    slot_bytes = F.lit(8).cast("bigint")
    match kind:
        case StructType(fields=fields):
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in fields
                ),
                2 * slot_bytes,
            )
        case ArrayType(elementType=NumericType()):
            return slot_bytes * (3 + F.zeroifnull(F.array_size(value)))
        case ArrayType(elementType=element_type):
            sizes = F.transform(value, lambda x: _estimate_value_bytes(x, element_type))
            return F.coalesce(
                F.aggregate(sizes, 3 * slot_bytes, lambda total, size: total + size),
                slot_bytes,
            )
        case StringType() | BinaryType():
            return slot_bytes + F.zeroifnull(F.octet_length(value))
    return slot_bytes


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the broadcast size limit.

    Parquet can compress arrays that repeat across rows by 100x, so a DataFrame with array columns
    must also be within the in-memory limit.
    """
    if estimate_plan_bytes(df) > BROADCAST_LIMIT_BYTES:
        return False
    has_arrays = "array<" in df.schema.simpleString()
    return not has_arrays or estimate_memory_bytes(df) <= IN_MEMORY_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame `is_broadcastable`; otherwise use a shuffle join."""
    if is_broadcastable(df):
        return F.broadcast(df)
    # The merge hint stops Spark from auto-broadcasting a DataFrame that is only small on disk.
    return df.hint("merge") if estimate_plan_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a dimension-sized DataFrame to one partition so aggregations avoid a shuffle."""
    return (
        df.coalesce(1)
        if estimate_plan_bytes(df) <= SINGLE_PARTITION_LIMIT_BYTES
        else df
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition if the scan would have fewer tasks than cores. Use before expensive work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_plan_bytes(df) < parallelism * MIN_SPLIT_BYTES
        else df
    )
