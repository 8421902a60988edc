"""Test that DataFrames are broadcast only when their in-memory size is small."""

from pyspark.sql import functions as F

from farelake.operators import sizing
from farelake.sources.records import create_dataframe
from farelake.sources.scratch import materialize


def get_join_plan(spark, df):
    joined_df = spark.range(10**9).join(sizing.broadcast_if_small(df), "id")
    return joined_df._jdf.queryExecution().executedPlan().toString()


def make_constant_array_df(spark, num_rows):
    return materialize(
        spark.range(num_rows).withColumn("values", F.array_repeat(F.lit(0.5), 1000))
    )


def test_memory_estimate_includes_nested_values_and_nulls(spark):
    schema = "id bigint, numbers array<bigint>, parts array<struct<name: string>>"
    nested_row = (1, [1, 2], [("né",), None])
    null_row = (None, None, None)
    assert sizing.estimate_memory_bytes(
        create_dataframe(spark, [nested_row], schema)
    ) == 16 + 8 + 40 + (24 + 27 + 24)
    assert sizing.estimate_memory_bytes(
        create_dataframe(spark, [null_row] * 2, schema)
    ) == 2 * (16 + 8 + 24 + 8)
    assert sizing.estimate_memory_bytes(create_dataframe(spark, [], schema)) == 0


def test_small_array_dataframe_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_join_plan(
        spark, make_constant_array_df(spark, 100)
    )


def test_arrays_small_on_disk_but_large_in_memory_use_shuffle_join(spark):
    compressed_df = make_constant_array_df(spark, 20_000)
    assert sizing.estimate_plan_bytes(compressed_df) < sizing.MEGABYTE
    assert sizing.estimate_memory_bytes(compressed_df) > 150 * sizing.MEGABYTE
    assert "Broadcast" not in get_join_plan(spark, compressed_df)
