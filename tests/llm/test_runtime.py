"""Tests that Python workers can import the library and receive size-bounded Arrow batches."""

import pyarrow as pa

from farelake.llm import runtime
from farelake.llm.words import text_bytes


def test_large_partition_is_split_into_bounded_arrow_batches(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [len(text_bytes(batch["text"])[0])]})

    runtime.prepare_workers(spark)
    docs = spark.range(0, 200, 1, 1).selectExpr("rpad(string(id), 100000, 'x') as text")
    sizes = [
        row.size
        for row in docs.mapInArrow(measure_batch_sizes, "size bigint").collect()
    ]
    assert sum(sizes) == 200 * 100_000 and max(sizes) <= runtime.BATCH_BYTES + 100_000
