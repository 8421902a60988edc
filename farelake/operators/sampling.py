"""Deterministic stratified sampling with an exact sample size per stratum."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.sizing import broadcast_if_small
from farelake.sources.scratch import materialize, materialize_with_metrics

COPIES_PER_CHUNK = 100_000
ROWS_PER_BUCKET = 5_000_000
MIN_BUCKET_BITS = 8

_FINGERPRINT_COLUMNS = ["hash_a", "hash_b"]


def sample_strata(
    rows: DataFrame, stratum_col: str, size: str, seed: int = 0
) -> DataFrame:
    """Sample each stratum uniformly without replacement.

    `size` is a SQL expression for the sample size in terms of `stratum_rows`. The result includes
    that column, `sample_rows` and each sampled row's `weight`. The sample does not depend on the
    order or partitioning of the input.

    Sampling runs on 128-bit row fingerprints, and only the selected rows are fetched in full.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = ", ".join(f"{column}, isnull({column})" for column in rows.columns)
    hashed_df = rows.selectExpr(
        "*",
        *(
            f"xxhash64({i}, {hash_inputs}) as {name}"
            for i, name in enumerate(_FINGERPRINT_COLUMNS)
        ),
    )
    counts_df, metrics = materialize_with_metrics(
        hashed_df.groupBy(stratum_col, *_FINGERPRINT_COLUMNS).agg(
            F.count("*").alias("copies")
        ),
        rows=F.expr("coalesce(sum(copies), 0)"),
    )
    bucket_bits = max(
        (metrics["rows"] // ROWS_PER_BUCKET).bit_length(), MIN_BUCKET_BITS
    )
    keyed_df = _explode_duplicates(counts_df).withColumn(
        "ticket", F.xxhash64("hash_a", "copy_no", F.lit(seed))
    )
    sampled_df = broadcast_if_small(
        materialize(
            _select_lowest_random_keys(keyed_df, stratum_col, size, bucket_bits)
        )
    )
    return (
        hashed_df.join(sampled_df, _FINGERPRINT_COLUMNS, "left_semi")
        .distinct()
        .join(sampled_df, _FINGERPRINT_COLUMNS)
        .selectExpr(
            *rows.columns,
            "stratum_rows",
            "sample_rows",
            "stratum_rows / sample_rows as weight",
        )
    )


def _explode_duplicates(counts_df: DataFrame) -> DataFrame:
    """Emit one row per duplicate, numbered by `copy_no`. Large groups are chunked across tasks."""
    small_groups_df = counts_df.filter(f"copies <= {COPIES_PER_CHUNK}").withColumn(
        "first_copy", F.expr("1L")
    )
    large_groups_df = (
        counts_df.filter(f"copies > {COPIES_PER_CHUNK}")
        .withColumn(
            "first_copy", F.expr(f"explode(sequence(1L, copies, {COPIES_PER_CHUNK}L))")
        )
        .repartition(
            counts_df.sparkSession.sparkContext.defaultParallelism, "first_copy"
        )
    )
    copy_numbers_sql = (
        f"sequence(first_copy, least(first_copy + {COPIES_PER_CHUNK - 1}, copies))"
    )
    return small_groups_df.union(large_groups_df).withColumn(
        "copy_no", F.expr(f"explode({copy_numbers_sql})")
    )


def _select_lowest_random_keys(
    keyed_df: DataFrame, stratum_col: str, size: str, bucket_bits: int
) -> DataFrame:
    """Select the `size` fingerprints with the lowest random key (`ticket`) in each stratum.

    Keys are first counted by their leading bits, so only buckets that contribute to the sample
    need to be ranked.
    """
    bucketed_df = keyed_df.withColumn(
        "bucket", F.shiftright("ticket", 64 - bucket_bits)
    )
    stratum_window = Window.partitionBy(stratum_col)
    candidate_buckets_df = materialize(
        bucketed_df.groupBy(stratum_col, "bucket")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "ahead",
            F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn(
            "sample_rows", F.expr(f"least(cast({size} as bigint), stratum_rows)")
        )
        .filter("ahead < sample_rows")
    )
    bucket_window = Window.partitionBy(stratum_col, "bucket").orderBy(
        "ticket", *_FINGERPRINT_COLUMNS
    )
    return (
        bucketed_df.join(
            broadcast_if_small(candidate_buckets_df), [stratum_col, "bucket"]
        )
        .withColumn("place", F.col("ahead") + F.row_number().over(bucket_window))
        .filter("place <= sample_rows")
        .select(*_FINGERPRINT_COLUMNS, "stratum_rows", "sample_rows")
    )
