"""Membership tests and semi joins against tables that are usually, but not always, small."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.sizing import MEGABYTE, broadcast_if_small, estimate_plan_bytes

MAX_LITERAL_KEYS = 1000

# Bloom filter size in 64-bit words. This gives a false positive rate of about 6% with ten
# million keys.
BLOOM_WORDS = 2**20
BLOOM_BITS_PER_KEY = 3
# Keys from a larger input would saturate the filter, so scanning them would be wasted work.
BLOOM_INPUT_LIMIT_BYTES = 100_000 * MEGABYTE


def is_in_keys(column: str, keys: DataFrame) -> Column:
    """Test whether the value is in the single-column `keys`. Spark plans this as a semi join."""
    return F.col(column).isin(broadcast_if_small(keys))


def build_membership_filters(
    keys_by_column: Mapping[str, DataFrame],
) -> dict[str, Column]:
    """Build an `is_in_keys` predicate per column, or literal IN lists if there are few keys in total.

    Literal filters are pushed down to the scan and avoid a broadcast in every downstream job. The
    keys are read eagerly.
    """
    tagged_keys = (
        keys.selectExpr(f"'{column}'", "*") for column, keys in keys_by_column.items()
    )
    key_rows = (
        reduce(DataFrame.union, tagged_keys).coalesce(1).take(MAX_LITERAL_KEYS + 1)
    )
    if len(key_rows) > MAX_LITERAL_KEYS:
        return {
            column: is_in_keys(column, keys) for column, keys in keys_by_column.items()
        }
    return {
        column: F.col(column).isin([key for tag, key in key_rows if tag == column])
        for column in keys_by_column
    }


def is_orphan(column: str, has_match: Column) -> Column:
    """Test whether the column is non-null and `has_match` is false or null."""
    # A bare NOT IN would be planned as a nested-loop join because of its null semantics.
    return F.col(column).isNotNull() & ~F.coalesce(has_match, F.lit(False))


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Keep the rows that match `keys` on `key_columns`, plus a few false positives.

    A subsequent exact comparison then shuffles only the likely matches. The keys go into a Bloom
    filter, whose broadcast has at most `BLOOM_WORDS` rows regardless of the key count; too many
    keys only raise the false positive rate.
    """
    if estimate_plan_bytes(keys) > BLOOM_INPUT_LIMIT_BYTES:
        return rows
    offsets = range(0, 6 * BLOOM_BITS_PER_KEY, 6)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in offsets
    )

    def with_bloom_bits(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", F.xxhash64(*key_columns))
        word_index = f"pmod(shiftright(_hash, 32), {BLOOM_WORDS})"
        return hashed.selectExpr("*", f"{word_index} as _word", f"{bitmask} as _bits")

    bloom_filter = (
        with_bloom_bits(keys).groupBy("_word").agg(F.bit_or("_bits").alias("_set_bits"))
    )
    return (
        with_bloom_bits(rows)
        .join(F.broadcast(bloom_filter), "_word")
        .filter("(_bits & _set_bits) = _bits")
        .selectExpr(*rows.columns)
    )
