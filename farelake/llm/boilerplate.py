"""Boilerplate removal: drop lines that appear on many distinct sites.

Raw line frequency is a weak signal, since one site may repeat a line on every page. Distinct sites
are instead estimated with a HyperLogLog sketch per line hash. Sketches are merged map-side, so even
a line on every page shuffles only one small row per task. Exact counts are computed only for lines
whose estimate is too close to the threshold to be reliable. Everything runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    WHITESPACE,
    document_key,
    let,
    read_documents,
    unwrap_rows,
    wrap_rows,
)
from farelake.llm.runtime import stored
from farelake.operators.sizing import broadcast_if_small

MIN_SITES = 10
SKETCH_BITS = 10
# Skip the exact count when an estimate is this many standard errors from the threshold.
TRUSTED_ERRORS = 6

TEXTS_WITHOUT_BOILERPLATE_SQL = rf"""
with split as (
    select doc_id, source, string_split(text, chr(10)) as lines from documents
), placed as (
    select doc_id, source, unnest(lines) as line, generate_subscripts(lines, 1) as place,
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') as content
    from split
), judged as (
    select *, content <> ''
        and count(distinct [source]) over (partition by content) >= {MIN_SITES} as removed
    from placed
)
select doc_id, count(line) filter (removed) as n_removed_lines,
    if(count(line) = 0, null,
        coalesce(string_agg(line, chr(10) order by place) filter (not removed), '')) as text
from documents left join judged using (doc_id)
group by doc_id
"""


def find_boilerplate_lines(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return `line_hash`, the `sites` count and `is_exact` for lines on `min_sites` or more sites."""
    lines = _explode_line_hashes(docs, F.xxhash64(site_col).alias("site"))
    margin = 1 + min_sites * TRUSTED_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimates = stored(
        lines.groupBy("line_hash")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites")
        )
        .filter(F.col("sites") >= min_sites - margin)
    )
    is_near_threshold = F.col("sites") <= min_sites + margin
    exact_counts = (
        lines.join(
            broadcast_if_small(estimates.filter(is_near_threshold)), "line_hash", "semi"
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    approx_counts = estimates.filter(~is_near_threshold).withColumn(
        "is_exact", F.lit(False)
    )
    return stored(approx_counts.union(exact_counts.withColumn("is_exact", F.lit(True))))


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    spare_whole_texts: bool = False,
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from `text`, and add `n_removed_lines`.

    Lines are split on line feeds, trimmed and compared by 64-bit hash. Blank lines are kept. With
    `spare_whole_texts`, a text that would lose every line is left unchanged: it is a widely copied
    document, and deduplication should keep one copy.

    Null texts stay null, and all null sites count as one site. Duplicate rows and null ids get no
    special handling. Other columns pass through unless their names collide with an output column.
    """
    boilerplate = broadcast_if_small(find_boilerplate_lines(docs, site_col, min_sites))
    lines_to_drop = stored(
        _explode_line_hashes(docs, document_key().alias("key"))
        .join(boilerplate, "line_hash", "semi")
        .groupBy("key")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    rows = (
        wrap_rows(docs, key=document_key())
        .join(broadcast_if_small(lines_to_drop), "key", "left")
        .withColumn(
            "rest", F.when(F.isnotnull("dropped"), _remove_lines("row.text", "dropped"))
        )
    )
    should_update = F.isnotnull("rest")
    if spare_whole_texts:
        should_update &= F.btrim("rest", F.lit(WHITESPACE)) != ""
    return unwrap_rows(
        rows,
        text=F.when(should_update, F.col("rest")).otherwise(F.col("row.text")),
        n_removed_lines=F.when(should_update, F.size("dropped"))
        .otherwise(0)
        .cast("bigint"),
    )


def _explode_line_hashes(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return one row per non-blank line, with `passthrough_col`, `line_no` and `line_hash`."""
    return (
        docs.select(passthrough_col, F.split("text", "\n").alias("lines"))
        .select("*", F.posexplode("lines").alias("line_no", "line"))
        .filter(F.col("line").rlike(f"[^{WHITESPACE}]"))
        .withColumn("line_hash", F.xxhash64(F.btrim("line", F.lit(WHITESPACE))))
        .drop("lines", "line")
    )


def _remove_lines(text_col: str, line_numbers_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers_col
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    return let(F.split(text_col, "\n"), join_remaining_lines)


def run_texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines shared by ten or more sources."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_removed_lines", "text")
