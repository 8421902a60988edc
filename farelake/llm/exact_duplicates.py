"""Incremental exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest. Each batch is reduced to one row per
digest, sort-merge anti-joined with the index and appended to it. Neither the texts nor the index
are shuffled, regardless of index size. Everything runs in the JVM.
"""

import functools
import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import WHITESPACE, read_documents, text_or_empty
from farelake.llm.runtime import stored, task_count
from farelake.operators.sizing import broadcast_if_small
from farelake.sources.files import FileSystem
from farelake.sources.scratch import new_scratch_path

EXACT_DUPLICATES_SQL = r"""
with digested as (
    select doc_id, length(coalesce(text, '')) as size,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
    from documents
)
select doc_id, first(doc_id) over ranking as keep_id,
    count(*) over (partition by text_sha256) as group_size,
    row_number() over ranking = 1 as kept, text_sha256
from digested
window ranking as (partition by text_sha256 order by size desc, doc_id)
"""


def text_digest() -> Column:
    """Return the SHA-256 of `text` with all whitespace removed. Null is treated as empty."""
    normalised = functools.reduce(F.replace, map(F.lit, WHITESPACE), text_or_empty())
    return F.unhex(F.sha2(normalised, 256))


class DigestIndex:
    """A persistent mapping from each text digest seen so far to the id of its retained document.

    The index is stored at `path` and can be reopened in later sessions. A new index uses `buckets`
    buckets, defaulting to one per shuffle partition; an existing index keeps its bucket count.
    Allow about ten million texts per bucket. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        fs = FileSystem(spark, path)
        layout_path = f"{path}/_layout.json"
        if not fs.exists(layout_path):
            fs.publish_text(
                layout_path, json.dumps({"buckets": buckets or task_count(spark)})
            )
        self.buckets = int(json.loads(fs.read_text(layout_path))["buckets"])
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(fs.uri(path).encode()).hexdigest()[:24]}"
        )
        location = fs.absolute(path).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"create table if not exists {self._table} (digest binary, keep_id bigint)"
            f" using parquet location '{location}'"
            f" clustered by (digest) sorted by (digest) into {self.buckets} buckets"
        )

    def entries(self) -> DataFrame:
        """Return every `digest` with its `keep_id`."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return self._joined(df, "anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Insert a batch's new digests and return a deduplication result for each row.

        Texts are compared ignoring whitespace, and null is treated as empty. A text that is already
        indexed keeps its existing document. For a new text, the row with the most code points is
        kept. Ties go to the lowest id (nulls last), and remaining ties are broken arbitrarily.

        The result has `doc_id`, `keep_id`, `group_size` (within this batch), `kept` and
        `text_sha256`; other input columns are ignored. The operation is idempotent: retrying a
        batch inserts no duplicates and returns the same results.
        """
        hashed_docs = stored(
            docs.select(
                F.col("doc_id").cast("bigint").alias("doc_id"),
                F.length(text_or_empty()).alias("size"),
                text_digest().alias("digest"),
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        best = F.expr("min(struct(-size, isnull(doc_id), doc_id, row_no)) as best")
        groups = stored(
            hashed_docs.groupBy("digest").agg(best, F.count("*").alias("group_size"))
        )
        self._enter(groups.select("digest", F.col("best.doc_id").alias("keep_id")))
        resolved_groups = stored(self._joined(groups, "inner"))
        return hashed_docs.join(
            broadcast_if_small(resolved_groups), "digest"
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "row_no = best.row_no and doc_id <=> keep_id as kept",
            "lower(hex(digest)) as text_sha256",
        )

    def rebuilt(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy to `path` with one sorted file per bucket, optionally rebucketed.

        Every batch appends a file to each bucket, so run this when files accumulate or buckets
        grow too large. The source index is unchanged, and reruns insert no duplicates.
        """
        compacted = DigestIndex(self._spark, path, buckets or self.buckets)
        compacted._enter(self.entries())
        return compacted

    def _enter(self, entries: DataFrame) -> None:
        self.unseen(entries).write.insertInto(self._table)

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        """Co-partition and join with the index, so a task reads one bucket and appends one file."""
        repartitioned = df.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)


def add_longest_first(index: DigestIndex, docs: DataFrame) -> DataFrame:
    """Add a whole table to the index in two batches and return the combined `add` results.

    The longer half is added first, so no duplicate is indexed before the copy that should be kept.
    `group_size` covers both batches.
    """
    length = F.length(text_or_empty())
    median_length = docs.agg(F.percentile_approx(length, 0.5)).first()[0] or 0
    longer = index.add(docs.filter(length > median_length)).withColumn(
        "batch", F.lit(0)
    )
    shorter = index.add(docs.filter(length <= median_length)).withColumn(
        "batch", F.lit(1)
    )
    results = stored(longer.union(shorter).drop("group_size"))
    aggregates = (F.count("*").alias("group_size"), F.min("batch").alias("first_batch"))
    groups = stored(results.groupBy("text_sha256").agg(*aggregates))
    # Check the batch too, since a shorter duplicate may share the retained row's id.
    return results.join(broadcast_if_small(groups), "text_sha256").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept and batch = first_batch as kept",
        "text_sha256",
    )


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents against a new scratch index and report the retained copy of each."""
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    return add_longest_first(index, read_documents(spark, data_dir))
