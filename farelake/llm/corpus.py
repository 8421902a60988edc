"""Corpus table readers, and helpers for passing input columns through an operator unchanged."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.sizing import repartition_if_small

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Word delimiters for the whole package: space and the control characters tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    documents = spark.read.schema(DOCUMENT_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    return repartition_if_small(documents)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which holds ratings for a subset of the documents."""
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `pages` table of crawled HTML."""
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a join key that distinguishes documents even if `doc_id` is null or duplicated."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("version")
    )


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add working columns without name collisions."""
    aliased = (column.alias(name) for name, column in columns.items())
    return docs.select(F.struct("*").alias("row"), *aliased)


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `wrap_rows` and add `results`, replacing same-named columns."""
    row = F.col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return rows.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once so Spark won't recompute it per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
