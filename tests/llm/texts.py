"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import DOCUMENT_SCHEMA
from farelake.sources.records import create_dataframe

_SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ra", "si", "tö", "ve", "zu", "qué", "ban"]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "digest",
    "size",
    "node",
    "shard",
    "cell",
    "version",
    "rest",
    "a.b",
)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of up to three partitions from (doc_id, text[, source[, lang]]) tuples."""

    def build_row(doc_id, text, source="site", lang="en"):
        return doc_id, text, lang, source, text and len(text) or 0

    return create_dataframe(
        spark, [build_row(*row) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def run_sql_on_documents(folder: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the folder's documents.parquet and return the result."""
    with duckdb.connect() as conn:
        conn.read_parquet(str(folder / "documents.parquet")).create_view("documents")
        return pa.table(conn.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
