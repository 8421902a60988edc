"""Build training sequences from raw documents: filter, clean, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. Its output
is written to shared storage and read back, so losing an executor recomputes at most one stage.
Every stage except the last preserves its input columns. See the operator each stage calls for how
it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import boilerplate, mixing, near_duplicates, packing, toxicity
from farelake.llm.corpus import read_documents, read_labels, unwrap_rows, wrap_rows
from farelake.llm.runtime import stored


def _wrap_input_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns and nest the full record in `row` to avoid collisions."""
    return wrap_rows(docs, **{name: F.col(name) for name in columns})


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in `sf_dir` and drop the documents it predicts are toxic."""
    model = toxicity.train_model(
        docs, read_labels(spark, sf_dir).filter(~toxicity.is_held_out())
    )
    scored = toxicity.score_documents(_wrap_input_rows(docs, "text"), model)
    return unwrap_rows(scored.filter("predicted = 0"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute `n_chars` for modified documents.

    Documents duplicated in full across many sources are left for the next stage to deduplicate.
    """
    wrapped = wrap_rows(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
    )
    wrapped = wrapped.withColumn("row", F.col("row").withField("text", F.lit("")))
    cleaned = boilerplate.remove_boilerplate(wrapped, spare_whole_texts=True)
    n_chars = F.expr("if(n_removed_lines > 0, length(text), row.n_chars)")
    return unwrap_rows(cleaned, text=F.col("text"), n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample matching the smoothed source, language and topic proportions."""
    profiled = mixing.with_tokens_and_topic(
        _wrap_input_rows(docs, "doc_id", "text", "source", "lang")
    )
    return unwrap_rows(mixing.mix_documents(profiled).filter("sampled"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack chunks of related documents into sequences."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on the documents in `sf_dir` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
