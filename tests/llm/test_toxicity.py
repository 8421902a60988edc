"""Tests that the dictionary-based toxicity classifier generalises to unseen texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelake.llm import toxicity
from farelake.llm.corpus import read_labels
from farelake.sources.records import create_dataframe
from tests.llm import texts

# Made-up words used in place of real insults.
INSULTS = ["grobnik", "grobnok", "snarfle", "zog"]
LABELS = "doc_id bigint, toxic int"


def example(rng, is_toxic):
    words = texts.generate_words(rng, 80) + rng.choices(INSULTS, k=3 * is_toxic)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [(n, example(rng, n % 5 == 0)) for n in range(400)]
    labels = [(n, int(n % 5 == 0)) for n in range(402)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = texts.documents(
        spark, [*rows, rows[0], (400, None), (401, ""), (None, "zog")]
    )
    return toxicity.train_model(
        docs.withColumn("toxic", F.lit(1)), create_dataframe(spark, labels, LABELS)
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(6)
    docs = texts.documents(spark, [(n, example(rng, n % 2)) for n in range(200)])
    scored = toxicity.score_documents(docs, model).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in scored) >= 198


def test_handles_edge_case_rows(spark, model):
    long_text = texts.generate_text(random.Random(7), 100_000)
    rows = [(1, None), (2, ""), (3, long_text), (4, f"{long_text} ZOG, Snarfle!")]
    docs = texts.with_conflicting_columns(
        texts.documents(spark, rows + [(None, "grobnuk zog")] * 2)
    )
    scored = toxicity.score_documents(
        docs.withColumn("score", F.lit("old")), model
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert 0 <= scores[1] == scores[2] <= scores[3] < min(0.5, scores[4])
    assert [row.predicted for row in scored if row.doc_id is None] == [1, 1]
    assert texts.preserves_conflicting_columns(scored)


def test_learns_from_few_toxic_examples():
    rng, labels = random.Random(8), np.arange(40) < 10
    insults = [
        f" {INSULTS[n % 2 + 2]}" * 3 * is_toxic
        for n, is_toxic in enumerate(labels.tolist())
    ]
    train_texts, test_texts = (
        pa.array([texts.generate_text(rng, 30) + suffix for suffix in insults])
        for _ in range(2)
    )
    assert (
        (toxicity.fit_model(train_texts, labels).scores(test_texts) >= 0.5) == labels
    ).all()


def test_duplicate_ids_do_not_inflate_training_sample(spark):
    rows = [(1, f"version {n:03}") for n in range(500)] + [
        (n, "plain") for n in range(2, 50)
    ] * 2
    labels = create_dataframe(spark, [(n, int(n < 2)) for n in range(50)], LABELS)
    docs = texts.documents(spark, [*rows, (0, "long " * 100)])
    sample = toxicity.sample_training_data(
        docs, labels, rows_per_class=3, max_text_bytes=100
    ).collect()
    actual = sorted((row.toxic, row.text) for row in sample)
    assert actual == [(0, "plain")] * 3 + [(1, "version 000")]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = texts.documents(spark, [(1, "zog"), (2, "kalo")])
    fallback_model = toxicity.train_model(docs, create_dataframe(spark, labels, LABELS))
    assert [
        row.predicted
        for row in toxicity.score_documents(docs, fallback_model).collect()
    ] == [0, 0]


def test_empty_input_returns_no_rows(spark):
    docs = texts.documents(spark, [])
    fallback_model = toxicity.train_model(
        docs, create_dataframe(spark, [(1, 1)], LABELS)
    )
    assert toxicity.score_documents(docs, fallback_model).collect() == []


def test_held_out_precision_and_recall_meet_thresholds(spark, samples):
    folder = str(samples / "sf0.1")
    scores = toxicity.run_toxicity_scores(spark, folder)
    rows = scores.join(read_labels(spark, folder), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives >= 0.85 * sum(row.toxic for row in held_out)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out)
