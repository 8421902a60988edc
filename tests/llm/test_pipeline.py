"""End-to-end tests that run each corpus pipeline stage on the previous stage's output."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelake.llm.corpus import LABEL_SCHEMA
from farelake.sources.records import create_dataframe
from farelake.sources.scratch import materialize
from tests.llm import texts

EDGE_CASE_IDS = {500, 501, 502, 503, None}


def corpus():
    rng, rows = random.Random(11), []
    for doc_id in range(300):
        # The insults are made up for the test.
        insults = " grobnik snarfle zog" * (doc_id % 6 == 0)
        text = f"Accept cookies\n{texts.generate_text(rng, 80)}{insults}"
        rows.append((doc_id, text, f"s{doc_id % 12}"))
    duplicate_text = texts.generate_text(rng, 80)
    rows += [(400 + n, duplicate_text, f"s{n}") for n in range(12)] + [
        (300, f"{rows[1][1]} more")
    ]
    rows += [
        (500, None, "s1"),
        (501, "", "s1"),
        (502, texts.generate_text(rng, 5000), "s1"),
    ]
    return [*rows, *[(503, "the same row", "s1")] * 2, (None, "no id", None, None)]


def write_labels(spark, folder, labels):
    pq.write_table(
        create_dataframe(spark, labels, LABEL_SCHEMA).toArrow(),
        folder / "labels.parquet",
    )


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    write_labels(spark, folder, [(n, 1, int(n % 6 == 0)) for n in range(240)])
    docs = texts.with_conflicting_columns(texts.documents(spark, corpus()))
    result_columns = ("score", "topic", "sampled", "component_id")
    docs = docs.withColumns(dict.fromkeys(result_columns, F.lit("x")))
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(folder)))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return {row.doc_id for row in rows}


def test_toxicity_filter_removes_only_toxic_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["toxicity"]) == set(range(0, 300, 6))


def test_line_dedup_removes_boilerplate_without_dropping_documents(outputs):
    rows = outputs["line_dedup"]
    assert len(rows) == len(outputs["toxicity"])
    for row in rows:
        assert not row.text or (
            "cookies" not in row.text and row.n_chars == len(row.text)
        )


def test_deduplication_keeps_first_document_per_cluster(outputs):
    rows = outputs["ngram_jaccard_join"]
    assert ids(outputs["line_dedup"]) - ids(rows) == {300, *range(401, 412)}
    assert len(rows) == len(ids(rows)) and ids(rows) > EDGE_CASE_IDS


def test_sampled_documents_are_packed_without_truncation(outputs):
    sampled_ids = ids(outputs["source_mixing"])
    pieces = outputs["packing"]
    assert (
        set() < sampled_ids < ids(outputs["ngram_jaccard_join"])
        and ids(pieces) == sampled_ids
    )
    assert sum(piece.length for piece in pieces) == sum(
        p.doc_tokens for p in pieces if not p.start
    )


def test_stages_before_packing_preserve_columns_and_passthrough_values(outputs):
    input_row = outputs["input"][0].asDict()
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(outputs[name][0].asDict()) == list(input_row)
        assert {row[5:] for row in outputs[name]} == {tuple(input_row.values())[5:]}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    pq.write_table(texts.documents(spark, []).toArrow(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
