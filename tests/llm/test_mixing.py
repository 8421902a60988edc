"""Tests that mixture sampling meets the target proportions in all dimensions simultaneously."""

import random
from collections import Counter

import pytest

from farelake.llm import mixing
from farelake.llm.mixing import Mixture, mix_documents
from farelake.sources.records import create_dataframe
from tests.llm import texts

SCHEMA = (
    "doc_id bigint, text string, source string, lang string, topic int, n_tokens bigint"
)
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1, "absent": 5},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 1, 1: 1},
}


def corpus(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de"], [4 if source == "web" else 1, 1])[0]
        topic = int(rng.random() < (0.3 if lang == "en" else 0.6))
        rows.append((doc_id, "", source, lang, topic, rng.randint(50, 150)))
    return create_dataframe(spark, rows, SCHEMA)


def chance_of(row):
    return row.probability


def shares(rows, dimension, weight_fn):
    token_counts = Counter()
    for row in rows:
        token_counts[row[dimension]] += max(row.n_tokens, 1) * weight_fn(row)
    return {
        level: count / token_counts.total() for level, count in token_counts.items()
    }


def test_expected_and_sampled_token_shares_match_all_targets(spark):
    rows = mix_documents(corpus(spark), Mixture(targets=TARGETS)).collect()
    expected = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25, "spam": 0},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {0: 0.5, 1: 0.5},
    }
    for dimension, target in expected.items():
        assert shares(rows, dimension, chance_of) == pytest.approx(target, abs=1e-3)
        assert shares(rows, dimension, lambda row: row.sampled) == pytest.approx(
            target, abs=0.02
        )
    rarest_probs = [row.probability for row in rows if row.source is None]
    assert max(row.probability for row in rows) <= 1 and sum(rarest_probs) > 0.95 * len(
        rarest_probs
    )


def test_sample_meets_token_budget_and_is_deterministic_per_seed(spark):
    def sample_docs(docs, seed):
        mixed_df = mix_documents(
            docs, Mixture(targets=TARGETS, token_budget=200_000), seed=seed
        )
        return {
            row.doc_id: row.n_tokens for row in mixed_df.filter("sampled").collect()
        }

    docs = corpus(spark)
    baseline = sample_docs(docs, 0)
    assert sum(baseline.values()) == pytest.approx(200_000, rel=0.08)
    assert sample_docs(docs.repartition(3), 0) == baseline != sample_docs(docs, 1)


def test_first_dimension_takes_precedence_when_targets_conflict(spark):
    docs = create_dataframe(
        spark, [(1, "", "a", "en", 0, 100), (2, "", "b", "de", 0, 100)], SCHEMA
    )
    mixture = Mixture(targets={"source": {"a": 1, "b": 4}, "lang": {"en": 4, "de": 1}})
    rows = mix_documents(docs, mixture).orderBy("doc_id").collect()
    assert [row.probability for row in rows] == pytest.approx([0.25, 1])


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (1, ""),
        (2, "longer " * 200_000),
        *[(3, "same row")] * 2,
    ]
    docs = mixing.with_tokens_and_topic(
        texts.with_conflicting_columns(texts.documents(spark, rows))
    )
    actual = mix_documents(docs, Mixture(smoothing=1)).orderBy("doc_id").collect()
    assert [row.n_tokens for row in actual] == [0, 0, 200_000, 2, 2]
    assert all(row.sampled and row.probability == pytest.approx(1) for row in actual)
    assert texts.preserves_conflicting_columns(actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(
            mixing.with_tokens_and_topic(texts.documents(spark, []))
        ).collect()
        == []
    )


def test_rejects_invalid_targets_and_too_many_cells(spark, monkeypatch):
    for targets in ({"colour": {"red": 1}}, {"lang": {"en": -1}}):
        with pytest.raises(ValueError):
            Mixture(targets=targets)
    monkeypatch.setattr(mixing, "MAX_CELLS", 3)
    with pytest.raises(ValueError, match="too many"):
        mix_documents(corpus(spark))


def test_token_shares_are_smoothed_on_sample_data(spark, samples):
    rows = mixing.run_mixture_sample(spark, str(samples / "sf0.01")).collect()
    for dimension in Mixture().dimensions:
        weights = {
            level: p**0.7 for level, p in shares(rows, dimension, lambda _: 1).items()
        }
        target = {
            level: weight / sum(weights.values()) for level, weight in weights.items()
        }
        assert shares(rows, dimension, chance_of) == pytest.approx(target, abs=1e-3)
