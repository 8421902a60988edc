"""Tests that substring deduplication matches a brute-force sliding-window search."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import substrings
from farelake.llm.suffix_automaton import SuffixAutomaton
from farelake.operators import sizing
from tests.comparison import assert_same_table
from tests.llm import texts

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(WORDS, max_size=5), WORDS, st.integers(0, 5))
def test_matching_statistics_count_only_earlier_documents(
    passages, query, query_doc_id
):
    automaton = SuffixAutomaton.from_bytes(
        SuffixAutomaton.build(enumerate(passages)).to_bytes()
    )
    earlier_text = b"|".join(map(b"".join, passages[:query_doc_id]))
    expected = [
        max(
            size
            for size in range(end + 1)
            if b"".join(query[end - size : end]) in earlier_text
        )
        for end in range(1, len(query) + 1)
    ]
    assert automaton.matching_statistics(query, query_doc_id) == expected


def deduplicate_by_brute_force(rows, width):
    first_doc_ids = {}
    for doc_id, text in rows:
        words = texts.words_of(text) if doc_id is not None else []
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            first_doc_ids[window] = min(first_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        words, removed_positions = texts.words_of(text), set()
        for i in range(len(words) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[tuple(words[i : i + width])] < doc_id
            ):
                removed_positions.update(range(i, i + width))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_words


def corpus():
    rng = random.Random(1)
    passages = [texts.generate_words(rng, 130) for _ in range(4)]

    def generate_overlapping_text():
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randint(0, 70)
            words += rng.choice(passages)[
                start : start + rng.choice([20, 49, 50, 51, 60])
            ]
            words += texts.generate_words(rng, rng.choice([0, 1, 30]))
        return rng.choice([" ", "\n", " \t "]).join(words)

    long_text = texts.generate_text(rng, 30_000)
    shared_passage = texts.generate_text(rng, 50)
    return [
        *((doc_id, generate_overlapping_text()) for doc_id in range(100, 200)),
        *((doc_id, " ".join(passages[0])) for doc_id in range(200, 260)),
        (1, None),
        (2, ""),
        (3, "ha " * 200),
        (4, "ha " * 50),
        (5, long_text),
        (6, f"other {long_text[1000:-1000]} words"),
        (-7, shared_passage),
        (-7, shared_passage),
        (-7, f"the same id {shared_passage}"),
        (8, f"  before\n{shared_passage}\nafter\tit "),
        (None, shared_passage),
    ]


@pytest.mark.parametrize("broadcast_limit", [sizing.BROADCAST_LIMIT_BYTES, -1])
def test_broadcast_and_replicated_automata_match_brute_force(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    docs = texts.with_conflicting_columns(texts.documents(spark, corpus()))
    result = substrings.remove_repeated_passages(docs, shard_words=300).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(texts.words_of(row.text)))
        for row in result
    ) == Counter(deduplicate_by_brute_force(corpus(), 50))
    by_id = {row.doc_id: row for row in result}
    assert (by_id[8].text, by_id[8].removed_spans) == (
        "  before\nafter\tit ",
        [(1, 51)],
    )
    assert (by_id[1].text, by_id[2].text, by_id[3].n_removed, by_id[4].text) == (
        None,
        "",
        0,
        "",
    )
    assert texts.preserves_conflicting_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert (
        substrings.remove_repeated_passages(texts.documents(spark, [])).collect() == []
    )


def test_digests_match_reference_sql(spark, samples):
    actual = substrings.run_kept_word_digests(spark, str(samples / "sf0.001")).toArrow()
    expected = texts.run_sql_on_documents(
        samples / "sf0.001", substrings.KEPT_WORD_DIGESTS_SQL
    )
    assert_same_table(actual, expected)
