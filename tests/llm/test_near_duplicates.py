"""Tests that near-duplicate clusters match a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from farelake.llm import near_duplicates
from farelake.operators import sizing
from tests.llm import texts


def shingles(text):
    words = texts.words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def classes_by_brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and 180 * overlap >= 80 * (len(sets[a]) + len(sets[b]))
            and b not in clusters[a]
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    min_ids = (
        min({rows[n][0] for n in cluster} - {None}, default=None)
        for cluster in clusters
    )
    return [
        (row[0], len(s), min_id)
        for row, s, min_id in zip(rows, sets, min_ids, strict=True)
    ]


def corpus():
    rng = random.Random(4)

    def mutate_words(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice(["x", "y"])
        return words

    word_lists = []
    for size, n_edits in ((60, 1), (100, 2), (200, 3), (200, 1)):
        base = texts.generate_words(rng, size)
        word_lists += [mutate_words(base, n_edits) for _ in range(60)]
    window_source = texts.generate_words(rng, 500)
    shared_prefix = texts.generate_words(rng, 80)
    word_lists += [window_source[i : i + 104] for i in range(0, 390, 11)]
    word_lists += [
        shared_prefix + texts.generate_words(rng, rng.randint(5, 30)) for _ in range(60)
    ]
    word_lists += [rng.choices("ab", k=rng.randint(1, 14)) for _ in range(150)]
    rng.shuffle(word_lists)
    unique_words = [f"w{n}" for n in range(104)]
    long_doc = texts.generate_words(rng, 30_000)
    return [
        *((100 + i, " ".join(words)) for i, words in enumerate(word_lists)),
        (1, " ".join(unique_words)),
        (2, " ".join(unique_words[:84]).upper()),
        (3, " ".join(unique_words[21:])),
        *((4, None), (5, None), (6, ""), (7, " \n")),
        *((8, " ".join(long_doc)), (9, " ".join(mutate_words(long_doc, 100)))),
        *((10, "twice over"), (10, "twice over"), (10, "same id"), (11, "Same\tID")),
        *((None, "twice  over"), (None, "no id at all")),
    ]


def test_clusters_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", -1)
    docs = texts.with_conflicting_columns(texts.documents(spark, corpus()))
    actual = near_duplicates.with_similarity_classes(docs, chunk_bytes=50_000).collect()
    assignments = [(row.doc_id, row.n_shingles, row.component_id) for row in actual]
    assert Counter(assignments) == Counter(classes_by_brute_force(corpus()))
    assert {(2, 80, 1), (3, 79, 3), (5, 0, 5), (None, 1, 10), (None, 1, None)} <= set(
        assignments
    )
    assert texts.preserves_conflicting_columns(actual)


def test_large_cluster_is_connected_by_minimal_verified_links(spark):
    base = texts.generate_text(random.Random(5), 100)
    rows = dict(enumerate(f"{base} signed {i}" for i in range(2000)))
    links = near_duplicates.similarity_join(
        texts.documents(spark, rows.items())
    ).links.collect()
    assert len(links) == len(rows) - 1
    assert {doc_id for link in links for doc_id in link[:2]} == rows.keys()
    assert {link.jaccard for link in links} == {97 / 99}


def test_link_counts_match_brute_force(spark):
    rows = corpus()
    sets = [shingles(text) for _, text in rows]
    link_counts = Counter()
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 180 * overlap >= 80 * (len(sets[a]) + len(sets[b])):
            link_counts.update((a, b))
    docs = texts.with_conflicting_columns(texts.documents(spark, rows))
    actual = near_duplicates.with_link_counts(docs).collect()
    expected = Counter((*row, link_counts[i]) for i, row in enumerate(rows))
    assert Counter((row.doc_id, row.text, row.n_links) for row in actual) == expected
    assert texts.preserves_conflicting_columns(actual)


def test_keeps_one_row_per_cluster(spark):
    rows = [(3, "a b"), (2, "A b"), (2, "A b"), (2, "a  B"), (None, "a b")]
    rows += [(None, "c"), (None, "c"), (7, None), (8, "")]
    docs = texts.with_conflicting_columns(texts.documents(spark, rows))
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, None, 7, 8]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates.with_similarity_classes(texts.documents(spark, [])).collect()
        == []
    )


def test_clusters_match_brute_force_on_sample_data(spark, samples):
    actual = near_duplicates.run_similarity_classes(
        spark, str(samples / "sf0.001")
    ).collect()
    docs = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist()
    expected = classes_by_brute_force([(doc["doc_id"], doc["text"]) for doc in docs])
    assert sorted(map(tuple, actual)) == sorted(expected)
