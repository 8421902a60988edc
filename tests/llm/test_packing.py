"""Tests that packing preserves every token, leaves no gaps and groups related documents."""

import math
import os
import random
import tracemalloc
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import bm25, neighbours, packing, runtime, tokens
from farelake.llm.segments import SegmentScorer
from farelake.llm.tokens import Encoder, encoder_for, read_tokenizer
from farelake.session import session_settings
from tests.llm import texts

DEFINITION = read_tokenizer()
TOKENIZER = Tokenizer.from_str(DEFINITION)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"  \n\t'aé1².\xa0\x85\xad 😀", "'s", "'ll", " the", "<|endoftext|>"]
)


def plain_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder, batch):
    ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(EDGE_CASE_FRAGMENTS, max_size=25).map("".join),
        max_size=5,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(batch):
    assert encode_to_lists(encoder_for(DEFINITION), batch) == list(
        map(plain_ids, batch)
    )


def test_cached_words_are_reused_regardless_of_trailing_punctuation(monkeypatch):
    encoder, cache_misses = Encoder(DEFINITION), []
    encoder.encode(pa.array(["The quick brown fox, the lazy dog."]))
    encode_pieces = encoder._encode_pieces
    monkeypatch.setattr(
        encoder,
        "_encode_pieces",
        lambda pieces: cache_misses.extend(pieces) or encode_pieces(pieces),
    )
    text = "The lazy fox. the quick, brown dog barks"
    assert encode_to_lists(encoder, [text]) == [plain_ids(text)]
    assert [piece.as_py() for piece in cache_misses] == [" barks"]


def test_new_word_does_not_evict_reused_cache_entry(monkeypatch):
    monkeypatch.setattr(tokens, "_RECENT_PIECES", 1)
    encoder, cache_misses = Encoder(DEFINITION), []
    encode_pieces = encoder._encode_pieces
    monkeypatch.setattr(
        encoder,
        "_encode_pieces",
        lambda pieces: cache_misses.extend(pieces) or encode_pieces(pieces),
    )
    for text in ("fox", "fox", "hen", "fox"):
        assert encode_to_lists(encoder, [text]) == [plain_ids(text)]
    assert [piece.as_py() for piece in cache_misses] == ["fox", "hen"]


def test_encoder_handles_cache_collisions_and_shared_prefixes(monkeypatch):
    monkeypatch.setattr(tokens, "_RECENT_PIECES", 4)
    monkeypatch.setattr(tokens, "_BYTES_PER_STEP", 100)
    rng = random.Random(14)
    fragments = [*"  \n\n.,'sZ1é×\0", " international", "<|endoftext|>"]
    corpus = [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(3000)
    ]
    assert encode_to_lists(Encoder(DEFINITION), corpus) == list(map(plain_ids, corpus))


def test_placeholder_special_token_is_never_emitted():
    encoder = encoder_for(DEFINITION)
    (token,) = encoder._quick.special_tokens_set
    batch = [token, f"one{token} two {token}", " unpronounceablexqzjkvwxqzjkvw word"]
    assert encode_to_lists(encoder, batch) == list(map(plain_ids, batch))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    batch = ["One  Two three", "", "né 1"]
    tokenizer = Tokenizer.from_str(definition)
    assert encode_to_lists(Encoder(definition), batch) == [
        plain_ids(text, tokenizer) for text in batch
    ]


def test_scores_match_bm25_formula_with_corpus_statistics(spark):
    shard = ["red fox, red", "Red hen", "fox den fox den", None]
    docs = texts.documents(spark, enumerate([*shard, "red sky"]))
    scores = bm25.ShardIndex(
        pa.array(shard), bm25.compute_corpus_statistics(docs)
    ).scores(0, 10)

    def compute_weight(doc_freq, term_freq, doc_length):
        idf = math.log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / (11 / 5)))
        )

    assert scores[1:].tolist() == pytest.approx(
        [compute_weight(3, 1, 2), compute_weight(2, 2, 4), 0]
    )


def test_multi_stage_aggregation_matches_single_stage_statistics(spark, monkeypatch):
    docs = texts.documents(spark, [(n, f"all some{n % 7} own{n}") for n in range(50)])
    single_stage = bm25.compute_corpus_statistics(docs)
    monkeypatch.setattr(bm25, "TASKS_PER_SUM", 2)
    multi_stage = bm25.compute_corpus_statistics(docs.repartition(5))
    assert (
        np.array_equal(multi_stage.idf, single_stage.idf)
        and multi_stage[1:] == single_stage[1:]
    )
    assert (multi_stage.documents, multi_stage.mean_length) == (50, 3)


def test_index_statistics_match_corpus_scan_with_duplicate_and_empty_texts(spark):
    rows = [(n % 40, f"all some{n % 5} " + f"own{n % 40} " * 300) for n in range(100)]
    docs = texts.documents(spark, [*rows, (40, ""), (41, None), (42, "...")])
    expected = bm25.compute_corpus_statistics(docs)
    for num_partitions in (1, 60):
        with neighbours.indexed(
            docs.withColumnRenamed("doc_id", "node").repartition(num_partitions)
        ) as index:
            actual = index.statistics()
        assert np.array_equal(actual.idf, expected.idf) and actual[1:] == expected[1:]


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_shard_encoding_and_indexing_use_bounded_memory():
    rng = random.Random(12)
    words = [f"w{n}x" for n in range(300)]
    corpus = [" ".join(rng.choices(words, k=600)) for _ in range(1500)]
    shard = pa.array(corpus)
    encoder = encoder_for(DEFINITION)
    statistics = bm25.CorpusStatistics(
        np.ones(2**21, np.float32), 1500, shard.nbytes, 600
    )
    assert measure_peak_bytes(lambda: encoder.encode(shard)) < 8 * shard.nbytes
    assert (
        measure_peak_bytes(lambda: bm25.ShardIndex(shard, statistics))
        < 8 * shard.nbytes
    )
    assert encode_to_lists(encoder, corpus)[::50] == list(map(plain_ids, corpus[::50]))
    doc_indices = bm25.weighted_postings(shard, statistics).owners
    assert np.bincount(doc_indices).tolist() == [
        len(set(text.split())) for text in corpus
    ]


def test_indexing_uses_bounded_memory_with_large_vocabulary():
    rng = random.Random(13)
    words = [f"w{n}x" for n in range(20_000)]
    shard = pa.array([" ".join(rng.choices(words, k=400)) for _ in range(1500)])
    statistics = bm25.CorpusStatistics(
        np.ones(2**21, np.float32), 1500, shard.nbytes, 400
    )
    assert (
        measure_peak_bytes(lambda: bm25.ShardIndex(shard, statistics))
        < 5 * shard.nbytes
    )


def test_query_term_selection_uses_bounded_memory_with_tied_weights():
    rng = random.Random(16)
    words = [f"w{n}x" for n in range(20_000)]
    shard = pa.array([" ".join(rng.sample(words, 400)) for _ in range(1500)])
    statistics = bm25.CorpusStatistics(
        np.ones(2**21, np.float32), 1500, shard.nbytes, 400
    )
    assert (
        measure_peak_bytes(lambda: bm25.ShardIndex(shard, statistics).scores(0, 24))
        < 6 * shard.nbytes
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9) | st.integers(0, 2**26))), st.integers(1, 5))
def test_weights_at_rank_match_full_sort(weights_by_doc, rank):
    doc_indices = np.repeat(
        np.arange(len(weights_by_doc)), np.array(list(map(len, weights_by_doc)), int)
    )
    weights = np.array(
        [weight for doc_weights in weights_by_doc for weight in doc_weights], np.int32
    )
    expected = [
        sorted([0] * rank + doc_weights)[-rank] for doc_weights in weights_by_doc
    ]
    assert (
        bm25._weights_at_rank(doc_indices, weights, len(weights_by_doc), rank).tolist()
        == expected
    )


def test_partial_term_counts_are_compact_and_sum_without_overflow():
    batches = list(bm25._count_slots([pa.record_batch({"text": ["word"] * 200})]))
    assert sum(batch.nbytes for batch in batches) < 2**22
    sums = [
        next(bm25._sum_blocks([batch, batch])).to_pylist()[0] for batch in batches[1:]
    ]
    assert sum(bm25._decode_block_counts(row).sum() for row in sums) == 400


def test_memory_cleanup_drops_encoder_and_runs_before_and_after_task(monkeypatch):
    encoder_ref = weakref.ref(encoder_for(DEFINITION))
    events = []
    monkeypatch.setattr(runtime, "release_memory", lambda: events.append("released"))
    for batch in runtime.with_memory_cleanup(iter)(["batch"]):
        events.append((batch, encoder_ref()))
    assert events == ["released", ("batch", None), "released"]


def group_by_sequence(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def test_packs_each_token_exactly_once_for_edge_case_rows(spark):
    rng = random.Random(8)
    rows = [(n, texts.generate_text(rng, rng.randint(1, 60))) for n in range(100)]
    rows += [
        (200, None),
        (201, ""),
        (202, texts.generate_text(rng, 20_000)),
        (None, "no id"),
    ]
    rows += [(203, "the very same row")] * 300
    docs = texts.with_conflicting_columns(texts.documents(spark, rows))
    pieces = packing.pack_documents(docs, window=64, shard_bytes=30_000).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    encoded_docs = [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (n, len(ids), *token) for n, ids in encoded_docs for token in enumerate(ids)
    )
    lengths = Counter(
        sum(piece.length for piece in sequence)
        for sequence in group_by_sequence(pieces)
    )
    assert max(lengths) == 64 and lengths.total() - lengths[64] <= 12
    repartitioned_pieces = packing.pack_documents(
        docs.repartition(5), window=64, shard_bytes=30_000
    ).collect()
    assert Counter(repartitioned_pieces) == Counter(pieces)


def test_duplicate_rows_do_not_skew_shards(spark):
    rows = (
        [(n, f"text {n}") for n in range(1000)]
        + [(7, "again")] * 1999
        + [(None, None)] * 1024
    )
    pieces = packing.pack_documents(
        texts.documents(spark, rows), shard_bytes=100_000
    ).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    docs_per_shard = Counter(piece.sequence_id >> 32 for piece in first_pieces)
    assert (
        len(docs_per_shard) == 11
        and max(docs_per_shard.values()) < 1.2 * len(rows) / 11
    )


def test_sequences_group_documents_by_topic(spark):
    rng = random.Random(9)
    topics = [
        [f"{name}{n}" for n in range(30)] for name in ("sea", "law", "art", "sky")
    ]
    rows = [
        (n, " ".join(["the", *rng.choices(topics[n % 4], k=10)])) for n in range(400)
    ]
    pieces = packing.pack_documents(texts.documents(spark, rows), window=128)
    sequences = group_by_sequence(pieces.collect())
    mixed = [
        sequence
        for sequence in sequences
        if len({piece.doc_id % 4 for piece in sequence}) > 1
    ]
    assert len(mixed) < 0.1 * len(sequences)


def test_related_documents_share_a_sequence_with_many_shards(spark):
    rows = [(n, f"the own{n} topic{n // 3} matter{n // 3}") for n in range(900)]
    pieces = packing.pack_documents(
        texts.documents(spark, rows), shard_bytes=12_000
    ).collect()
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 20
    sequences_by_topic = defaultdict(set)
    for piece in pieces:
        sequences_by_topic[piece.doc_id // 3].add(piece.sequence_id)
    assert len(sequences_by_topic) == 300 and all(
        len(ids) == 1 for ids in sequences_by_topic.values()
    )


def test_packing_scans_input_only_for_sizing_indexing_and_sharding(spark):
    docs = texts.documents(
        spark, [(n, f"the own{n} topic{n // 2}") for n in range(200)]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    pieces = packing.pack_documents(
        docs.mapInArrow(count_rows, docs.schema), shard_bytes=12_000
    )
    assert len(pieces.collect()) == 200
    assert rows_read.value == 3 * 200


def test_components_of_long_chains_are_computed_on_reduced_graph(spark, monkeypatch):
    links = {n: n + 1 for n in range(30)}
    links |= {1000 + n: 1000 + (n + 1) % 11 for n in range(11)}
    links |= {2000: 2001} | {2000 + n: 2000 + n // 3 for n in range(1, 900)}
    links |= {3000: 3001}
    nodes = [*links, 30, 3001, 4000]
    find_components = packing.connected_components
    edge_counts = []
    monkeypatch.setattr(
        packing,
        "connected_components",
        lambda edges: edge_counts.append(edges.count()) or find_components(edges),
    )
    result = packing._with_components(
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        spark.createDataFrame(list(links.items()), "node bigint, neighbour bigint"),
    ).collect()
    assert sorted(row.node for row in result) == sorted(nodes)
    assert len({(row.node // 1000, row.component) for row in result}) == 5
    assert (
        len({row.component for row in result}) == 5 and edge_counts[0] < len(links) / 5
    )


def test_best_neighbours_match_brute_force(spark, monkeypatch):
    rng = random.Random(10)
    corpus = list(
        dict.fromkeys(texts.generate_text(rng, rng.randint(0, 80)) for _ in range(300))
    )
    docs = texts.documents(spark, enumerate(corpus)).withColumnRenamed("doc_id", "node")
    statistics = bm25.compute_corpus_statistics(docs)
    postings = bm25.weighted_postings(pa.array(corpus), statistics)
    weights = defaultdict(dict)
    for term, doc_index, weight in zip(
        *(column.tolist() for column in postings), strict=True
    ):
        weights[doc_index][term] = weight
    doc_freqs = (len(corpus) + 1) / np.exp(statistics.idf_of(postings.terms)) - 0.5
    shared_terms = set(postings.terms[doc_freqs.round() > 1].tolist())
    expected = {}
    for seed, seed_weights in weights.items():
        min_weight = min(
            sorted(seed_weights[term] for term in seed_weights.keys() & shared_terms)[
                -24:
            ],
            default=0,
        )
        query = [
            term
            for term in seed_weights.keys() & shared_terms
            if seed_weights[term] >= min_weight
        ]
        candidates = weights.keys() - {seed}
        score, best_neighbour = max(
            (sum(weights[n].get(term, 0) for term in query), n) for n in candidates
        )
        if score:
            expected[seed] = best_neighbour
    monkeypatch.setattr(neighbours, "BLOCK_TERMS", 3000)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        assert (
            dict(neighbours.best_neighbours(docs, statistics, 24).collect()) == expected
        )


def test_neighbour_search_scans_input_once_without_collecting_queries(
    spark, monkeypatch
):
    rows = [(n, f"the own{n} topic{n // 2} matter{n // 2}") for n in range(200)]
    docs = texts.documents(spark, rows).withColumnRenamed("doc_id", "node")
    statistics = bm25.compute_corpus_statistics(docs)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with monkeypatch.context() as patch:
        patch.setattr(neighbours, "BLOCK_TERMS", 200)
        patch.setattr(
            type(docs), "toArrow", lambda _: pytest.fail("rows were collected")
        )
        links = neighbours.best_neighbours(
            docs.mapInArrow(count_rows, docs.schema), statistics, 24
        )
    assert dict(links.collect()) == {n: n ^ 1 for n in range(200)}
    assert rows_read.value == len(rows)


def test_rare_and_common_terms_are_scored_exactly_across_segments(spark, monkeypatch):
    rng = random.Random(11)
    words = [f"w{n}" for n in range(3000)]
    zipf_weights = [1 / (1 + n) for n in range(3000)]
    lengths = [0, 2, 5, 20, 60, 400] * 400
    corpus = list(
        dict.fromkeys(" ".join(rng.choices(words, zipf_weights, k=k)) for k in lengths)
    )
    corpus += [
        " ".join([prefix, *(f"tied{n}" for n in range(2000))])
        for prefix in ("w1", "w2")
    ]
    rows = [*enumerate(corpus), *[(5, corpus[5])] * 400]
    docs = (
        texts.documents(spark, rows).withColumnRenamed("doc_id", "node").repartition(2)
    )
    statistics = bm25.compute_corpus_statistics(docs)
    postings = bm25.weighted_postings(pa.array(corpus), statistics)
    terms = np.unique(postings.terms, return_inverse=True)[1]
    weights = np.zeros((terms.max() + 1, len(corpus)), np.int64)
    weights[terms, postings.owners] = postings.weights
    selector = bm25.QueryTermSelector(postings, len(corpus), statistics)
    expected = {}
    for seed in range(len(corpus)):
        is_top_term = selector.eligible & (
            postings.weights >= selector.least_weight(seed, 24)
        )
        scores = weights[terms[is_top_term & (postings.owners == seed)]].sum(axis=0)
        scores[seed] = 0
        if scores.any():
            expected[seed] = np.flatnonzero(scores == scores.max())[-1]
    monkeypatch.setattr(neighbours, "BLOCK_TERMS", 15_000)
    monkeypatch.setattr(neighbours, "SEGMENT_POSTINGS", 15_000)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        assert (
            dict(neighbours.best_neighbours(docs, statistics, 24).collect()) == expected
        )


def test_common_term_queries_find_exact_best_score_with_few_candidates():
    rng = random.Random(15)
    words = [f"w{n}" for n in range(100)]
    corpus = pa.array(
        [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(999)]
    )
    statistics = bm25.CorpusStatistics(
        np.ones(2**21, np.float32), 999, corpus.nbytes, 60
    )
    postings = bm25.weighted_postings(corpus, statistics)
    nodes = np.arange(999)
    weights = np.zeros((100, 999), np.int64)
    weights[np.unique(postings.terms, return_inverse=True)[1], postings.owners] = (
        postings.weights
    )
    terms = np.array([rng.sample(range(100), 24) for _ in nodes])
    scorer = SegmentScorer(neighbours._merge_segments(nodes, [postings]))
    best_scores, num_hits = np.zeros(999, np.int64), 0
    for query_indices, _, scores in scorer.hits(
        nodes, np.full(999, 24), terms.ravel(), best_scores
    ):
        np.maximum.at(best_scores, query_indices, scores)
        num_hits += len(query_indices)
    assert best_scores.tolist() == [
        np.delete(weights[terms[n]].sum(axis=0), n).max() for n in nodes
    ]
    assert num_hits < 20 * len(nodes)


def test_score_threshold_prunes_rows_without_dropping_best_matches(monkeypatch):
    rng = random.Random(17)
    words = [f"w{n}" for n in range(60)]
    corpus = pa.array([" ".join(rng.sample(words, 20)) for _ in range(501)])
    statistics = bm25.CorpusStatistics(
        np.ones(2**21, np.float32), 501, corpus.nbytes, 20
    )
    postings = bm25.weighted_postings(corpus, statistics)
    nodes = np.arange(501)
    weights = np.zeros((60, 501), np.int64)
    weights[np.unique(postings.terms, return_inverse=True)[1], postings.owners] = (
        postings.weights
    )
    terms = np.array([rng.sample(range(60), 24) for _ in nodes])
    expected = weights[terms].sum(axis=1) * (nodes[:, None] != nodes)
    scorer = SegmentScorer(neighbours._merge_segments(nodes, [postings]))
    best_scores = expected.max(1)
    row_counts = []
    sum_rows = scorer._row_sums
    monkeypatch.setattr(
        scorer, "_row_sums", lambda rows: row_counts.append(rows.size) or sum_rows(rows)
    )
    actual = np.zeros_like(expected)
    for query_indices, candidates, scores in scorer.hits(
        nodes, np.full(501, 24), terms.ravel(), best_scores
    ):
        actual[query_indices, candidates] = scores
    assert np.array_equal(
        actual == best_scores[:, None], expected == best_scores[:, None]
    )
    assert sum(row_counts) < 0.85 * terms.size


def test_pairing_large_segments_with_query_blocks_bounds_row_size(spark, monkeypatch):
    rows = [
        (n, " ".join(f"topic{n // 2}word{k}" for k in range(100))) for n in range(3000)
    ]
    docs = texts.documents(spark, rows).withColumnRenamed("doc_id", "node").coalesce(1)
    search = neighbours._best_hits
    large_rows = spark.sparkContext.accumulator(0)

    def count_large_rows(batches):
        for batch in batches:
            large_rows.add(
                sum(batch.slice(row, 1).nbytes > 250_000 for row in range(len(batch)))
            )
            yield batch

    monkeypatch.setattr(
        neighbours, "_best_hits", lambda batches: search(count_large_rows(batches))
    )
    monkeypatch.setattr(neighbours, "SEGMENT_POSTINGS", 100_000)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "15"}
    ):
        links = neighbours.best_neighbours(
            docs, bm25.compute_corpus_statistics(docs), 24
        )
    assert dict(links.collect()) == {n: n ^ 1 for n in range(3000)}
    assert large_rows.value == 0


def test_packs_documents_without_neighbours_across_many_shards(spark):
    rows = [(n, "") for n in range(50)]
    pieces = packing.pack_documents(
        texts.documents(spark, rows), shard_bytes=3000
    ).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(50))


def test_sequences_are_assembled_and_padded(spark):
    pieces = packing.pack_documents(
        texts.documents(spark, [(1, "a"), (2, "b c d")]), window=4
    )
    rows = (
        packing.training_sequences(pieces, window=4, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    a, b, c, d = plain_ids("a") + plain_ids("b c d")
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.length, row.offsets)
        for row in rows
    ] == [
        ([a, 1, b, c], 4, [0, 2]),
        ([d, 1, 9, 9], 2, [0]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(texts.documents(spark, [])).collect() == []


def test_sample_documents_pack_into_minimum_number_of_sequences(spark, samples):
    pieces = packing.run_packed_pieces(spark, str(samples / "sf0.001")).collect()
    docs = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist()
    token_ids = {
        doc["doc_id"]: np.array([*plain_ids(doc["text"]), 1], "<u4") for doc in docs
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len(group_by_sequence(pieces)) == math.ceil(total_tokens / 2048)
