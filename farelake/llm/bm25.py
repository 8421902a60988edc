"""A BM25 inverted index over one corpus shard, weighted with corpus-wide statistics."""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.runtime import with_memory_cleanup
from farelake.llm.words import (
    TERM_NORMALISATION_TABLE,
    Words,
    sizes_to_offsets,
    concat_ranges,
    find_run_bounds,
    steps,
    text_bytes,
)

# Standard BM25 parameters: term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75
# Pre-aggregate counts in groups of this many tasks, so no reducer reads every task's output.
TASKS_PER_SUM = 1024
# Fixed-point scale for weights, which makes sums independent of summation order.
UNIT = 2**20
COUNT_SCHEMA = "block bigint, width bigint, counts binary"

# Document frequencies are stored per term hash slot, so the table has a fixed size.
_SLOT_BITS = 21
_BLOCKS = 64
_TOTALS_BLOCK_ID = -1
_BYTES_PER_STEP = 2**18
_POSTINGS_PER_BATCH = 2**15
_WEIGHT_BUCKETS = 32
_TEXT_BITS = np.uint64(22)
_TEXT_MASK = np.uint64(2**22 - 1)
# Weight multiplier for non-query terms, small enough that they only break ties.
_SPARE_SHARE = 1e-10
_SHARES = np.array([_SPARE_SHARE, 1]) / UNIT


class CorpusStatistics(NamedTuple):
    """Inverse document frequency (IDF) per hash slot (8 MB in total) and corpus size metrics."""

    idf: np.ndarray
    documents: int
    text_bytes: int
    mean_length: float

    def idf_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the IDF of each term."""
        return self.idf.take(_term_slots(terms))


class Postings(NamedTuple):
    """Parallel arrays of term, text index and BM25 weight times `UNIT`, sorted by term and text."""

    terms: np.ndarray
    owners: np.ndarray
    weights: np.ndarray


def compute_corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Compute term statistics for `text`, aggregating per task and then per block of slots."""
    count_slots = with_memory_cleanup(_count_slots)
    return merge_corpus_statistics(
        docs.select("text").mapInArrow(count_slots, COUNT_SCHEMA)
    )


def merge_corpus_statistics(slot_counts: DataFrame) -> CorpusStatistics:
    """Merge the `SlotCounts` rows of all partitions into corpus-wide statistics."""
    salted = slot_counts.withColumn(
        "team", F.floor(F.spark_partition_id() / TASKS_PER_SUM)
    )
    blocks = (
        salted.groupBy("block", "team")
        .applyInArrow(_sum_blocks, COUNT_SCHEMA)
        .groupBy("block")
    )
    summed = blocks.applyInArrow(_sum_blocks, COUNT_SCHEMA).toArrow().sort_by("block")
    if not len(summed):
        return CorpusStatistics(np.zeros(2**_SLOT_BITS, np.float32), 0, 0, 1.0)
    counts = np.concatenate([_decode_block_counts(row) for row in summed.to_pylist()])
    n_docs, n_bytes, n_tokens = counts[:3].tolist()
    doc_freqs = np.minimum(counts[3:], n_docs)
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(
        idf.astype(np.float32), n_docs, n_bytes, max(n_tokens / n_docs, 1.0)
    )


def _postings(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Return each posting's term, text index and frequency (sorted by term), and text lengths."""
    keys, lengths = _word_keys(texts)
    keys.sort()
    bounds = find_run_bounds(keys).astype(np.int32)
    keys = keys[bounds[:-1]]
    owners = keys.astype(np.int32) & int(_TEXT_MASK)
    keys >>= _TEXT_BITS
    return keys, owners, np.diff(bounds), lengths


def _word_keys(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed (term hash, text index) key per word, and each text's word count."""
    keys = [np.empty(0, np.uint64)]
    lengths = [np.empty(0, np.int64)]
    data, offsets = text_bytes(texts)
    for chunk in _iter_text_batches(texts):
        words = _tokenise_plain(data, offsets[chunk.start : chunk.stop + 1])
        keys.append(words.hashes())
        lengths.append(words.counts())
        keys[-1] &= ~_TEXT_MASK
        keys[-1] |= np.arange(chunk.start, chunk.stop, dtype=np.uint64).repeat(
            lengths[-1]
        )
    return np.concatenate(keys), np.concatenate(lengths)


def _tokenise_plain(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Normalise texts with `TERM_NORMALISATION_TABLE` and split them into words.

    Padding each text with spaces lets a single scan find both word starts and word ends.
    """
    parts = (data[start:end] for start, end in itertools.pairwise(offsets.tolist()))
    padded = np.frombuffer(
        b" ".join([b"", *parts, b""]).translate(TERM_NORMALISATION_TABLE), np.uint8
    )
    is_space = padded == ord(" ")
    edges = np.flatnonzero(is_space[1:] != is_space[:-1])
    word_offsets = (
        np.searchsorted(edges, offsets - offsets[0] + np.arange(len(offsets))) // 2
    )
    return Words(padded[1:], edges[::2], edges[1::2], word_offsets)


def _iter_text_batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Slice texts into small batches, since tokenising uses many times their size in memory."""
    return steps(pc.binary_length(texts).fill_null(0).to_numpy(), _BYTES_PER_STEP)


def _term_slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - _SLOT_BITS) - _TEXT_BITS).view(np.int64)


class SlotCounts:
    """Per-task document frequencies by hash slot, plus total text, byte and word counts."""

    def __init__(self):
        self._having = np.zeros(2**_SLOT_BITS, np.int64)
        self._totals = np.zeros(3, np.int64)

    def add(self, texts: pa.Array) -> tuple[Postings, np.ndarray]:
        """Update the counts and return postings weighted by term frequency, and text lengths."""
        terms, owners, counts, lengths = _postings(texts)
        np.add.at(self._having, _term_slots(terms), 1)
        self._totals += (len(lengths), len(text_bytes(texts)[0]), lengths.sum())
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return Postings(terms, owners, counts), lengths

    def rows(self) -> Iterator[pa.RecordBatch]:
        """Yield the counts as `COUNT_SCHEMA` rows, or nothing if no texts were added."""
        if self._totals[0]:
            blocks = (self._totals, *np.split(self._having, _BLOCKS))
            yield from itertools.starmap(
                _encode_block_counts, enumerate(blocks, _TOTALS_BLOCK_ID)
            )


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = SlotCounts()
    for batch in batches:
        for chunk in _iter_text_batches(batch["text"]):
            counts.add(batch["text"][chunk])
    yield from counts.rows()


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += sum(map(_decode_block_counts, batch.to_pylist()))
    yield _encode_block_counts(batch["block"][0].as_py(), total)


def _encode_block_counts(block: int, counts: np.ndarray) -> pa.RecordBatch:
    """Encode a block's counts using the smallest byte `width` that fits the maximum."""
    width = np.min_scalar_type(counts.max()).itemsize
    encoded = counts.astype(f"<u{width}").tobytes()
    return pa.record_batch({"block": [block], "width": [width], "counts": [encoded]})


def _decode_block_counts(row: dict) -> np.ndarray:
    return np.frombuffer(row["counts"], f"<u{row['width']}").astype(np.int64)


def weighted_postings(
    texts: pa.Array | pa.ChunkedArray, statistics: CorpusStatistics
) -> Postings:
    """Build BM25-weighted postings for a subset of the corpus."""
    terms, owners, counts, lengths = _postings(texts)
    idf = statistics.idf_of(terms)
    weights = bm25_weights(idf, owners, counts, lengths, statistics.mean_length)
    return Postings(terms, owners, weights)


def bm25_weights(
    idf: np.ndarray,
    owners: np.ndarray,
    counts: np.ndarray,
    lengths: np.ndarray,
    mean_length: float,
) -> np.ndarray:
    """Compute each posting's BM25 weight scaled by `UNIT`. `owners` indexes the text `lengths`."""
    length_norm = K1 * (1 - B + B * lengths / mean_length)
    weights = np.empty(len(owners), np.int32)
    for chunk in _iter_posting_batches(owners):
        saturated_tf = (
            counts[chunk]
            * ((K1 + 1) * UNIT)
            / (counts[chunk] + length_norm.take(owners[chunk]))
        )
        weights[chunk] = np.ceil(idf[chunk] * saturated_tf)
    return weights


def _iter_posting_batches(terms: np.ndarray) -> Iterator[slice]:
    return (
        slice(i, i + _POSTINGS_PER_BATCH)
        for i in range(0, len(terms), _POSTINGS_PER_BATCH)
    )


class QueryTermSelector:
    """Selects each text's highest-weighted terms, including ties, as its query.

    Only terms with a document frequency above one are eligible.
    """

    def __init__(self, postings: Postings, n_texts: int, statistics: CorpusStatistics):
        idf_threshold = np.log((statistics.documents + 1) / 2)
        self.eligible = np.empty(len(postings.terms), bool)
        for chunk in _iter_posting_batches(postings.terms):
            self.eligible[chunk] = (
                statistics.idf_of(postings.terms[chunk]) < idf_threshold
            )
        self._owners = postings.owners
        self._weights = postings.weights
        self._texts = n_texts

    def least_weight(
        self, text_indices: np.ndarray | int, query_terms: int
    ) -> np.ndarray:
        """Return the minimum weight an `eligible` posting needs to be in its text's query."""
        weights = self._weights * self.eligible
        return _weights_at_rank(self._owners, weights, self._texts, query_terms)[
            text_indices
        ]


def _weights_at_rank(
    owners: np.ndarray, weights: np.ndarray, n_texts: int, rank: int
) -> np.ndarray:
    """Return each text's `rank`-th largest weight, or 0 if it has fewer than `rank` weights.

    Builds a histogram first, so only the weights in each text's top buckets need sorting.
    """
    bucket_width = int(weights.max(initial=0)) // _WEIGHT_BUCKETS + 1
    histogram = np.zeros((n_texts, _WEIGHT_BUCKETS), np.int32)
    for chunk in _iter_posting_batches(owners):
        bucket_ids = (
            owners[chunk].astype(np.intp) * _WEIGHT_BUCKETS
            + weights[chunk] // bucket_width
        )
        np.add.at(histogram.ravel(), bucket_ids, np.int32(1))
    cutoff_buckets = (histogram[:, ::-1].cumsum(axis=1, dtype=np.int32) >= rank).sum(
        axis=1
    )
    cutoffs = ((cutoff_buckets - 1) * bucket_width).astype(np.int32)
    ranked = [np.empty(0, np.int64)]
    for chunk in _iter_posting_batches(owners):
        candidates = chunk.start + np.flatnonzero(
            weights[chunk] >= cutoffs.take(owners[chunk])
        )
        ranked.append(
            owners.take(candidates).astype(np.int64) << 32 | weights.take(candidates)
        )
    ranked = np.concatenate(ranked)
    ranked.sort()
    bounds = np.searchsorted(ranked, np.arange(n_texts + 1) << 32)
    result = np.zeros(n_texts, np.int32)
    has_rank = np.diff(bounds) >= rank
    # Downcasting to int32 keeps the low 32 bits of each key, which hold the weight.
    result[has_rank] = np.append(ranked, 0)[bounds[1:][has_rank] - rank]
    return result


class ShardIndex:
    """An inverted index over a shard, for finding the texts most similar to a seed text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, statistics: CorpusStatistics):
        postings = weighted_postings(texts, statistics)
        self._choice = QueryTermSelector(postings, len(texts), statistics)
        self._owners = postings.owners
        self._weights = postings.weights
        self._texts = len(texts)
        self._term_starts = find_run_bounds(postings.terms)
        self._term_sizes = np.diff(self._term_starts)
        self._seed_terms = {}

    def scores(self, seed: int, query_terms: int) -> np.ndarray:
        """Return every text's BM25 score for a query of the seed text's highest-weighted terms.

        The query does not depend on the shard. If the shard lacks some query terms, the seed's
        next highest-weighted terms are used to rank tied or unmatched texts.
        """
        if query_terms not in self._seed_terms:
            self._seed_terms[query_terms] = self._heaviest_terms(query_terms)
        bounds, terms, in_query = self._seed_terms[query_terms]
        seed_slice = slice(bounds[seed], bounds[seed + 1])
        sizes = self._term_sizes.take(terms[seed_slice])
        hits = concat_ranges(self._term_starts.take(terms[seed_slice]), sizes)
        weights = self._weights.take(hits) * _SHARES.take(in_query[seed_slice]).repeat(
            sizes
        )
        return np.bincount(self._owners.take(hits), weights, self._texts)

    def _heaviest_terms(
        self, query_terms: int
    ) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return per-text offsets, the terms to look up for each seed, and a query term mask."""
        sizes = self._term_sizes
        weights = self._weights.copy()
        # A term that occurs in only one text of the shard cannot match any other text.
        weights[self._term_starts[:-1][sizes == 1]] = 0
        cutoffs = np.maximum(
            _weights_at_rank(self._owners, weights, self._texts, query_terms), 1
        )
        is_top_term = weights >= cutoffs[self._owners]
        owners = self._owners[is_top_term]
        weights = weights[is_top_term]
        in_query = weights >= self._choice.least_weight(owners, query_terms)
        terms = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[is_top_term]
        bounds = sizes_to_offsets(np.bincount(owners, minlength=self._texts))
        order = np.argsort(
            owners.astype(np.min_scalar_type(self._texts)), kind="stable"
        )
        return bounds.tolist(), terms[order], in_query[order]
