"""Score batches of BM25 queries against one index segment in bounded memory.

Queries with few postings are indexed by term, so a document is scored only against queries that
share a term with it. Other queries use a dense accumulator over all documents, to which common
terms add whole rows of a weight table; the most common terms are deferred and looked up only for
candidates. The accumulator sums weights quantised to one-byte *levels*, rounded up, giving an upper
bound. Only documents whose bound can reach a query's best score are then scored exactly.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from farelake.llm.words import sizes_to_offsets, concat_ranges, find_run_bounds, steps

# Parallel arrays of queries, documents and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

# Minimum postings per document for a query to use dense scoring.
BROAD_SHARE = 1 / 16

# Minimum fraction of documents containing a term for it to get a dense row, space permitting.
_COMMON_SHARE = 1 / 64
_TABLE_CELLS = 2**24
# Rows that together add less than this fraction of a query's threshold are read only for candidates.
_DEFERRED_SHARE = 1 / 2
# Weights are quantised so that the sum of this many dense rows fits in a byte.
_ROWS_PER_BYTE = 4
# Accumulators are scanned in stripes of this many documents, pruning by each stripe's maximum.
_STRIPE_TEXTS = 8
# Batch sizes that keep the working arrays in the CPU cache.
_HITS_PER_BATCH = 2**16
_SUMS_PER_BATCH = 2**19


class Segment(NamedTuple):
    """An inverted index segment: document `nodes`, sorted `terms` and `sizes` postings per term."""

    nodes: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    weights: np.ndarray


class _RaggedArray(NamedTuple):
    """Per-query slices of `values`, with start offsets in `firsts` and lengths in `counts`."""

    values: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    def of(self, query_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated values of the given queries."""
        return self.values.take(
            concat_ranges(self.firsts[query_ids], self.counts[query_ids])
        )


class _SegmentQueries(NamedTuple):
    """Each query's score threshold, own document index (or -1) and terms present in the segment."""

    floors: np.ndarray
    selves: np.ndarray
    terms: _RaggedArray


class QueriesByTerm:
    """An inverted index of queries with few postings. Terms absent from a segment cost nothing."""

    def __init__(
        self, nodes: np.ndarray, sizes: np.ndarray, terms: np.ndarray, term_count: int
    ):
        """Index one query per node; `sizes` splits the zero-based term ids in `terms` by query."""
        self._nodes = nodes
        self._starts = sizes_to_offsets(
            np.bincount(terms, minlength=term_count)
        ).astype(np.int32)
        packed_keys = np.left_shift(terms, 32, dtype=np.int64)
        packed_keys |= np.repeat(np.arange(len(nodes), dtype=np.int32), sizes)
        packed_keys.sort()
        # Downcasting keeps the low 32 bits, which hold the query id.
        self._askers = packed_keys.astype(np.int32)

    def hits(
        self,
        segment: Segment,
        term_positions: np.ndarray,
        terms: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[Hits]:
        """Yield hits that include each query's best non-self matches, if they meet its threshold.

        `term_positions` locates `terms` in the segment. A pair may be repeated with a partial
        score. The caller may raise `thresholds` between batches to prune more candidates.
        """
        starts = self._starts.take(terms)
        counts = self._starts[1:].take(terms) - starts
        queried = np.flatnonzero(counts)
        spans = np.column_stack([starts.take(queried), counts.take(queried)])
        spans, weights, offsets = _group_postings_by_text(
            segment, term_positions[queried], spans
        )
        starts, counts = spans.T
        hit_counts = _totals(counts, offsets)
        clamped_thresholds = _rough(thresholds)
        last_seen = np.empty(len(self._nodes), np.int32)
        for batch in steps(hit_counts, _HITS_PER_BATCH):
            postings = slice(offsets[batch.start], offsets[batch.stop])
            hit_offsets = sizes_to_offsets(hit_counts[batch])
            sizes = counts[postings].astype(np.intp)
            query_ids = self._askers.take(
                concat_ranges(starts[postings], sizes), mode="wrap"
            ).astype(np.intp)
            scores = np.repeat(weights[postings].astype(np.int64), sizes)
            _accumulate_scores(scores, query_ids, hit_offsets, last_seen)
            candidates = np.flatnonzero(
                scores >= clamped_thresholds.take(query_ids, mode="wrap")
            )
            query_ids = query_ids[candidates]
            scores = scores[candidates]
            nodes = np.repeat(
                segment.nodes[batch], np.diff(np.searchsorted(candidates, hit_offsets))
            )
            is_non_self = nodes != self._nodes[query_ids]
            yield query_ids[is_non_self], nodes[is_non_self], scores[is_non_self]
            clamped_thresholds[query_ids] = _rough(thresholds[query_ids])


def _accumulate_scores(
    scores: np.ndarray,
    query_ids: np.ndarray,
    offsets: np.ndarray,
    last_seen: np.ndarray,
) -> None:
    """Within each offset range, sum a query's scores in place into its `last_seen` entry."""
    indices = np.arange(len(query_ids), dtype=last_seen.dtype)
    targets = np.empty_like(indices)
    for start, end in itertools.pairwise(offsets.tolist()):
        range_query_ids = query_ids[start:end]
        last_seen[range_query_ids] = indices[start:end]
        last_seen.take(range_query_ids, out=targets[start:end], mode="wrap")
    sources = np.flatnonzero(targets != indices)
    np.add.at(scores, targets.take(sources), scores.take(sources))


def _rough(thresholds: np.ndarray) -> np.ndarray:
    """Clamp and downcast the thresholds to int32 so that they all stay in the CPU cache."""
    return np.minimum(thresholds, np.iinfo(np.int32).max).astype(np.int32)


def _group_postings_by_text(
    segment: Segment, term_positions: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group the given terms' postings by document; return term `values`, weights and offsets."""
    sizes = segment.sizes[term_positions]
    postings = concat_ranges(sizes_to_offsets(segment.sizes)[term_positions], sizes)
    doc_indices = segment.owners.take(postings)
    weights = segment.weights.take(postings)
    order = np.argsort(doc_indices, kind="stable")
    offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(segment.nodes)))
    terms = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes).take(order)
    return values.take(terms, axis=0), weights.take(order), offsets


class SegmentScorer:
    """A dense scorer for one segment. The index after the last term marks a missing term."""

    def __init__(self, segment: Segment):
        self._nodes = segment.nodes
        self._owners = segment.owners
        self._weights = segment.weights
        self._sizes = segment.sizes
        self._starts = sizes_to_offsets(segment.sizes).astype(np.int32)
        self._heaviest = np.maximum.reduceat(self._weights, self._starts[:-1])
        self._by_node = np.argsort(self._nodes)
        self._width = width = len(self._nodes) + -len(self._nodes) % _STRIPE_TEXTS
        dense_terms = np.flatnonzero(self._sizes >= _COMMON_SHARE * width)
        dense_terms = dense_terms[
            np.argsort(-self._sizes[dense_terms])[: _TABLE_CELLS // width]
        ]
        self._rows = np.full(len(self._sizes), -1, np.int32)
        self._rows[dense_terms] = np.arange(len(dense_terms))
        dense_scale = int(self._heaviest[dense_terms].max(initial=0)) // (
            255 // _ROWS_PER_BYTE
        )
        self._level = max(dense_scale, int(self._heaviest.max()) // 255) + 1
        # Pack each posting's document index and quantised weight so one memory access reads both.
        self._rough = self._owners.astype(np.int32) << 8 | -(
            -self._weights // self._level
        )
        self._table = np.zeros((len(dense_terms), width), np.uint8)
        for batch in steps(self._sizes[dense_terms], _HITS_PER_BATCH):
            cells, levels = self._postings(
                dense_terms[batch], self._sizes[dense_terms[batch]]
            )
            self._table[batch].ravel()[cells] = levels
        self._tops = -(-self._heaviest[dense_terms] // self._level)
        key_dtype = np.min_scalar_type(len(self._sizes) * width)
        self._keys = np.repeat(
            np.arange(len(self._sizes), dtype=key_dtype) * width, self._sizes
        )
        self._keys += self._owners
        self._key_band = len(self._sizes) * width // 2**16 + 1

    def hits(
        self,
        nodes: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[Hits]:
        """Yield hits that include each query's best non-self matches, if they meet its threshold.

        There is one query per node; `sizes` splits the segment term indices in `terms` by query.
        The caller may raise `thresholds` between batches to prune more candidates.
        """
        in_segment = np.flatnonzero(terms < len(self._sizes))
        terms = terms[in_segment].astype(np.intp)
        offsets = np.searchsorted(in_segment, sizes_to_offsets(sizes))
        self_indices = np.full(len(nodes), -1)
        present, positions = found(self._nodes[self._by_node], nodes)
        self_indices[present] = self._by_node[positions]
        queries = _SegmentQueries(
            thresholds, self_indices, _RaggedArray(terms, offsets, np.diff(offsets))
        )
        can_reach_threshold = _totals(
            self._heaviest.take(terms), offsets
        ) >= np.maximum(thresholds, 1)
        eager_terms, deferred_rows, max_deferred = self._parted(queries)
        candidates = self._by_rows(
            queries._replace(terms=eager_terms),
            np.flatnonzero(can_reach_threshold),
            max_deferred,
        )
        for query_ids, doc_indices, levels in _joined(candidates):
            upper_bounds = (
                levels + self._levels(deferred_rows, query_ids, doc_indices)
            ) * self._level
            selected = np.flatnonzero(upper_bounds >= thresholds.take(query_ids))
            selected = selected[np.argsort(query_ids[selected])]
            query_ids = query_ids[selected]
            doc_indices = doc_indices[selected]
            upper_bounds = upper_bounds[selected]
            # Score each query's top candidate first, since its score prunes most of the others.
            query_offsets = find_run_bounds(query_ids)
            is_top = upper_bounds == np.repeat(
                np.maximum.reduceat(upper_bounds, query_offsets[:-1]),
                np.diff(query_offsets),
            )
            for mask in (is_top, ~is_top):
                selected = np.flatnonzero(
                    mask & (upper_bounds >= thresholds[query_ids])
                )
                yield from self._scored(
                    queries, query_ids[selected], doc_indices[selected]
                )

    def _parted(
        self, queries: _SegmentQueries
    ) -> tuple[_RaggedArray, _RaggedArray, np.ndarray]:
        """Return each query's eagerly scored terms, deferred rows and maximum deferred levels.

        Terms are deferred in query order, so listing the most common terms first works best.
        """
        terms, offsets, counts = queries.terms
        rows = self._rows.take(terms)
        dense_indices = np.flatnonzero(rows >= 0)
        row_offsets = np.searchsorted(dense_indices, offsets)
        cumulative_levels = sizes_to_offsets(self._tops.take(rows[dense_indices]))
        level_budget = (_DEFERRED_SHARE * queries.floors).astype(
            np.int64
        ) // self._level
        is_deferred = cumulative_levels[1:] <= np.repeat(
            cumulative_levels[row_offsets[:-1]] + level_budget, np.diff(row_offsets)
        )
        deferred_rows = _RaggedArray(
            rows[dense_indices], row_offsets, _totals(is_deferred, row_offsets)
        )
        counts = counts - deferred_rows.counts
        eager_terms = _RaggedArray(
            np.delete(terms, dense_indices[is_deferred]),
            sizes_to_offsets(counts),
            counts,
        )
        return (
            eager_terms,
            deferred_rows,
            cumulative_levels[row_offsets[:-1] + deferred_rows.counts]
            - cumulative_levels[row_offsets[:-1]],
        )

    def _levels(
        self, rows: _RaggedArray, query_ids: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Sum each document's quantised weights over its query's dense `rows`."""
        counts = rows.counts[query_ids]
        levels = np.empty(len(query_ids), np.int64)
        for batch in steps(counts, _HITS_PER_BATCH):
            cells = rows.of(query_ids[batch]) * self._width + doc_indices[batch].repeat(
                counts[batch]
            )
            levels[batch] = _totals(
                self._table.take(cells), sizes_to_offsets(counts[batch])
            )
        return levels

    def _postings(
        self, terms: np.ndarray, postings_per_row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat cell indices and quantised weights of the postings for `terms`."""
        starts = self._starts.take(terms)
        packed = self._rough.take(
            concat_ranges(starts, self._starts[1:].take(terms) - starts), mode="wrap"
        )
        cells = np.repeat(
            np.arange(len(postings_per_row)) * self._width, postings_per_row
        )
        cells += packed >> 8
        return cells, packed.astype(np.uint8)

    def _by_rows(
        self, queries: _SegmentQueries, query_ids: np.ndarray, max_deferred: np.ndarray
    ) -> Iterator[Hits]:
        """Yield quantised hits for documents that could rank first with `max_deferred` more levels.

        Rounding adds less than one level per term, so a best match is within that margin of the top.
        """
        min_cutoffs = np.maximum(
            -(-queries.floors // self._level) - max_deferred - 1, 0
        )
        margins = queries.terms.counts + max_deferred
        stripe_offsets = np.arange(0, self._width, self._width // _STRIPE_TEXTS)[
            :, None
        ]
        for batch_queries, sums in self._rough_sums(queries.terms, query_ids):
            in_segment = np.flatnonzero(queries.selves[batch_queries] >= 0)
            sums[in_segment, queries.selves[batch_queries[in_segment]]] = 0
            stripe_max = sums.reshape(len(batch_queries), _STRIPE_TEXTS, -1).max(axis=1)
            cutoffs = np.maximum(
                stripe_max.max(axis=1) - margins[batch_queries],
                min_cutoffs[batch_queries],
            )
            cutoffs = np.minimum(cutoffs, np.iinfo(sums.dtype).max).astype(sums.dtype)
            candidate_stripes = np.flatnonzero(stripe_max > cutoffs[:, None])
            rows = candidate_stripes // stripe_max.shape[1]
            cells = stripe_offsets + (
                candidate_stripes + rows * (self._width - stripe_max.shape[1])
            )
            cells = cells.take(np.flatnonzero(sums.take(cells) > cutoffs.take(rows)))
            rows = cells // self._width
            yield batch_queries.take(rows), cells - rows * self._width, sums.take(cells)

    def _rough_sums(
        self, query_terms: _RaggedArray, query_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query ids, each with a query-by-document matrix of quantised scores."""
        width = self._width
        counts = _totals(self._rows.take(query_terms.values) >= 0, query_terms.firsts)
        query_ids = query_ids[np.argsort(counts[query_ids], kind="stable")]
        terms = query_terms.of(query_ids)
        counts = counts[query_ids]
        rows = self._rows.take(terms)
        sparse_counts = query_terms.counts[query_ids] - counts
        rows, sparse_terms = rows.compress(rows >= 0), terms.compress(rows < 0)
        row_offsets = sizes_to_offsets(counts)
        sparse_offsets = sizes_to_offsets(sparse_counts)
        posting_counts = _totals(self._sizes.take(sparse_terms), sparse_offsets)
        sum_dtype = np.min_scalar_type(
            255 * query_terms.counts[query_ids].max(initial=0)
        )
        batch_offsets = find_run_bounds(
            counts, np.arange(len(query_ids)) * width // _SUMS_PER_BATCH
        )
        for start, end in itertools.pairwise(batch_offsets.tolist()):
            batch_rows = (
                rows[row_offsets[start] : row_offsets[end]]
                .reshape(end - start, counts[start])
                .T
            )
            sums = self._row_sums(batch_rows[:_ROWS_PER_BYTE]).astype(sum_dtype)
            for row_start in range(_ROWS_PER_BYTE, len(batch_rows), _ROWS_PER_BYTE):
                sums += self._row_sums(
                    batch_rows[row_start : row_start + _ROWS_PER_BYTE]
                )
            sparse_slice = slice(sparse_offsets[start], sparse_offsets[end])
            cells, levels = self._postings(
                sparse_terms[sparse_slice], posting_counts[start:end]
            )
            np.add.at(sums.ravel(), cells, levels.astype(sum_dtype))
            yield query_ids[start:end], sums

    def _row_sums(self, rows: np.ndarray) -> np.ndarray:
        """Sum the dense table rows indexed by each column of `rows`."""
        if not len(rows):
            return np.zeros((rows.shape[1], self._width), np.uint8)
        sums = self._table.take(rows[0], axis=0)
        for row_indices in rows[1:]:
            sums += self._table.take(row_indices, axis=0)
        return sums

    def _scored(
        self, queries: _SegmentQueries, query_ids: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[Hits]:
        """Yield exact scores for the query-document pairs, identifying documents by node id."""
        counts = queries.terms.counts[query_ids]
        for batch in steps(counts, _HITS_PER_BATCH):
            keys = queries.terms.of(query_ids[batch]) * self._width
            keys += np.repeat(doc_indices[batch], counts[batch])
            # Approximately sort the keys to improve cache locality in the binary searches.
            order = np.argsort(
                (keys // self._key_band).astype(np.uint16), kind="stable"
            )
            present, positions = found(self._keys, keys[order].astype(self._keys.dtype))
            weights = np.zeros(len(keys), np.int64)
            weights[order[present]] = self._weights[positions]
            yield query_ids[batch], self._nodes[doc_indices[batch]], _totals(
                weights, sizes_to_offsets(counts[batch])
            )


def _totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=np.int64
    )
    return totals


def _joined(batches: Iterator[Hits]) -> Iterator[Hits]:
    """Coalesce small batches of hits into larger batches of bounded size."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch[0])
        if size >= _HITS_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def found(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `targets` present in `sorted_values`, and their positions there."""
    positions = np.searchsorted(sorted_values, targets)
    present = np.flatnonzero(
        sorted_values.take(positions, mode="clip") == targets
        if len(sorted_values)
        else []
    )
    return present, positions.take(present)
