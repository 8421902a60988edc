"""Find each text's best BM25 neighbour in the whole corpus.

A single pass counts terms and materialises an inverted index in segments of bounded size. A query
is built from that index for every distinct text. Spark joins each bounded block of queries to
every segment and merges the best hits. The search is exact, so its cost grows with the number of
queries times the number of texts that share a term with them. A task holds one block and one
segment at a time, and neither is collected to the driver. Both are serialised into small binary
cells for the join, because Spark copies a row at every step, into buffers that grow to twice the
size of the largest row.
"""

import functools
import io
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.bm25 import (
    COUNT_SCHEMA,
    CorpusStatistics,
    Postings,
    QueryTermSelector,
    SlotCounts,
    bm25_weights,
    merge_corpus_statistics,
)
from farelake.llm.runtime import (
    parts_needed,
    prepare_workers,
    release_memory,
    with_memory_cleanup,
    stored,
    materialise_with_metrics,
)
from farelake.llm.segments import (
    BROAD_SHARE,
    QueriesByTerm,
    Segment,
    SegmentScorer,
    found,
)
from farelake.llm.words import (
    sizes_to_offsets,
    find_run_bounds,
    steps,
    text_bytes,
    pack_uint32_binary,
)
from farelake.session import session_settings
from farelake.sources.scratch import release

# The binary cells of a serialised segment or query block, keyed by position.
_Cells = dict[int, bytes]

BLOCK_TERMS = 4_000_000
SEGMENT_POSTINGS = 1_000_000
# Target segments per lane (the partition one task searches), up to one lane per core.
LANE_SEGMENTS = 64

_TERMS_PER_BATCH = 2**18
_CELL_BYTES = 100_000
_INDEX_SCHEMA = f"segment array<binary>, counts array<struct<{COUNT_SCHEMA}>>"
_QUERY_SCHEMA = (
    "asked bigint, queries array<struct<node bigint, is_broad boolean, terms binary>>"
)
_HIT_SCHEMA = "node bigint, neighbour bigint, score bigint"
# By default Parquet buffers a hundred rows on write and thousands on read, regardless of row size.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 * 1024 * 1024),
    "spark.sql.parquet.columnarReaderBatchSize": "1",
}


def best_neighbours(
    texts: DataFrame, statistics: CorpusStatistics, query_terms: int
) -> DataFrame:
    """Return each `node` with its `neighbour`, the other node that scores highest on its query.

    A `node` is the numeric id of a `text`. Ties are broken by the higher node id. Texts whose query
    matches no other text are omitted.
    """
    with indexed(texts) as index:
        return index.best_neighbours(statistics, query_terms)


class CorpusIndex:
    """The materialised segments and term counts of a corpus. Postings are weighted on read."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def statistics(self) -> CorpusStatistics:
        """Return the `compute_corpus_statistics` result, with duplicates, without retokenising."""
        with session_settings(self._rows.sparkSession, _LARGE_ROW_OPTIONS):
            return merge_corpus_statistics(self._rows.select(F.inline("counts")))

    def best_neighbours(
        self, statistics: CorpusStatistics, query_terms: int
    ) -> DataFrame:
        """Return each indexed text's best neighbour; see the module-level `best_neighbours`."""
        spark = self._rows.sparkSession
        statistics_broadcast = spark.sparkContext.broadcast(statistics)
        cells = self._rows.select(
            F.posexplode_outer("segment").alias("place", "segment")
        )
        build_queries = with_memory_cleanup(
            functools.partial(_build_query_rows, statistics_broadcast, query_terms)
        )
        with session_settings(spark, _LARGE_ROW_OPTIONS):
            queries, metrics = materialise_with_metrics(
                cells.mapInArrow(build_queries, _QUERY_SCHEMA),
                asked=F.sum("asked"),
                segments=F.count("*"),
            )
            best_neighbour = F.expr(
                "max(struct(score, neighbour)).neighbour as neighbour"
            )
            links = stored(
                _find_best_hits_per_lane(
                    cells, queries, statistics_broadcast, **metrics
                )
                .groupBy("node")
                .agg(best_neighbour)
            )
        release(queries)
        statistics_broadcast.destroy()
        return links


@contextmanager
def indexed(texts: DataFrame) -> Iterator[CorpusIndex]:
    """Materialise an index of the `node` and `text` columns, and release it on exit."""
    prepare_workers(texts.sparkSession)
    build_index = with_memory_cleanup(
        functools.partial(_build_index_rows, SEGMENT_POSTINGS)
    )
    with session_settings(texts.sparkSession, _LARGE_ROW_OPTIONS):
        rows = stored(
            texts.select("node", "text").mapInArrow(build_index, _INDEX_SCHEMA)
        )
    try:
        yield CorpusIndex(rows)
    finally:
        release(rows)


def _find_best_hits_per_lane(
    cells: DataFrame,
    queries: DataFrame,
    statistics: Broadcast,
    asked: int | None,
    segments: int,
) -> DataFrame:
    """Return each query's best hit per lane (segment partition), with at most one lane per core."""

    def build_block(block_queries: pa.Table) -> pa.Table:
        return _build_query_block(block_queries, statistics.value)

    num_cores = cells.sparkSession.sparkContext.defaultParallelism
    num_blocks = parts_needed(asked, BLOCK_TERMS)
    num_lanes = min(
        num_cores,
        max(parts_needed(num_cores, num_blocks), parts_needed(segments, LANE_SEGMENTS)),
    )
    blocks = (
        queries.select(F.inline("queries"))
        .withColumn("block", F.pmod("node", F.lit(num_blocks)).cast("int"))
        .groupBy("block")
        .applyInArrow(build_block, "block int, part int, queries binary")
        .repartitionById(num_blocks, "block")
    )
    # Each task handles one query block, whose cells are sent to Python with the lane's first cell.
    pairs = (
        cells.coalesce(num_lanes)
        .withColumn("is_first", F.monotonically_increasing_id() % 2**33 == 0)
        .join(blocks.hint("shuffle_replicate_nl"), F.expr("is_first or part = 0"))
        .selectExpr(
            "place",
            "if(part = 0, segment, null) as segment",
            "part",
            "if(is_first, queries, null) as queries",
        )
    )
    return pairs.mapInArrow(with_memory_cleanup(_best_hits), _HIT_SCHEMA)


def _build_index_rows(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment of about `limit` postings, then one with the counts of all texts.

    Nodes are unique within a segment. Each segment stores term frequencies in place of weights and
    is followed by its document lengths.
    """
    counts, parts = SlotCounts(), []
    nodes = doc_lengths = np.empty(0, np.int64)
    for batch in batches:
        batch_nodes, first_indices = np.unique(
            batch["node"].to_numpy(), return_index=True
        )
        is_new = ~np.isin(batch_nodes, nodes)
        counts.add(
            batch["text"].take(np.delete(np.arange(len(batch)), first_indices[is_new]))
        )
        postings, word_counts = counts.add(batch["text"].take(first_indices[is_new]))
        if not len(postings.terms):
            continue
        parts.append(postings._replace(owners=postings.owners + len(nodes)))
        del postings
        nodes = np.append(nodes, batch_nodes[is_new])
        doc_lengths = np.append(doc_lengths, word_counts)
        if len(nodes) + sum(len(part.terms) for part in parts) >= limit:
            yield _index_row(
                _pack_arrays([*_merge_segments(nodes, parts), doc_lengths]), []
            )
            nodes, doc_lengths, parts = nodes[:0], doc_lengths[:0], []
    if parts:
        yield _index_row(
            _pack_arrays([*_merge_segments(nodes, parts), doc_lengths]), []
        )
    yield _index_row(_pack_arrays([]), [row.to_pylist()[0] for row in counts.rows()])


def _index_row(cells: pa.Array, counts: list[dict]) -> pa.RecordBatch:
    counts_type = pa.struct(
        {"block": pa.int64(), "width": pa.int64(), "counts": pa.binary()}
    )
    segment = pa.ListArray.from_arrays([0, len(cells)], cells)
    return pa.record_batch(
        {"segment": segment, "counts": pa.array([counts], pa.list_(counts_type))}
    )


def _apply_bm25_weights(
    raw_segment: Segment, doc_lengths: np.ndarray, idf: np.ndarray, mean_length: float
) -> Segment:
    """Replace a segment's term frequencies with BM25 weights, given the `idf` of each term."""
    idf = np.repeat(idf, raw_segment.sizes)
    weights = bm25_weights(
        idf, raw_segment.owners, raw_segment.weights, doc_lengths, mean_length
    )
    return raw_segment._replace(weights=weights)


def _deserialise_segment(cells: _Cells) -> tuple[Segment, np.ndarray]:
    *segment_fields, doc_lengths = _unpack_arrays(cells)
    return Segment(*segment_fields), doc_lengths


def _build_query_rows(
    shared: Broadcast, query_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment, with its texts' queries and their total node and term count."""
    for _, cells in _group_cells_by_segment(batches):
        statistics, (raw_segment, doc_lengths) = shared.value, _deserialise_segment(
            cells
        )
        idf = statistics.idf_of(raw_segment.terms)
        segment = _apply_bm25_weights(
            raw_segment, doc_lengths, idf, statistics.mean_length
        )
        segment_queries = _build_queries(segment, statistics, query_terms)
        total_query_size = (
            len(segment_queries)
            + len(text_bytes(segment_queries.field("terms"))[0]) // 8
        )
        queries = pa.ListArray.from_arrays([0, len(segment_queries)], segment_queries)
        yield pa.record_batch({"asked": [total_query_size], "queries": queries})


def _build_queries(
    segment: Segment, statistics: CorpusStatistics, query_terms: int
) -> pa.StructArray:
    """Build the query and `is_broad` flag for each `node` that has at least one query term.

    The query's `terms` take eight bytes each, with the most common first.
    """
    nodes = segment.nodes
    postings = Postings(
        np.repeat(segment.terms, segment.sizes), segment.owners, segment.weights
    )
    selector = QueryTermSelector(postings, len(nodes), statistics)
    min_weights = selector.least_weight(np.arange(len(nodes)), query_terms)
    selected = np.flatnonzero(
        selector.eligible & (postings.weights >= min_weights[postings.owners])
    )
    node_indices = postings.owners[selected]
    terms = postings.terms[selected]
    sizes = np.bincount(node_indices, minlength=len(nodes))
    idf = statistics.idf_of(terms)
    is_broad = np.bincount(node_indices, np.exp(-idf), len(nodes)) >= BROAD_SHARE
    terms = terms[np.lexsort(((8 * idf).astype(np.uint16), node_indices))]
    terms = pack_uint32_binary(
        terms.astype("<u8").view("<u4"), 2 * sizes_to_offsets(sizes)
    )
    queries = pa.StructArray.from_arrays(
        [nodes, is_broad, terms], ["node", "is_broad", "terms"]
    )
    return queries.filter(sizes > 0)


def _merge_segments(nodes: np.ndarray, parts: list[Postings]) -> Segment:
    """Merge the postings into one segment, clearing `parts` to avoid holding two copies."""
    terms, node_indices, weights = zip(*parts, strict=True)
    parts.clear()
    node_indices = np.concatenate(node_indices).astype(np.min_scalar_type(len(nodes)))
    weights = np.concatenate(weights)
    terms = np.concatenate(terms)
    order = np.argsort(terms, kind="stable").astype(np.int32)
    terms = terms[order]
    bounds = find_run_bounds(terms)
    terms = terms[bounds[:-1]]
    return Segment(
        nodes,
        terms,
        np.diff(bounds).astype(np.int32),
        node_indices[order],
        weights[order],
    )


class _QueryBlock(NamedTuple):
    """One query per node: `sizes` are query lengths, and `entries` index the sorted `terms`.

    The `idf` of these terms and the corpus's `mean_length` are sufficient to weight a segment.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray
    terms: np.ndarray
    is_broad: np.ndarray
    idf: np.ndarray
    mean_length: float


def _build_query_block(queries: pa.Table, statistics: CorpusStatistics) -> pa.Table:
    is_first = np.zeros(len(queries), bool)
    is_first[np.unique(queries["node"].to_numpy(), return_index=True)[1]] = True
    sizes, encoded_chunks, row_offset = [], [], 0
    for chunk in queries["terms"].chunks:
        data, offsets = text_bytes(
            chunk.filter(is_first[row_offset : row_offset + len(chunk)])
        )
        sizes.append((np.diff(offsets) // 8).astype(np.int32))
        chunk_terms, indices = np.unique(data.view("<u8"), return_inverse=True)
        encoded_chunks.append((chunk_terms, indices.astype(np.int32)))
        row_offset += len(chunk)
    vocabulary = np.concatenate([chunk_terms for chunk_terms, _ in encoded_chunks])
    vocabulary.sort()
    vocabulary = vocabulary[find_run_bounds(vocabulary)[:-1]]
    term_indices = [
        np.searchsorted(vocabulary, chunk_terms).astype(np.int32)[indices]
        for chunk_terms, indices in encoded_chunks
    ]
    nodes, is_broad = (
        queries[name].to_numpy()[is_first] for name in ("node", "is_broad")
    )
    sizes = np.concatenate(sizes)
    term_indices = np.concatenate(term_indices)
    bm25_params = statistics.idf_of(vocabulary), statistics.mean_length
    cells = _pack_arrays(
        _QueryBlock(nodes, sizes, term_indices, vocabulary, is_broad, *bm25_params)
    )
    block_ids = pa.repeat(queries["block"][0], len(cells))
    cell_indices = np.arange(len(cells), dtype=np.int32)
    rows = pa.table({"block": block_ids, "part": cell_indices, "queries": cells})
    return pa.Table.from_batches(rows.to_batches(max_chunksize=1))


def _best_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search = None
    for query_cells, segment_cells in _group_cells_by_segment(batches):
        if not search:
            search = _SearchState(_QueryBlock(*_unpack_arrays(query_cells)))
            release_memory()
        search.visit(*_deserialise_segment(segment_cells))
    if search:
        hits = {
            "node": search.nodes,
            "neighbour": search.neighbours,
            "score": search.scores,
        }
        yield pa.record_batch(hits).filter(search.scores > 0)


def _group_cells_by_segment(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Cells, _Cells]]:
    """For each segment in a partition, yield any query cells sent with it and its own cells."""
    query_cells, segment_cells = {}, {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["segment"]:
                if segment_cells and row["place"] == 0:
                    yield query_cells, segment_cells
                    query_cells, segment_cells = {}, {}
                segment_cells[row["place"]] = row["segment"]
            if row.get("queries"):
                query_cells[row["part"]] = row["queries"]
    if segment_cells:
        yield query_cells, segment_cells


class _SearchState:
    """The best hit so far for each query in a block, used as a threshold for later segments."""

    def __init__(self, block: _QueryBlock):
        self.nodes, self._terms = block.nodes, block.terms
        self._idf = block.idf
        self._mean_length = block.mean_length
        self.scores, self.neighbours = np.zeros((2, len(block.nodes)), np.int64)
        self._broad = np.flatnonzero(block.is_broad)
        is_broad_entry = block.is_broad.repeat(block.sizes)
        self._sizes = block.sizes[self._broad]
        self._entries = block.entries[is_broad_entry]
        narrow_sizes = block.sizes * ~block.is_broad
        self._narrow = QueriesByTerm(
            block.nodes, narrow_sizes, block.entries[~is_broad_entry], len(block.terms)
        )

    def visit(self, raw_segment: Segment, doc_lengths: np.ndarray) -> None:
        """Run all queries against a stored segment. Terms that no query uses get zero weight."""
        segment_term_indices, query_term_indices = found(self._terms, raw_segment.terms)
        idf = np.zeros(len(raw_segment.terms), self._idf.dtype)
        idf[segment_term_indices] = self._idf.take(query_term_indices)
        segment = _apply_bm25_weights(raw_segment, doc_lengths, idf, self._mean_length)
        for hits in self._narrow.hits(
            segment, segment_term_indices, query_term_indices, self.scores
        ):
            self._keep_best(*hits)
        scorer = SegmentScorer(segment)
        offsets = sizes_to_offsets(self._sizes)
        term_lookup = np.full(len(self._terms), len(segment.terms), np.int32)
        term_lookup[query_term_indices] = segment_term_indices
        for batch_slice in steps(self._sizes, _TERMS_PER_BATCH):
            terms = term_lookup.take(
                self._entries[offsets[batch_slice.start] : offsets[batch_slice.stop]]
            )
            broad_indices = self._broad[batch_slice]
            min_scores = self.scores[broad_indices]
            for query_indices, *hits in scorer.hits(
                self.nodes[broad_indices], self._sizes[batch_slice], terms, min_scores
            ):
                self._keep_best(broad_indices[query_indices], *hits)
                min_scores[query_indices] = self.scores[broad_indices[query_indices]]

    def _keep_best(
        self, query_indices: np.ndarray, nodes: np.ndarray, scores: np.ndarray
    ) -> None:
        self.neighbours[query_indices[scores > self.scores[query_indices]]] = np.iinfo(
            np.int64
        ).min
        np.maximum.at(self.scores, query_indices, scores)
        is_best = scores == self.scores[query_indices]
        np.maximum.at(self.neighbours, query_indices[is_best], nodes[is_best])


def _pack_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Serialise arrays into small binary cells, which Spark moves without per-element overhead."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    offsets = np.array([*range(0, stream.tell(), _CELL_BYTES), stream.tell()], np.int32)
    buffers = map(pa.py_buffer, (offsets, stream.getvalue()))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _unpack_arrays(cells: _Cells) -> Iterator[np.ndarray]:
    """Deserialise packed arrays, emptying `cells` to avoid holding two copies."""
    stream = pa.BufferReader(b"".join(map(cells.pop, range(len(cells)))))
    while stream.tell() < stream.size():
        yield np.load(stream)
