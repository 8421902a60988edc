"""Pack documents into training sequences, keeping related documents adjacent.

Every document is linked to its best BM25 neighbour in the whole corpus, and the connected
components are partitioned into shards of bounded size, each with a BM25 index. A sequence starts
with a seed document, followed by its best unused neighbours in the shard until it is full. The
document that overflows is split; its remainder starts the next sequence and it becomes the next
seed. Only the last sequence of a shard is left partially filled.
"""

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.bm25 import CorpusStatistics, ShardIndex
from farelake.llm.corpus import read_documents, text_or_empty
from farelake.llm.neighbours import indexed
from farelake.llm.runtime import (
    parts_needed,
    prepare_workers,
    release_memory,
    stored,
    task_count,
)
from farelake.llm.tokens import encoder_for, read_tokenizer
from farelake.llm.words import sizes_to_offsets, steps, pack_uint32_binary
from farelake.operators.graph import connected_components
from farelake.operators.sizing import MEGABYTE, broadcast_if_small
from farelake.sources.scratch import release

WINDOW_TOKENS = 2048
END_OF_TEXT_ID = 1
QUERY_TERMS = 24
SHARD_BYTES = 6 * MEGABYTE

# Per-row overhead added to the text size, so that a shard of empty texts is also bounded.
_ROW_BYTES = 256
# Duplicates of a row are salted once they exceed this fraction of a shard.
_DUPLICATE_SHARE = 1 / 8
# Most best-neighbour chains reach a cycle within this many hops.
_MAX_LINK_HOPS = 8
_IDS_PER_BATCH = 2**17
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW_TOKENS,
    end_id: int = END_OF_TEXT_ID,
    query_terms: int = QUERY_TERMS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document piece, covering each token id and the `end_id` exactly once.

    A piece spans `length` of a document's `doc_tokens` tokens, beginning at `start`. It is placed
    at `offset` in sequence `sequence_id`, and `ids` holds its tokens as little-endian uint32.
    Sequence ids are unique but not consecutive, and packing is deterministic.

    A null or empty text produces only `end_id`, and a long text spans several sequences. Duplicate
    rows and null ids are packed like any other row. A group larger than a shard, such as a heavily
    duplicated row, is split across shards. Ties within a shard are broken by the lower id. Other
    columns are ignored. The tokenizer file is read on the driver and broadcast to the executors.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    tokenizer_definition = read_tokenizer(tokenizer_path)
    row_bytes = (F.octet_length("text") + _ROW_BYTES).alias("weight")
    keyed_docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    row_sizes = stored(_with_node_ids(keyed_docs).select("key", "node", row_bytes))
    keyed_docs = _salt_duplicate_keys(
        keyed_docs, row_sizes, int(_DUPLICATE_SHARE * shard_bytes)
    )
    with indexed(_with_node_ids(docs)) as index:
        statistics = index.statistics()
        total_bytes = statistics.text_bytes + _ROW_BYTES * statistics.documents
        num_shards = parts_needed(total_bytes, shard_bytes)
        if num_shards > 1:
            links = index.best_neighbours(statistics, query_terms)
            keyed_docs = _assign_shard_keys(
                _with_node_ids(keyed_docs), row_sizes, links, shard_bytes
            )
    release(row_sizes)
    broadcast_state = spark.sparkContext.broadcast((tokenizer_definition, statistics))

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_definition, corpus_statistics = broadcast_state.value
        num_sequences = 0
        for part in _iter_bounded_tables(batches, 2 * shard_bytes):
            ids, offsets = encoder_for(tokenizer_definition).encode(part["text"])
            ids = ids.astype(np.min_scalar_type(ids.max(initial=end_id)), copy=False)
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            release_memory()
            order = _shard_order(
                part["text"], token_counts, corpus_statistics, query_terms, window
            )
            first_sequence_id = (part["shard"][0].as_py() << 32) + num_sequences
            yield from _split_into_pieces(
                part["doc_id"], ids, token_counts, order, window, first_sequence_id
            )
            num_sequences += parts_needed(len(ids), window)
            del part, ids
            release_memory()

    return (
        keyed_docs.withColumn("shard", F.pmod("key", F.lit(num_shards)))
        .repartition(task_count(spark), "shard")
        # Keep each group's rows adjacent in case its shard has to be packed in parts.
        .sortWithinPartitions("shard", "key", "doc_id", "text")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECE_SCHEMA)
    )


def training_sequences(
    pieces: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return each `sequence_id` with its padded `ids`, unpadded `length` and piece `offsets`."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
    )


def retrieval_order(
    token_counts: Sequence[int], score_fn: Callable[[int], np.ndarray], window: int
) -> np.ndarray:
    """Return the order in which to concatenate texts, with each seed followed by its neighbours.

    When a seed has no unused neighbours left, the first unused text becomes the next seed.
    """
    unused = np.ones(len(token_counts), bool)
    order = []
    used_tokens = 0
    scores = np.zeros(len(token_counts))
    for _ in token_counts:
        doc_index = scores.argmax()
        is_neighbour = scores[doc_index] > 0
        if not is_neighbour:
            doc_index = unused.argmax()
        order.append(doc_index)
        unused[doc_index], scores[doc_index] = False, 0
        used_tokens += token_counts[doc_index]
        if used_tokens >= window or not is_neighbour:
            used_tokens = used_tokens % window
            scores = score_fn(doc_index) * unused
    return np.array(order)


def _shard_order(
    texts: pa.ChunkedArray,
    token_counts: np.ndarray,
    statistics: CorpusStatistics,
    query_terms: int,
    window: int,
) -> np.ndarray:
    """Return a shard's `retrieval_order`. Its index is freed before token ids are concatenated."""
    score_fn = functools.partial(
        ShardIndex(texts, statistics).scores, query_terms=query_terms
    )
    return retrieval_order(token_counts.tolist(), score_fn, window)


def _salt_duplicate_keys(
    keyed_docs: DataFrame, row_sizes: DataFrame, max_duplicate_bytes: int
) -> DataFrame:
    """Give each copy of a row its own salted `key` if the duplicates exceed `max_duplicate_bytes`.

    Identical rows cannot be distinguished deterministically across task retries, so they are
    counted and regenerated with copy numbers. This uses two explodes, so that no single task
    generates all copies of a row.
    """
    duplicate_sizes = row_sizes.groupBy("key").agg(
        (F.sum("weight") - F.max("weight")).alias("weight")
    )
    hot_keys = stored(
        duplicate_sizes.filter(F.col("weight") > max_duplicate_bytes).select("key")
    )
    if hot_keys.isEmpty():
        return keyed_docs
    hot_keys = broadcast_if_small(hot_keys)
    salted_docs = (
        keyed_docs.join(hot_keys, "key", "semi")
        .groupBy(*keyed_docs.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("step", F.ceil(F.sqrt("copies")))
        .withColumn("first", F.expr("explode(sequence(1L, copies, step))"))
        .repartition(task_count(keyed_docs.sparkSession), "key", "first")
        .withColumn(
            "copy", F.expr("explode(sequence(first, least(first + step - 1, copies)))")
        )
        .select("doc_id", "text", F.xxhash64("key", "copy").alias("key"))
    )
    return keyed_docs.join(hot_keys, "key", "anti").unionByName(salted_docs)


def _with_node_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("node", F.xxhash64("text"))


def _assign_shard_keys(
    rows: DataFrame, row_sizes: DataFrame, links: DataFrame, shard_bytes: int
) -> DataFrame:
    """Assign one `key` to all rows in a connected component of the best-neighbour graph.

    A component larger than a shard is instead spread over a range of consecutive keys.
    """
    node_sizes = row_sizes.groupBy("node").agg(F.sum("weight").alias("weight"))
    members = stored(_with_components(node_sizes, links))
    component_bytes = F.sum("weight")
    num_parts = F.when(
        component_bytes > shard_bytes,
        F.ceil(component_bytes / (_DUPLICATE_SHARE * shard_bytes)),
    )
    # Halve the hash so that adding a part number cannot overflow.
    first_key = F.shiftright(F.xxhash64(F.min("node")), 1)
    key_ranges = stored(
        members.groupBy("component").agg(
            first_key.alias("first"), num_parts.alias("parts")
        )
    )
    node_key_ranges = members.join(broadcast_if_small(key_ranges), "component")
    node_key_ranges = stored(node_key_ranges.select("node", "first", "parts"))
    shard_key = F.col("first") + F.pmod("key", F.coalesce("parts", F.lit(1)))
    return rows.join(broadcast_if_small(node_key_ranges), "node").select(
        "doc_id", "text", shard_key.alias("key")
    )


def _with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component` in the graph defined by `links`.

    A node has at most one outgoing link, so paths merge but never branch. Each node is first
    advanced a fixed number of hops, so the iterative connected components algorithm only runs on
    the few nodes that are reached.
    """
    next_hops = broadcast_if_small(links.toDF("reached", "neighbour"))
    frontier = nodes.withColumn("reached", F.col("node"))
    for _ in range(_MAX_LINK_HOPS):
        next_node = F.coalesce("neighbour", "reached").alias("reached")
        frontier = frontier.join(next_hops, "reached", "left").select(
            *nodes.columns, next_node
        )
    frontier = stored(frontier)
    remaining_links = frontier.select("reached").distinct().join(next_hops, "reached")
    endpoints = "explode(array(reached, neighbour))"
    edges = remaining_links.selectExpr("*", f"{endpoints} as src").selectExpr(
        "src", f"{endpoints} as dst"
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "reached"
    )
    labelled = frontier.join(broadcast_if_small(components), "reached", "left")
    return labelled.select(
        *nodes.columns, F.coalesce("component", "reached").alias("component")
    )


def _iter_bounded_tables(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Yield a shard as one sorted table, or several if long texts or big groups exceed `limit`."""
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes + _ROW_BYTES * len(batch)
        if buffered_bytes > limit:
            yield _sorted_table(buffered_batches)
            buffered_bytes = 0
    if buffered_batches:
        yield _sorted_table(buffered_batches)


def _sorted_table(batches: list[pa.RecordBatch]) -> pa.Table:
    """Return the rows sorted by id and text, clearing `batches` to avoid holding two copies."""
    table = pa.Table.from_batches(batches)
    batches.clear()
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _split_into_pieces(
    doc_ids: pa.ChunkedArray,
    ids: np.ndarray,
    token_counts: np.ndarray,
    order: np.ndarray,
    window: int,
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    """Concatenate texts in `order`, split them at window boundaries, and return small batches."""
    offsets = sizes_to_offsets(token_counts).tolist()
    ordered_ids = np.concatenate(
        [
            ids[offsets[doc_index] : offsets[doc_index + 1]]
            for doc_index in order.tolist()
        ]
    )
    doc_starts = sizes_to_offsets(token_counts[order])
    piece_bounds = np.union1d(doc_starts, np.arange(0, len(ordered_ids), window))
    doc_positions = np.searchsorted(doc_starts, piece_bounds[:-1], side="right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": doc_ids.take(order[doc_positions]).combine_chunks(),
            "start": piece_bounds[:-1] - doc_starts[doc_positions],
            "length": np.diff(piece_bounds),
            "doc_tokens": token_counts[order[doc_positions]],
            "sequence_id": first_sequence_id + piece_bounds[:-1] // window,
            "offset": piece_bounds[:-1] % window,
            "ids": pack_uint32_binary(ordered_ids, piece_bounds),
        }
    )
    return (
        pieces[batch_slice]
        for batch_slice in steps(np.diff(piece_bounds), _IDS_PER_BATCH)
    )


def run_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    pieces = pack_documents(read_documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    position_columns = ("sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns
    )
