"""Compute the word shingles of a corpus and keep those shared by multiple texts.

Most shingles occur in only one text and so can't contribute to any intersection. Identifying them
requires a corpus-wide count. One Spark row per shingle would be several times the size of the text,
so texts are partitioned into *chunks* and counts into *buckets*, with arrays of 32-bit keys shuffled
between them. Counts are pre-aggregated, so a chunk emits each key once. A key collision within a
bucket overestimates the frequency of both shingles, which doesn't affect the results.
"""

import functools
import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.runtime import parts_needed, repartition_and_group, stored
from farelake.llm.words import (
    LOWERCASE_TABLE,
    hash_ngrams,
    to_list_array,
    sizes_to_offsets,
    find_run_bounds,
    split_words,
    count_values,
    text_bytes,
    pack_uint32_binary,
)
from farelake.sources.scratch import release

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than `width` words has one shingle, and a text without words has none.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, width)
    return [
        (
            count_values(ngram_hashes[start : end - width + 1])[0]
            if end - start >= width
            else hash_ngrams(word_hashes[start:end], end - start)
            + np.uint64(end - start)
        )
        for start, end in itertools.pairwise(words.first.tolist())
    ]


@contextmanager
def shared_shingles(
    texts: DataFrame, total_bytes: int, width: int, chunk_bytes: int
) -> Iterator[DataFrame]:
    """Replace each `text` with its shingle set's `size` and its shared `shingles`, rarest first.

    The input must have a `chunk` column, with each chunk's rows stored together. The result is only
    valid inside the `with` block.
    """
    settings = {"width": width, "buckets": parts_needed(total_bytes, 2 * chunk_bytes)}
    counts_schema = "bucket bigint, chunk bigint, keys binary, counts binary"
    partial_counts = texts.select("chunk", "text").mapInArrow(
        functools.partial(_count_in_chunks, **settings), counts_schema
    )
    total_counts = stored(
        repartition_and_group(partial_counts, "bucket").applyInArrow(
            _sum_bucket_counts, counts_schema
        )
    )

    def filter_shared(chunk: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _filter_shared_shingles(chunk, shared_counts, **settings)

    schema = f"{texts.drop('text').schema.toDDL()}, size bigint, shingles array<bigint>"
    cogrouped = repartition_and_group(texts, "chunk").cogroup(
        repartition_and_group(total_counts, "chunk")
    )
    yield cogrouped.applyInArrow(filter_shared, schema)
    release(total_counts)


def _bucketed_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each shingle's bucket into the high 32 bits and its key into the low 32 bits."""
    return (
        (shingles >> _HALF_BITS) * np.uint64(buckets)
    ) & ~_LOW_HALF_MASK | shingles & _LOW_HALF_MASK


def _unpack_uint32_cells(cells: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(cells)
    return data.view("<u4").astype(np.uint64), offsets // 4


def _count_in_chunks(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles_by_text = shingle_sets(batch["text"], width)
        chunk_ids = batch["chunk"].to_numpy()
        for start, end in itertools.pairwise(find_run_bounds(chunk_ids)):
            keys, counts = count_values(
                _bucketed_keys(np.concatenate(shingles_by_text[start:end]), buckets)
            )
            offsets = find_run_bounds(keys >> _HALF_BITS)
            yield pa.record_batch(
                {
                    "bucket": (keys[offsets[:-1]] >> _HALF_BITS).view(np.int64),
                    "chunk": np.full(len(offsets) - 1, chunk_ids[start]),
                    "keys": pack_uint32_binary(keys, offsets),
                    "counts": pack_uint32_binary(counts, offsets),
                }
            )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Replace each row's partial counts with corpus-wide totals, dropping keys that occur once."""
    (keys, offsets), (counts, _) = _unpack_uint32_cells(
        bucket["keys"]
    ), _unpack_uint32_cells(bucket["counts"])
    sorted_pairs = np.sort(keys << _HALF_BITS | np.arange(len(keys), dtype=np.uint64))
    order = (sorted_pairs & _LOW_HALF_MASK).view(np.int64)
    run_bounds = find_run_bounds(sorted_pairs >> _HALF_BITS)
    counts[order] = np.repeat(
        np.add.reduceat(counts[order], run_bounds[:-1]), np.diff(run_bounds)
    )
    is_shared = counts > 1
    offsets = sizes_to_offsets(is_shared)[offsets]
    packed_columns = [
        pack_uint32_binary(values[is_shared], offsets) for values in (keys, counts)
    ]
    table = pa.table(
        [bucket["bucket"], bucket["chunk"], *packed_columns], bucket.column_names
    )
    return table.filter(np.diff(offsets) > 0)


def _filter_shared_shingles(
    chunk: pa.Table, shared_counts: pa.Table, width: int, buckets: int
) -> pa.Table:
    (keys, offsets), (counts, _) = _unpack_uint32_cells(
        shared_counts["keys"]
    ), _unpack_uint32_cells(shared_counts["counts"])
    keys |= (
        np.repeat(
            shared_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        << _HALF_BITS
    )
    order = np.argsort(keys, kind="stable")
    keys = np.append(keys[order], np.uint64(2**64 - 1))
    counts = counts[order]
    shingles_by_text = shingle_sets(chunk["text"], width)
    shared_by_text = []
    for hashes in shingles_by_text:
        lookup_keys = _bucketed_keys(hashes, buckets)
        positions = np.searchsorted(keys, lookup_keys)
        is_shared = keys[positions] == lookup_keys
        shared_by_text.append(
            hashes[is_shared][np.argsort(counts[positions[is_shared]], kind="stable")]
        )
    shingles = to_list_array(
        sizes_to_offsets([len(hashes) for hashes in shared_by_text]),
        np.concatenate(shared_by_text).view("i8"),
    )
    with_size = chunk.drop_columns("text").append_column(
        "size", pa.array(map(len, shingles_by_text))
    )
    return with_size.append_column("shingles", shingles)
