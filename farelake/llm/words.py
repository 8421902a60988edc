"""Vectorised word tokenisation and hashing for Arrow batches."""

import itertools
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_SEPARATOR_BYTES = (string.punctuation + string.whitespace).encode()

# Translation tables for `split_words`. Both lowercase ASCII; the second maps punctuation to spaces.
LOWERCASE_TABLE = bytes.maketrans(_UPPER, _LOWER)
TERM_NORMALISATION_TABLE = bytes.maketrans(
    _UPPER + _SEPARATOR_BYTES, _LOWER + b" " * len(_SEPARATOR_BYTES)
)

# Odd multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


class Words(NamedTuple):
    """A tokenised batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` contains the words from index `first[t]` up to,
    but excluding, `first[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, processing eight bytes at a time."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        first_blocks = blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_blocks + lengths.view(np.uint64) * _STEP)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_blocks = (
                blocks[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_blocks)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and `len(texts) + 1` offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes | None = None
) -> Words:
    """Split texts on ASCII whitespace after applying an optional byte translation table."""
    data, offsets = text_bytes(texts)
    if translation_table:
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_space = np.ones(len(data) + 2, bool)
    is_space[1:-1] = (data == 32) | (data - np.uint8(9) <= 4)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    starts = np.flatnonzero(~is_space[1:] & (is_space[:-1] | is_text_boundary))
    ends = np.flatnonzero(~is_space[:-1] & (is_space[1:] | is_text_boundary))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values * _FIRST
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining subwindows, which may overlap."""
    window_size = 1
    while window_size < width:
        shift = min(window_size, width - window_size)
        values = combine(values[:-shift], values[shift:])
        window_size += shift
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` consecutive words."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * _STEP + right)
    )


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    bounds = find_run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], np.diff(bounds)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets (prefix sums), followed by the end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return offsets.cumsum(out=offsets)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def steps(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Return batch slices that each cost at most `limit`, excluding their last item."""
    bounds = find_run_bounds(sizes_to_offsets(costs)[:-1] // limit).tolist()
    return itertools.starmap(slice, itertools.pairwise(bounds))


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def pack_uint32_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of each value, little-endian, into a binary array split at `offsets`."""
    buffers = map(pa.py_buffer, ((4 * offsets).astype(np.int32), values.astype("<u4")))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])
