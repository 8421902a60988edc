"""Fast batch tokenization that produces the same token ids as the `tokenizers` library.

A byte-level BPE model never merges whitespace with the preceding non-whitespace character, nor a
full stop or comma with a letter. Texts are split into pieces at those boundaries, and only distinct
uncached pieces are encoded. Latin-script pieces are batched through `tiktoken` with the same
vocabulary. All other pieces, and whole texts for other model types, fall back to `tokenizers`.
"""

import functools
import itertools
import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from farelake.llm.runtime import kept_between_tasks
from farelake.llm.words import mix64, sizes_to_offsets, concat_ranges, steps, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level pre-tokenizer's regex, minus the slow lookahead that splits the last character off
# a whitespace run. Instead, a NUL byte, which never matches, is inserted before that character.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|\s+"""
)
# A plain piece is eligible for the tiktoken fast path: it is short, has no trailing whitespace and
# contains only characters whose classes are stable across Unicode versions.
_PLAIN_PIECE_PATTERN = r"^[\n -~\x{A1}-\x{24F}]*[!-~\x{A1}-\x{24F}]$"
_MAX_PLAIN_PIECE_BYTES = 200
# Without special tokens, tiktoken matches an empty one at every character. This placeholder never
# occurs in a plain piece.
_ABSENT_TOKEN = "\x01"
_PIECE_BATCH_SIZE = 1000
_BYTES_PER_STEP = 2**19
_RECENT_PIECES = 2**19
_CACHE_MAX_PIECE_BYTES = 15
_CACHE_MAX_PIECE_IDS = 7
_CACHE_EVICTION_SKIPS = 2


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the one in `TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class _PieceCache:
    """A fixed-size, direct-mapped cache of token ids for short pieces.

    A new piece evicts the entry in its slot. Most new pieces never recur, so an entry that has had
    a cache hit survives a few eviction attempts.
    """

    def __init__(self, max_token_id: int):
        self._keys = np.zeros(_RECENT_PIECES, "V16")
        dtype = np.min_scalar_type(max_token_id)
        # The last column stores the number of valid token ids in the row.
        self._rows = np.zeros((_RECENT_PIECES, _CACHE_MAX_PIECE_IDS + 1), dtype)
        self._reprieves = np.zeros(_RECENT_PIECES, np.uint8)

    def rows(
        self, keys: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's row and the indices of cache misses, whose rows are invalid."""
        is_hit = self._holds(keys, slots)
        self._reprieves[slots[is_hit]] = _CACHE_EVICTION_SKIPS
        return self._rows.take(slots, axis=0), np.flatnonzero(~is_hit)

    def keep(self, keys: np.ndarray, slots: np.ndarray, rows: np.ndarray) -> None:
        """Cache the rows of distinct pieces, subject to the eviction policy."""
        skips_left = self._reprieves.take(slots)
        self._reprieves[slots] = np.maximum(skips_left, 1) - 1
        evictable = np.flatnonzero(skips_left == 0)
        keys = keys.take(evictable)
        slots = slots.take(evictable)
        self._keys[slots] = keys
        inserted = self._holds(keys, slots)
        _as_row_view(self._rows)[slots[inserted]] = _as_row_view(rows).take(
            evictable[inserted]
        )

    def _holds(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        mismatches = self._keys.take(slots).view(np.uint64) != keys.view(np.uint64)
        return mismatches.view(np.uint16) == 0


def _as_row_view(rows: np.ndarray) -> np.ndarray:
    """View each row as one void scalar, which NumPy copies much faster than separate elements."""
    return rows.reshape(-1).view(f"V{rows.shape[1] * rows.itemsize}")


class Encoder:
    """Encodes texts using a JSON tokenizer definition, without adding special tokens."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._marks = [
            ord(char) for char in " \n.," if char not in "".join(self._added)
        ]
        self._quick = None
        if ranks := _extract_merge_ranks(config):
            special = {_ABSENT_TOKEN: max(ranks.values()) + 1}
            self._quick = tiktoken.Encoding(
                "pieces",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special,
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        vocabulary = config["model"]["vocab"] if ranks else self._tokenizer.get_vocab()
        self._recent = _PieceCache(max(vocabulary.values()) + len(self._added))

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        """The fallback tokenizer, loaded lazily because it uses a lot of worker memory."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Null texts are treated as empty."""
        ids = [np.empty(0, np.uint16)]
        sizes = [np.empty(0, np.int64)]
        for batch_slice in steps(
            pc.binary_length(texts).fill_null(0).to_numpy(), _BYTES_PER_STEP
        ):
            data, offsets = text_bytes(texts[batch_slice])
            splits = (
                _find_safe_split_points(data, self._marks)
                if self._quick
                else offsets[:0]
            )
            positions = np.searchsorted(splits, offsets)
            batch_ids, bounds = self._encode_between(
                data, np.insert(splits, positions, offsets)
            )
            ids.append(batch_ids)
            sizes.append(np.diff(bounds[positions + np.arange(len(positions))]))
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))

    def _encode_between(
        self, data: np.ndarray, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces between split points, returning token ids and per-piece offsets."""
        keys, slots = _compute_cache_keys(data, splits)
        rows, misses = self._recent.rows(keys, slots)
        buffers = map(pa.py_buffer, (splits, data))
        pieces = (
            pa.LargeStringArray.from_buffers(len(keys), *buffers)
            .take(misses)
            .dictionary_encode()
        )
        new_ids, starts, sizes = self._encode_pieces(pieces.dictionary)
        dict_indices = pieces.indices.to_numpy()
        new_rows = _gather_windows(new_ids.astype(rows.dtype), starts, rows.shape[1])
        new_rows[:, -1] = np.minimum(sizes, _CACHE_MAX_PIECE_IDS)
        _as_row_view(rows)[misses] = _as_row_view(new_rows).take(dict_indices)
        to_cache = np.empty(len(sizes), np.int64)
        to_cache[dict_indices] = misses
        fits_key = splits[to_cache + 1] - splits[to_cache] <= _CACHE_MAX_PIECE_BYTES
        to_cache = to_cache[fits_key & (sizes <= _CACHE_MAX_PIECE_IDS)]
        self._recent.keep(
            keys.take(to_cache), slots.take(to_cache), rows.take(to_cache, axis=0)
        )
        overflows = sizes[dict_indices] > _CACHE_MAX_PIECE_IDS
        extra = sizes[dict_indices[overflows]] - _CACHE_MAX_PIECE_IDS
        overflow_ids = new_ids[
            concat_ranges(starts[dict_indices[overflows]] + _CACHE_MAX_PIECE_IDS, extra)
        ]
        return _flatten_token_ids(rows, misses[overflows], extra, overflow_ids)

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened token ids with each piece's start offset and token count."""
        is_plain = self._are_plain(pieces)
        ids = [np.empty(0, np.uint32)]
        ends = []
        counts = []
        if is_plain.any():
            data, offsets = text_bytes(pieces.filter(is_plain))
            ids[0] = self._quick.encode_to_numpy(
                _parted(data, offsets), disallowed_special=()
            )
            ends = np.searchsorted(
                sizes_to_offsets(self._token_bytes.take(ids[0])), offsets[1:]
            )
        fallback_pieces = pieces.filter(~is_plain)
        for start in range(0, len(fallback_pieces), _PIECE_BATCH_SIZE):
            batch = fallback_pieces.slice(start, _PIECE_BATCH_SIZE).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(itertools.chain.from_iterable(batch_ids), np.uint32))
            counts.extend(map(len, batch_ids))
        bounds = np.concatenate(
            [[0], ends, len(ids[0]) + sizes_to_offsets(counts)[1:]]
        ).astype(np.int64)
        order = np.append(np.flatnonzero(is_plain), np.flatnonzero(~is_plain))
        starts, sizes = np.empty((2, len(pieces)), np.int64)
        starts[order], sizes[order] = bounds[:-1], np.diff(bounds)
        return np.concatenate(ids), starts, sizes

    def _are_plain(self, pieces: pa.Array) -> np.ndarray:
        if not self._quick:
            return np.zeros(len(pieces), bool)
        is_short = pc.less_equal(pc.binary_length(pieces), _MAX_PLAIN_PIECE_BYTES)
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(pieces, _PLAIN_PIECE_PATTERN)
        )
        content = text_bytes(pieces)[0].tobytes()
        if any(token.encode() in content for token in self._added):
            added_token_pattern = "|".join(map(re.escape, self._added))
            is_plain = pc.and_not(
                is_plain, pc.match_substring_regex(pieces, added_token_pattern)
            )
        return is_plain.to_numpy(zero_copy_only=False)


@kept_between_tasks
def encoder_for(definition: str) -> Encoder:
    """Return an `Encoder` that is built once per worker process and cached across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _flatten_token_ids(
    rows: np.ndarray,
    overflow_rows: np.ndarray,
    extra: np.ndarray,
    overflow_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten cache rows into token ids and per-row offsets.

    `extra` gives the number of `overflow_ids` to append to each row indexed by `overflow_rows`.
    """
    counts = rows[:, -1].astype(np.intp)
    ids = rows.compress(
        np.tri(rows.shape[1], k=-1, dtype=bool).take(counts, axis=0).ravel()
    )
    counts[overflow_rows] += extra
    bounds = sizes_to_offsets(counts)
    return (
        np.insert(
            ids,
            np.repeat(bounds[overflow_rows + 1] - np.cumsum(extra), extra),
            overflow_ids,
        ),
        bounds,
    )


def _find_safe_split_points(data: np.ndarray, delimiters: list[int]) -> np.ndarray:
    """Return the offsets of delimiters where splitting does not change the tokenization.

    Any delimiter is safe after an ASCII letter. Whitespace is also safe after a visible ASCII
    character or a two-byte letter.
    """
    positions = np.flatnonzero(
        functools.reduce(np.logical_or, (data[2:] == byte for byte in delimiters))
    )
    lead, prev, delimiter = (data[shift:].take(positions) for shift in range(3))
    is_whitespace = delimiter <= ord(" ")
    is_visible = (prev > 0x20) & (prev < 0x7F) | (lead >= 0xC3) & (lead <= 0xDF)
    is_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
    return positions[is_letter | is_whitespace & is_visible] + 2


def _compute_cache_keys(
    data: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's cache key and slot.

    A key holds the piece's leading bytes and length, so it uniquely identifies a short piece.
    """
    width = _CACHE_MAX_PIECE_BYTES + 1
    sizes = np.minimum(np.diff(splits), width)
    keys = _gather_windows(data, splits[:-1], width)
    keys *= np.tri(width + 1, width, -1, np.uint8).take(sizes, axis=0)
    keys[:, -1] = sizes
    low, high = keys.view(np.uint64).T
    return (
        _as_row_view(keys),
        mix64(mix64(high) + low).view(np.int64) & _RECENT_PIECES - 1,
    )


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Gather a row of `width` values from each start offset, zero-padded past the array's end."""
    padded = np.append(values, np.zeros(width, values.dtype))
    itemsize = values.itemsize
    windows = np.ndarray(
        len(values) + 1, f"V{width * itemsize}", padded, strides=(itemsize,)
    )
    return windows[starts].view(values.dtype).reshape(-1, width)


def _parted(data: np.ndarray, offsets: np.ndarray) -> str:
    """Join plain pieces into one string with NUL bytes around each piece.

    A NUL is also inserted before the last character of each multi-character whitespace run.
    """
    is_whitespace = data <= ord(" ")
    run_ends = (
        np.flatnonzero(is_whitespace[:-2] & is_whitespace[1:-1] & ~is_whitespace[2:])
        + 1
    )
    return np.insert(data, np.append(offsets, run_ends), 0).tobytes().decode()


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for standard byte-level BPE with ids in merge order, else None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or "merges" not in model
        or any(map(model.get, unsupported_options))
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return None
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if np.any(np.diff([model["vocab"][token] for token in merged]) <= 0):
        return None
    # Printable non-space bytes map to themselves; the rest map to consecutive code points from 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    to_byte = {256 + index: byte for index, byte in enumerate(remapped)}
    tokens = [*map(chr, [*printable, *to_byte]), *merged]
    if not all(token in model["vocab"] for token in tokens):
        return None
    return {
        token.translate(to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
