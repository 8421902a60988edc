"""Tests that vectorised word splitting and hashing match a word-by-word reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.shingles import shingle_sets
from farelake.llm.words import hash_ngrams, sliding_reduce, split_words
from tests.llm.texts import words_of

PIECES = st.sampled_from([*"aB \t\n\x0b\x0c\r\x00\x1c\xa0é😀", "x" * 8, "x" * 31])
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=30).map("".join), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_reference_and_hashes_without_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in words_of(text)]
    spans = zip(words.starts, words.ends, strict=True)
    assert [
        words.data[start:end].tobytes().decode() for start, end in spans
    ] == expected
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 2), max_size=60), st.integers(1, 20))
def test_sliding_windows_are_reduced_and_hashed_by_content(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_reduce(np.array(values), width, np.minimum).tolist() == list(
        map(min, windows)
    )
    hashes = hash_ngrams(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_short_text_yields_one_shingle_and_case_folding_is_ascii_only():
    shingles = shingle_sets(
        pa.array([None, " ", "a B", "A\tb", "é", "É", "a a a a a a a"]), 5
    )
    assert list(map(len, shingles)) == [0, 0, 1, 1, 1, 1, 1]
    assert shingles[2] == shingles[3]
    assert shingles[4] != shingles[5]
