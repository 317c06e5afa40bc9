"""Tests for vectorized word splitting and hashing, with regular expressions as the splitting reference."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.words import (
    ALPHANUMERIC,
    WHITESPACE_DELIMITED,
    GOLDEN,
    BATCH_BYTES,
    Words,
    find_first_occurrences,
    merged,
    iter_batch_slices,
)

PATTERNS = {
    WHITESPACE_DELIMITED: rb"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(), min_size=1), st.sampled_from(list(PATTERNS)))
def test_split_matches_regex(texts, byte_classes):
    words = Words.split(pa.array(["left out", *texts], pa.string())[1:], byte_classes)
    tokens = words.spellings().to_pylist()
    actual = [tokens[start:end] for start, end in pairwise(words.bounds)]
    assert actual == [
        re.findall(PATTERNS[byte_classes], (text or "").encode().lower())
        for text in texts
    ]


def test_hashes_depend_on_every_byte_but_ignore_case_and_position():
    distinct = ["a" * n for n in range(1, 40)] + [
        "a" * n + char + "a" * 3 for n in range(40) for char in "b\x00"
    ]
    lower_hashes = (
        Words.split(pa.array([" ".join(distinct)]), WHITESPACE_DELIMITED)
        .hashes()
        .tolist()
    )
    upper_hashes = (
        Words.split(pa.array([word.upper() for word in distinct]), WHITESPACE_DELIMITED)
        .hashes()
        .tolist()
    )
    assert lower_hashes == upper_hashes and len(set(lower_hashes)) == len(distinct)


def test_removing_words_preserves_remaining_text():
    words = Words.split(
        pa.array(["other", " One,  Two\nThree four. Five "]), WHITESPACE_DELIMITED
    )
    assert words.without(1, merged([(4, 5), (2, 3), (1, 2)])) == b" One,  four. "


def test_batch_slices_cover_all_texts_and_stay_bounded():
    texts = pa.array([None, "", "x" * (3 * BATCH_BYTES), "y", "z" * BATCH_BYTES, "w"])
    assert list(iter_batch_slices(texts)) == [slice(0, 3), slice(3, 5), slice(5, 6)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)))
def test_finds_first_occurrence_of_each_hash(hashes):
    assert find_first_occurrences(np.array(hashes, np.int64)).tolist() == [
        hashes.index(value) for value in hashes
    ]


def test_distinguishes_hashes_with_colliding_sort_keys():
    hashes = np.array([1, 2, 1, 3, 2], np.uint64) * np.uint64(
        pow(int(GOLDEN), -1, 2**64)
    )
    assert find_first_occurrences(hashes.view(np.int64)).tolist() == [0, 1, 0, 3, 1]
