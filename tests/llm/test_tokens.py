"""Tests that token counts and IDs match the tokenizers library. All texts are synthetic."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
)
from tests.support import collect_rows
from tillhouse.llm.token_counts import TokenCounter, count_merges, count_tokens
from tillhouse.llm.vocabulary import Encoder, Vocabulary, get_tokenizer_path

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000",
    *(
        "  ",
        "\n\n",
        "'s",
        "'LL",
        "'",
        "the",
        "Word",
        "12",
        "²",
        "...",
        "<",
        "e\u0301",
        "é",
        "İ",
        "ΟΔΟΣ",
        "漢字",
        "🙂",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "\x00"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)


@cache
def tools(name):
    vocabulary = Vocabulary.read(get_tokenizer_path(name))
    return (
        Tokenizer.from_file(get_tokenizer_path(name)),
        TokenCounter(vocabulary),
        Encoder(vocabulary),
    )


def assert_matches_reference_tokenizer(name, texts):
    reference, counter, encoder = tools(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert counter(pa.array(texts)).to_pylist() == list(map(len, expected))
    ids, counts = encoder(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert (
        count_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    )
    assert (
        count_merges(
            list("abcd"), {("a", "b"): 0, ("b", "c"): 1, ("c", "d"): 2, ("ab", "cd"): 3}
        )
        == 3
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_matches_reference_tokenizer_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_tokenizer_on_latin_characters_in_any_position(name):
    assert_matches_reference_tokenizer(
        name,
        [f"{char}a {char} A{char}{char}1 .{char}" for char in map(chr, range(0x250))],
    )


def test_counts_bytes_and_tokens_for_edge_case_rows(spark):
    reference = tools(TOKENIZER_FILES[0])[0]
    path = get_tokenizer_path(TOKENIZER_FILES[0])
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_DOCUMENTS).withColumn("N_Tokens", F.lit("old")), path
    )
    assert collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        (doc_id, len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert_extra_columns_preserved(counts_df)
    assert count_tokens(documents(spark, []), path).collect() == []


def test_invalid_utf8_byte_is_decoded_as_replacement_character(spark):
    counts_df = count_tokens(
        spark.sql("SELECT string(x'61FF62') AS text"),
        get_tokenizer_path(TOKENIZER_FILES[0]),
    )
    assert collect_rows(counts_df, "n_bytes", "n_tokens") == [
        (3, len(tools(TOKENIZER_FILES[0])[0].encode("a\ufffdb")))
    ]


def test_rejects_tokenizer_whose_tokens_can_span_words(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(TOKENIZER_FILES[1])).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(json.dumps({**config, "pre_tokenizer": None}))
    with pytest.raises(ValueError, match="supported kind"):
        Vocabulary.read(str(tmp_path / "other.json"))
