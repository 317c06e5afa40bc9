"""Tests for benchmark decontamination against a brute-force n-gram search. All texts are synthetic."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    random_words,
)
from tests.support import get_physical_plan, collect_rows
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.suffix_automaton import SuffixAutomaton
from tillhouse.operators.frames import create_literal_df

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items, min_words):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        n = min(len(item), min_words)
        ngrams = {tuple(item[pos : pos + n]) for pos in range(len(item) - n + 1)} - {()}
        for pos in (
            pos for pos in range(len(words)) if tuple(words[pos : pos + n]) in ngrams
        ):
            hit_positions.update(range(pos, pos + n))
            item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(SEQUENCES, max_size=5), SEQUENCES)
def test_suffix_automaton_tracks_longest_match(sequences, tokens):
    substrings = {
        tuple(seq[start:end])
        for seq in sequences
        for end in range(len(seq) + 1)
        for start in range(end)
    }
    expected = [
        max(
            n
            for n in range(end + 1)
            if n == 0 or tuple(tokens[end - n : end]) in substrings
        )
        for end in range(1, len(tokens) + 1)
    ]
    assert [
        match_length for _, match_length in SuffixAutomaton(sequences).stream(tokens)
    ] == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_hit_counts_and_item_ids_match_brute_force(spark, block_bytes):
    rng = Random(8)
    items = [
        (n, " ".join(random_words(rng, rng.randrange(3, 14), 4))) for n in range(25)
    ]
    items += [
        (3, "A text, with"),
        (None, "the very same"),
        (100, None),
        (101, "?!"),
        (102, items[0][1]),
        (103, "漢字"),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, ", ".join(random_words(rng, rng.randrange(40), 5))) for n in range(150)),
    ]
    result = decontaminate(
        documents(spark, rows),
        benchmark(spark, items),
        min_words=5,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 5)) for doc_id, text in rows
    ]
    assert collect_rows(result, "doc_id", "n_words", "n_hit", "item_ids") == sort_rows(
        expected
    )
    assert_extra_columns_preserved(result)


def test_removes_matching_spans_and_rejects_mostly_contaminated_documents(spark):
    benchmark_df = benchmark(spark, [(1, "What is the boiling point of water?")])
    rows = [
        (1, "Quiz night! WHAT is the boiling-point? Nobody in the room knew."),
        (2, "so, point of water"),
    ]
    rows += [(3, None), (4, "what is"), (5, "the water")]
    result = decontaminate(documents(spark, rows), benchmark_df, min_words=3)
    assert collect_rows(result, "doc_id", "text", "rejected") == [
        (1, "Quiz night! Nobody in the room knew.", False),
        (2, "so, ", True),
        (3, None, False),
        (4, "what is", False),
        (5, "the water", False),
    ]


def test_empty_inputs_have_no_hits_and_small_benchmark_avoids_shuffle(spark):
    result = decontaminate(
        create_literal_df(spark, EDGE_CASE_DOCUMENTS, "doc_id bigint, text string"),
        benchmark(spark, []),
    )
    assert collect_rows(result.filter("n_hit = 0"), "doc_id", "text") == sort_rows(
        EDGE_CASE_DOCUMENTS
    )
    plan = get_physical_plan(result.filter("NOT rejected"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(1, "x")])).collect()
        == []
    )
