"""Tests that sequence packing preserves every token and needs little padding."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, sort_rows, random_words
from tests.support import collect_rows
from tillhouse.llm.packing import SequencePacker, best_fit_decreasing
from tillhouse.llm.vocabulary import get_tokenizer_path

WINDOW = 64


def packing(pool_bytes=20_000):
    return SequencePacker(
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=1,
        window=WINDOW,
        pool_bytes=pool_bytes,
    )


def make_corpus():
    rng = Random(2)
    return [
        *EDGE_CASE_DOCUMENTS,
        *((n, " ".join(random_words(rng, rng.randrange(50)))) for n in range(300)),
    ]


def group_by_sequence(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for seq_pieces in sequences.values():
        end_offsets = list(accumulate(piece.length for piece in seq_pieces))
        assert [piece.offset for piece in seq_pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= WINDOW
    return sequences


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    window, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= window), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), window)
    assert sorted(np.bincount(bin_ids, lengths).tolist()) == sorted(bin_loads)


def test_packs_each_token_once_and_splits_only_oversized_documents(spark):
    tokenizer = Tokenizer.from_file(packing().tokenizer_path)
    expected = []
    for doc_id, text in make_corpus():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, len(ids), ids[start : start + WINDOW])
            for start in range(0, len(ids), WINDOW)
        ]
    pieces = packing().pieces(documents(spark, make_corpus())).collect()
    actual = [
        (row.doc_id, row.start, row.doc_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert sum(piece.length for piece in pieces) > 0.97 * WINDOW * len(
        group_by_sequence(pieces)
    )


def test_sequences_match_padded_pieces_regardless_of_partitioning(spark):
    expected = []
    for seq_id, seq_pieces in group_by_sequence(
        packing().pieces(documents(spark, make_corpus(), 1)).collect()
    ).items():
        ids = np.frombuffer(b"".join(piece.ids for piece in seq_pieces), "<u4").tolist()
        padded = ids + [-1] * (WINDOW - len(ids))
        expected.append(
            (
                seq_id,
                padded,
                [piece.doc_id for piece in seq_pieces],
                [piece.length for piece in seq_pieces],
            )
        )
    assert collect_rows(
        packing().sequences(documents(spark, make_corpus()[::-1], 5), pad_id=-1)
    ) == sorted(expected)


def test_oversized_pool_of_duplicate_rows_is_packed_in_batches(spark):
    pieces = (
        packing(pool_bytes=500)
        .pieces(documents(spark, [(1, "one row again and again")] * 400))
        .collect()
    )
    assert len(pieces) == 400 and len(group_by_sequence(pieces)) < 60


def test_empty_input_returns_no_pieces(spark):
    assert packing().pieces(documents(spark, [])).collect() == []
