"""Tests for removing repeated passages from later documents. All texts are synthetic."""

from itertools import combinations, pairwise
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    edited,
    sort_rows,
    random_words,
)
from tests.support import collect_rows
from tillhouse.llm.alignment import ANCHOR_SCORE, Aligner, collinear_chains
from tillhouse.llm.passages import PassageRule, encode_word_hashes
from tillhouse.llm.seeds import SeedGenerator, earlier_occurrences
from tillhouse.llm.substring_dedup import _shares, remove_repeated_passages
from tillhouse.session import setting


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def changed(rng, words, positions):
    return [
        f"new{rng.randrange(10**9)}" if i in positions else word
        for i, word in enumerate(words)
    ]


def run_passage_dedup(spark, texts, rule=PassageRule()):
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    return sorted(remove_repeated_passages(documents(spark, rows), rule).collect())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(0, 300), st.integers(0, 300), min_size=1))
def test_first_chain_has_best_score_and_chains_partition_anchors(positions):
    anchors = sorted(positions.items())
    best_scores = []
    for pos, source_pos in anchors:
        candidates = [
            score - (pos - a) - (source_pos - b)
            for score, (a, b) in zip(best_scores, anchors)
            if b < source_pos
        ]
        best_scores.append(ANCHOR_SCORE + max([0, *candidates]))
    chains = list(collinear_chains(anchors))
    assert ANCHOR_SCORE * len(chains[0]) - (
        sum(chains[0][-1]) - sum(chains[0][0])
    ) == max(best_scores)
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all(
        a < c and b < d for chain in chains for (a, b), (c, d) in pairwise(chain)
    )


def test_reported_edits_are_an_upper_bound_on_edit_distance():
    rng = Random(3)
    for _ in range(60):
        source = random_words(rng, 80, vocabulary=12)
        text = edited(rng, source, rng.randrange(25))
        seeds = {tuple(source[i : i + 3]): i for i in range(len(source) - 2)}
        anchors = [
            (i, seeds[seed])
            for i in range(len(text))
            if (seed := tuple(text[i : i + 3])) in seeds
        ]
        for passage in Aligner(text, source, 0.8).passages(anchors):
            span = text[passage.start : passage.end]
            source_span = source[passage.source_start : passage.source_end]
            assert (
                edit_distance(span, source_span)
                <= passage.edits
                <= 0.1 * (len(span) + len(source_span))
            )


def test_removes_exact_and_near_duplicate_passages_but_keeps_short_ones(spark):
    rng = Random(4)
    passage = random_words(rng, 200)
    fuzzy = [
        *passage[:40],
        "changed",
        *passage[41:90],
        *passage[92:150],
        "added",
        "too",
        *passage[150:],
    ]
    bodies = [
        passage,
        [word.upper() for word in passage],
        fuzzy,
        passage[20:70],
        passage[20:69],
        [],
    ]
    padding = [(random_words(rng, 30), random_words(rng, 30)) for _ in bodies]
    rows = run_passage_dedup(
        spark,
        [prefix + body + suffix for body, (prefix, suffix) in zip(bodies, padding)],
    )
    assert [row.n_removed_words for row in rows] == [0, 200, 200, 50, 0, 0]
    assert [row.source_ids for row in rows] == [[], [0], [0], [0], [], []]
    assert rows[2].removed_spans == [(30, 230)] and rows[2].text == " ".join(
        padding[2][0] + padding[2][1]
    )


def test_removes_short_passages_regardless_of_edit_positions(spark):
    rng, texts, expected = Random(8), [], []
    cases = [
        (50, range(3, 49, 5)),
        (50, range(20, 30)),
        (50, [1, 48]),
        (60, range(7, 59, 8)),
        (100, range(3, 99, 5)),
    ]
    cases += [
        (n, rng.sample(range(3, n - 3), n * edit_pct // 100))
        for n in (50, 60, 100)
        for edit_pct in (5, 10, 20)
    ]
    for length, edit_positions in [*cases, (50, range(4, 48, 4))]:
        passage = random_words(rng, length)
        for body in (passage, changed(rng, passage, edit_positions)):
            texts.append(random_words(rng, 70) + body + random_words(rng, 70))
        expected += [
            [],
            [(70, 70 + length)] if 5 * len(edit_positions) <= length else [],
        ]
    assert [row.removed_spans for row in run_passage_dedup(spark, texts)] == expected


def test_finds_passage_from_a_single_matching_seed(spark):
    rng = Random(9)
    passage = random_words(rng, 50)
    copy = changed(rng, passage, [6, 13, 20, 29, 36, 43])
    assert [
        row.n_removed_words
        for row in run_passage_dedup(spark, [passage, copy], PassageRule(seed_words=8))
    ] == [0, 50]


def test_fetches_source_only_when_enough_seeds_match():
    rng = Random(12)
    source = random_words(rng, 150)
    bodies = [
        source[50:54],
        source[50:59],
        changed(rng, source[50:100], range(3, 40, 4)),
    ]
    texts = [source] + [
        (random_words(rng, 50) + body + random_words(rng, 100))[:150] for body in bodies
    ]
    codes = encode_word_hashes(pa.array(map(" ".join, texts))).to_pylist()
    chunk = pa.table(
        {"key": [[0, 1, 2, 3]], "number": [[0, 150, 300, 450]], "codes": [codes]}
    )
    no_matches = pa.table(
        dict.fromkeys(
            ["offset", "source", "source_position"], pa.array([], pa.list_(pa.int32()))
        )
    )
    traced = SeedGenerator(PassageRule(), 1).traced(chunk, no_matches).to_pylist()
    assert [(len(row["clusters"]), bool(row["pieces"])) for row in traced] == [
        (0, False)
    ] * 3 + [(1, True)]


def test_removes_passages_when_edits_minimize_matching_seeds(spark):
    rng, texts = Random(13), []
    for edit_positions in (range(3, 40, 4), range(10, 47, 4)):
        for prefix_len, suffix_len in ((0, 0), (0, 70), (70, 0), (70, 70)):
            passage = random_words(rng, 50)
            copy = changed(rng, passage, edit_positions)
            texts += [
                passage,
                random_words(rng, prefix_len) + copy + random_words(rng, suffix_len),
            ]
    assert [row.n_removed_words for row in run_passage_dedup(spark, texts)] == [
        0,
        50,
    ] * 8


def test_removes_edited_passage_whose_lines_appear_separately_in_earlier_documents(
    spark, no_broadcast
):
    rng, texts, expected = Random(11), [], []
    for n_lines, length, subset_sizes in [
        (3, 30, [1]),
        (3, 20, [1, 2]),
        (5, 11, [1, 2, 3]),
    ] * 3:
        lines = [random_words(rng, length) for _ in range(n_lines)]
        fragments = [
            sum(subset, [])
            for size in subset_sizes
            for subset in combinations(lines, size)
        ]
        passage = sum(lines, [])
        texts += [
            *fragments,
            passage,
            changed(rng, passage, range(length - 1, len(passage) - 1, length)),
        ]
        expected += [(0, [])] * (len(fragments) + 1) + [
            (len(passage), [len(texts) - 2])
        ]
    assert [
        (row.n_removed_words, row.source_ids) for row in run_passage_dedup(spark, texts)
    ] == expected


def test_finds_passages_across_chunks_and_passes(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.substring_dedup.MIN_CHUNKS_PER_PASS", 1)
    rng = Random(10)
    passages = [random_words(rng, 60) for _ in range(20)]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rows = run_passage_dedup(
            spark,
            passages + [changed(rng, passage, range(4, 59, 5)) for passage in passages],
        )
    assert [(row.n_removed_words, row.source_ids) for row in rows] == [(0, [])] * 20 + [
        (60, [n]) for n in range(20)
    ]


@pytest.mark.parametrize(("excerpts_per_chunk", "passes"), [(1000, 1), (1, 4)])
def test_uses_multiple_passes_only_when_excerpt_count_is_high(
    spark, monkeypatch, excerpts_per_chunk, passes
):
    monkeypatch.setattr("tillhouse.llm.substring_dedup.MIN_CHUNKS_PER_PASS", 1)
    monkeypatch.setattr(
        "tillhouse.llm.substring_dedup.EXCERPTS_PER_CHUNK",
        excerpts_per_chunk,
        raising=False,
    )
    rng = Random(14)
    passages = [random_words(rng, 60) for _ in range(40)]
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        patch("tillhouse.llm.substring_dedup._shares", wraps=_shares) as shares_spy,
    ):
        rows = run_passage_dedup(
            spark,
            passages + [changed(rng, passage, range(4, 59, 5)) for passage in passages],
        )
    assert [(row.n_removed_words, row.source_ids) for row in rows] == [(0, [])] * 40 + [
        (60, [n]) for n in range(40)
    ]
    # The second alignment has no remaining work, so it runs in a single pass.
    assert [
        call.args[1] for call in shares_spy.call_args_list if call.args[0] == "source"
    ] == [passes, 1]


def test_seeds_are_packed_in_flat_columns_and_resolve_to_first_occurrence():
    rng = Random(15)
    seed_generator = SeedGenerator(PassageRule(), 3)
    passage = random_words(rng, 60)
    texts = [random_words(rng, 7) + passage, random_words(rng, 20) + passage]
    codes = encode_word_hashes(pa.array(map(" ".join, texts))).to_pylist()
    text_ids = [2**40, 2**41]
    columns = {
        "key": [[0], [1]],
        "number": [[text_id] for text_id in text_ids],
        "codes": [[text] for text in codes],
    }
    chunks = pa.table({"chunk": text_ids, **columns})
    seeds = pa.Table.from_batches(seed_generator.dealt(range(3), chunks.to_batches()))
    buckets = (
        seeds.filter(seeds["bucket"].to_numpy() == bucket) for bucket in range(3)
    )
    matches = pa.concat_tables(map(earlier_occurrences, buckets))
    assert not any(map(pa.types.is_nested, seeds.schema.types + matches.schema.types))
    cluster = {
        "source": 2**40,
        "start": 20,
        "end": 80,
        "source_start": 7,
        "source_end": 67,
    }
    assert seed_generator.traced(chunks[1:], matches)["clusters"].to_pylist() == [
        [cluster]
    ]


def test_skips_word_alignment_for_exact_copies_and_too_short_sources():
    rng = Random(16)
    passage = random_words(rng, 80)
    shortest = random_words(rng, 41)
    with_insertions = (
        shortest[:20]
        + random_words(rng, 4)
        + shortest[20:30]
        + random_words(rng, 5)
        + shortest[30:]
    )
    texts = [passage, ["ha"] * 200, with_insertions]
    sources = [
        passage,
        random_words(rng, 50) + ["ha"] * 20 + random_words(rng, 50),
        shortest,
    ]
    codes, source_codes = (
        encode_word_hashes(pa.array(map(" ".join, side))) for side in (texts, sources)
    )
    pairs = {
        "number": [0, 1, 2],
        "source": [0] * 3,
        "offset": [0] * 3,
        "excerpt": codes,
        "source_excerpt": source_codes,
    }
    with patch("tillhouse.llm.excerpts.Aligner", wraps=Aligner) as aligner_spy:
        result = pa.Table.from_batches(
            PassageRule().aligned([pa.record_batch(pairs)])
        ).to_pydict()
    assert result["number"] == [0, 2] and result["spans"] == [
        [{"start": 0, "end": 80}],
        [{"start": 0, "end": 50}],
    ]
    assert aligner_spy.call_count == 1


def test_exact_dedup_matches_brute_force_when_seeds_are_shared(spark, no_broadcast):
    rng = Random(5)
    rule = PassageRule(min_words=12, min_identity=1, seed_words=3, seed_window=4)
    phrases = [random_words(rng, rng.randrange(2, 12)) for _ in range(9)] + [
        ["ha"] * 7,
        ["tick", "tock"] * 4,
    ]
    texts = [sum(rng.choices(phrases, k=rng.randrange(8)), []) for _ in range(150)]
    texts += [random_words(Random(6), 5000)] * 2
    seen, expected = set(), []
    for words in texts:
        ngrams = [
            tuple(words[i : i + rule.min_words])
            for i in range(len(words) - rule.min_words + 1)
        ]
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(rule.min_words)
        }
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
        seen.update(ngrams)
    assert [
        row.text.split() for row in run_passage_dedup(spark, texts, rule)
    ] == expected


def test_edge_case_rows_pass_through_and_null_id_sorts_last(spark):
    passage = " ".join(random_words(Random(7), 60))
    unchanged_rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, passage),
        (1, passage),
        (2, "again " * 500),
    ]
    result_df = remove_repeated_passages(
        documents(spark, [*unchanged_rows, (None, passage)])
    )
    assert collect_rows(result_df, "doc_id", "text") == sort_rows(
        [*unchanged_rows, (None, "")]
    )
    assert_extra_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert run_passage_dedup(spark, []) == []
