"""Tests for the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

from fractions import Fraction
from itertools import chain
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    edited,
    sort_rows,
    random_words,
)
from tests.support import collect_rows, collect_values
from tillhouse.llm.divide_skip import InvertedIndex
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.session import setting


def brute_force_jaccard_join(rows, join):
    """Yield ``(doc_id, n_shingles, component_id, n_links)`` for each row by comparing all pairs."""
    n = join.shingle_words
    threshold = Fraction(str(join.threshold))
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[pos : pos + n]) for pos in range(max(len(words) - n + 1, 1))}
            - {()}
        )
    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if left and i != j and len(left & right) >= threshold * len(left | right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        yield doc_id, len(shingle_sets[i]), min(
            {rows[j][0] for j in visited} - {None}, default=None
        ), len(neighbors[i])


def make_corpus():
    rng = Random(10)
    boilerplate, original, revision = (
        random_words(rng, count) for count in (40, 90, 120)
    )
    texts = [edited(rng, original, rng.randrange(4)) for _ in range(90)]
    texts += [boilerplate + random_words(rng, rng.randrange(14)) for _ in range(40)]
    texts += [random_words(rng, rng.randrange(12), vocabulary=2) for _ in range(60)]
    texts += [revision := edited(rng, revision, 1) for _ in range(25)]
    texts += [random_words(rng, rng.randrange(200)) for _ in range(20)]
    rng.shuffle(texts)
    return [
        *EDGE_CASE_DOCUMENTS,
        (None, " ".join(original).upper()),
        *enumerate(map(" ".join, texts)),
    ]


def test_inverted_index_matches_brute_force_overlap_counts():
    rng = Random(11)
    for _ in range(30):
        records = [
            set(rng.choices(range(40), range(1, 41), k=rng.randrange(1, 30)))
            for _ in range(300)
        ]
        index = InvertedIndex(
            np.array(list(chain.from_iterable(records))),
            np.array(list(map(len, records))),
        )
        tokens = set(rng.sample(range(-3, 43), rng.randrange(1, 30)))
        min_overlap = rng.randint(1, len(tokens))
        expected = [
            (n, len(record & tokens))
            for n, record in enumerate(records)
            if len(record & tokens) >= min_overlap
        ]
        assert (
            list(zip(*index.occurring(np.array(sorted(tokens)), min_overlap)))
            == expected
        )


@pytest.mark.parametrize(
    ("join", "broadcast_bytes"),
    [
        (JaccardJoin(), "10m"),
        (JaccardJoin(4, 0.85, block_shingles=500), "-1"),
        (JaccardJoin(1, 0.3), "10m"),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, join, broadcast_bytes):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        assert collect_rows(join.groups(documents(spark, make_corpus()))) == sort_rows(
            brute_force_jaccard_join(make_corpus(), join)
        )


@pytest.mark.parametrize(
    ("join", "broadcast_bytes"),
    [
        (JaccardJoin(block_shingles=100), "10m"),
        (JaccardJoin(4, 0.85, block_shingles=200), "-1"),
    ],
)
def test_second_pass_finds_links_deferred_by_frequent_shingles(
    spark, monkeypatch, join, broadcast_bytes
):
    monkeypatch.setattr("tillhouse.llm.jaccard.FEW_BLOCKS", 1)
    expected = sort_rows(
        row[:3] for row in brute_force_jaccard_join(make_corpus(), join)
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        assert (
            collect_rows(
                join.groups(documents(spark, make_corpus()), count_links=False)
            )
            == expected
        )


def test_near_duplicates_spanning_many_blocks_probe_few_blocks_each(spark, monkeypatch):
    rng = Random(17)
    original_search = JaccardJoin._search
    probe_counts = []

    def search_spy(join, candidates, block_assignments, probes):
        probe_counts.append(probes.count())
        return original_search(join, candidates, block_assignments, probes)

    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    original = random_words(rng, 150)
    near_duplicates = [
        (n, " ".join(edited(rng, original, 1) + random_words(rng, 1)))
        for n in range(1000)
    ]
    assert collect_values(
        JaccardJoin(block_shingles=1500).deduplicated(
            documents(spark, near_duplicates)
        ),
        "doc_id",
    ) == [0]
    assert sum(probe_counts) < 8 * len(near_duplicates)


def test_threshold_is_inclusive_and_first_document_is_kept(spark):
    rows = [
        (2, "a b c d e"),
        (1, "a b c d"),
        (3, "f g h i j"),
        (4, "f g h i k"),
        (5, ""),
        (6, ""),
        (None, "A B C D"),
    ]
    deduplicated_df = JaccardJoin(shingle_words=1, threshold=0.8).deduplicated(
        documents(spark, rows)
    )
    assert collect_values(deduplicated_df, "doc_id") == [1, 3, 4, 5, 6]
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(documents(spark, [])).collect() == []
