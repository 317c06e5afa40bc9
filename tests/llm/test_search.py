"""Tests for top-k search against brute-force scoring of all pairs."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from tillhouse.llm.search import quantize_vectors, top_k
from tillhouse.operators.frames import create_literal_df


def make_sparse_df(spark, rows):
    df = create_literal_df(
        spark, rows, "id bigint, terms array<int>, weights array<bigint>"
    )
    return df.withColumns(
        {name: F.lit(0) for name in ("row", "column", "score", "rank")}
    )


@pytest.mark.parametrize("block_entries", [1 << 19, 40])
def test_top_k_matches_brute_force(spark, block_entries):
    rng = Random(9)
    vectors = {
        n: {term: rng.randint(-2, 2) for term in rng.sample(range(12), n % 6)}
        for n in range(-20, 130)
    }
    expected = []
    for query_id in (n for n in vectors if n % 5 == 0):
        scores = {
            n: sum(w * vectors[query_id].get(t, 0) for t, w in vectors[n].items())
            for n in vectors
            if n != query_id
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:7]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    vectors_df = make_sparse_df(
        spark,
        [(n, list(vector), list(vector.values())) for n, vector in vectors.items()],
    )
    assert (
        collect_rows(
            top_k(vectors_df.filter("id % 5 = 0"), vectors_df, 7, block_entries)
        )
        == expected
    )


def test_skips_incomplete_rows_and_ranks_duplicates_separately(spark):
    edge_cases = [
        (None, [0], [9]),
        (5, None, None),
        (6, [0], [None]),
        (7, [0, 1], [9]),
        (1, [0], [9]),
    ]
    candidates_df = make_sparse_df(
        spark, [*edge_cases, (2, [0], [3]), (2, [0], [3]), (3, [], []), (4, [0], [-1])]
    )
    queries_df = make_sparse_df(spark, [(1, [0], [2]), (None, [0], [2])])
    assert collect_rows(top_k(queries_df, candidates_df)) == [
        (1, 1, 2, 6),
        (1, 2, 2, 6),
        (1, 3, 3, 0),
        (1, 4, 4, -2),
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    df = make_sparse_df(spark, [(1, [0], [2])])
    empty_df = make_sparse_df(spark, [])
    assert (
        top_k(df, empty_df).collect()
        == top_k(empty_df, df).collect()
        == top_k(df, df).collect()
        == []
    )


def test_quantization_rounds_down_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, 0.0001, -0.0001]),
        (2, None),
        (3, [1.0, None]),
        (4, [float("nan")]),
        (5, [float("-inf")]),
    ]
    embeddings_df = create_literal_df(
        spark, [*rows, (6, []), (7, [3e38])], "vec_id bigint, embedding array<float>"
    )
    assert collect_rows(quantize_vectors(embeddings_df, 1024)) == [
        (1, [0, 2], [512, -1]),
        (6, [], []),
        (7, [0], [2**63 - 1]),
    ]
