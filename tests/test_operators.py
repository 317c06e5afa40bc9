"""Tests for the generic operators against brute-force results on random, heavily skewed data."""

from collections import Counter
from itertools import combinations, islice
from random import Random
from string import ascii_lowercase

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_rows
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.components import label_components, build_edges_by_shared_value
from tillhouse.operators.cubes import count_distinct_in_cube
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.itemsets import (
    ITEMS_PER_CHUNK,
    collect_baskets,
    count_candidate_itemsets,
    find_frequent_itemsets,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.similar_text import find_candidate_pairs, find_similar_pairs
from tillhouse.operators.sizing import fits_broadcast, find_hot_keys
from tillhouse.session import setting
from tillhouse.storage.scratch import materialize


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE shuffle partition coalescing to mimic a large dataset."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key_expr = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END")
    return spark.range(num_rows, numPartitions=16).withColumn("key", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, how):
    skewed_df = make_skewed_df(spark, 6000)
    int_key_lookup_df = create_literal_df(
        spark,
        [(7, "a"), (7, "b"), (None, "c"), (2, "d"), (5000, "e")],
        "key int, tag string",
    )
    joined_df = lookup(skewed_df, int_key_lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(
        skewed_df.join(int_key_lookup_df, "key", how)
    )


def test_lookup_spreads_hot_key_across_partitions(spark, no_broadcast, uncoalesced):
    joined_df = lookup(
        make_skewed_df(spark, 90_000),
        spark.range(1000).selectExpr("id AS key", "-id AS tag"),
        "key",
    )
    partition_stats_df = (
        joined_df.filter("tag = -7")
        .groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
    )
    max_partition_rows, total_rows = partition_stats_df.first()
    assert total_rows > 30_000 and max_partition_rows < total_rows / 2


def test_hot_key_count_stays_small_regardless_of_cardinality(spark):
    assert len(find_hot_keys(make_skewed_df(spark, 300_000), ["key"])) == 2
    assert find_hot_keys(spark.range(300_000), ["id"]) == {}


def test_fits_broadcast_uses_actual_data_size(spark):
    large_df = spark.range(5_000_000)
    assert not fits_broadcast(large_df)
    assert fits_broadcast(large_df.filter("id % 1000 = 0"))
    assert not fits_broadcast(
        large_df.filter("id % 1000 = 0").withColumn("text", F.repeat(F.lit("x"), 5000))
    )


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark):
    lookup_df = materialize(
        spark.range(500_000).withColumn("text", F.repeat(F.lit("x"), 400))
    )
    df = spark.range(10_000_000)
    assert "BroadcastHashJoin" in get_physical_plan(df.join(lookup_df, "id", "left"))
    assert "BroadcastHashJoin" not in get_physical_plan(lookup(df, lookup_df, "id"))


def test_as_of_join_finds_effective_version_in_short_and_long_histories(spark):
    rng = Random(1)
    start_times = {
        1: [None, *rng.sample(range(1000), 600)],
        2: rng.sample(range(500, 1000), 200),
        3: [None],
        4: [400],
    }
    versions = [
        (key, valid_from, f"{key}@{valid_from}")
        for key, times in start_times.items()
        for valid_from in times
    ]
    events = [
        (key, event_time)
        for key in (None, 1, 2, 3, 4, 5)
        for event_time in (None, *range(-1, 1002, 3))
    ]

    def get_expected_label(key, event_time):
        candidates = [
            valid_from
            for valid_from in start_times.get(key, [])
            if event_time is not None
            and (valid_from is None or valid_from <= event_time)
        ]
        return (
            f"{key}@{max(candidates, key=lambda valid_from: -2 if valid_from is None else valid_from)}"
            if candidates
            else None
        )

    joined_df = as_of_join(
        create_literal_df(spark, events, "key int, at int"),
        create_literal_df(
            spark, [*versions, (None, 0, "no key")], "key int, since int, label string"
        ),
        "key",
        at="at",
        since="since",
    )
    assert Counter(collect_rows(joined_df, "key", "at", "label")) == Counter(
        (*event, get_expected_label(*event)) for event in events
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = Random(2).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 500)),
        (5, 5),
        (-1, 6),
        (6, -1),
    ]
    expected = {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys([999, *range(300, 500)], 300),
        5: 5,
        6: -1,
        -1: -1,
        8: 8,
    }
    nodes_df = create_literal_df(spark, [(node,) for node in expected], "id bigint")
    labelled_df = label_components(
        nodes_df,
        "id",
        create_literal_df(spark, edges, "node bigint, neighbour bigint"),
        "root",
    )
    assert collect_rows(labelled_df) == sorted(expected.items())


def test_shared_value_produces_one_edge_per_row(spark):
    df = spark.range(1000).withColumn(
        "value", F.expr("CASE WHEN id < 900 THEN 0 WHEN id < 950 THEN id END")
    )
    assert collect_rows(build_edges_by_shared_value(df, "id", ["value"])) == [
        (node, 0) for node in range(900)
    ]


def test_frequent_itemsets_match_brute_force_including_large_baskets(spark):
    rng = Random(3)
    baskets = [rng.sample(range(12), rng.randint(1, 5)) for _ in range(150)]
    baskets += [
        rng.sample(range(200), 2 * ITEMS_PER_CHUNK + extra) for extra in (0, 1, 9)
    ]
    line_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = create_literal_df(
        spark,
        [*line_items, *line_items[:40], (None, 1), (0, None)],
        "basket int, item int",
    )
    for size, itemsets_df in enumerate(
        islice(find_frequent_itemsets(collect_baskets(df, "basket", "item"), 3), 3),
        start=1,
    ):
        support_counts = Counter(
            itemset
            for items in baskets
            for itemset in combinations(sorted(items), size)
        )
        assert collect_rows(itemsets_df) == sorted(
            (*itemset, count) for itemset, count in support_counts.items() if count >= 3
        )


def test_candidate_itemsets_with_infrequent_parents_are_pruned(spark):
    line_items = [
        (basket_id, item)
        for basket_id in range(20)
        for item in (1, 2, 3, 10 + basket_id % 10, 100 + basket_id)
    ]
    baskets_df = collect_baskets(
        create_literal_df(spark, line_items, "basket int, item int"), "basket", "item"
    )
    assert [
        candidates_df.count()
        for candidates_df in islice(count_candidate_itemsets(baskets_df, 3), 4)
    ] == [33, 3, 1, 0]


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_totals_match_window_function(spark, uncoalesced, within):
    df = make_skewed_df(spark, 3000).withColumn("amount", F.col("id") % 11 - 3)
    window = Window.partitionBy(*within)
    preceding_sum = F.sum("amount").over(window.orderBy(F.desc("id"))) - F.col("amount")
    expected_df = df.select("*", preceding_sum, F.sum("amount").over(window))
    assert collect_rows(
        with_running_totals(df, within, [F.desc("id")], sum=F.col("amount"))
    ) == collect_rows(expected_df)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def test_similar_pairs_match_brute_force_in_large_and_small_blocks(spark):
    rng, alphabet = Random(4), "abcé😀 "

    def add_typo(word: str) -> str:
        position = rng.randint(0, len(word))
        return (
            word[:position]
            + rng.choice(["", *alphabet])
            + word[position + rng.randint(0, 1) :]
        )

    words = set()
    for length in (1, 2, 3, 4, 5, 6, 7, 9, 12, 13, 17, 24, 25, 26, 30, 80):
        word = "".join(rng.choices(alphabet, k=length))
        words |= {
            word,
            *(add_typo(word) for _ in range(6)),
            *(add_typo(add_typo(word)) for _ in range(16)),
        }
    blocks = {1: sorted(words), 2: sorted(words)[:10], 3: ["alone"]}
    df = create_literal_df(
        spark,
        [(block, word) for block in blocks for word in blocks[block]],
        "block int, word string",
    )
    similar_pairs_df = find_similar_pairs(df, ["block"], "word")
    all_pairs = (
        (block, a, b) for block in blocks for a, b in combinations(blocks[block], 2)
    )
    scored_pairs = {
        (block, a, b, edit_distance(a, b))
        for block, a, b in all_pairs
        if abs(len(a) - len(b)) <= 2
    }
    actual = collect_rows(
        similar_pairs_df,
        "a.block",
        "least(a.word, b.word)",
        "greatest(a.word, b.word)",
        "distance",
    )
    assert actual == sorted(pair for pair in scored_pairs if pair[-1] <= 2)


@pytest.mark.parametrize(
    ("surname", "people"), [("lindqvist", 4000), ("lindqvist-berg van der molen", 600)]
)
def test_avoids_all_pairs_comparison_for_short_first_names_with_shared_surname(
    spark, surname, people
):
    rng = Random(5)
    first_names = sorted(
        {"".join(rng.choices(ascii_lowercase, k=5)) for _ in range(people)}
    )
    df = create_literal_df(
        spark,
        [(1, f"{name} {surname}") for name in first_names],
        "block int, word string",
    )
    assert (
        find_candidate_pairs(df, ["block"], "word").count() < len(first_names) ** 2 / 50
    )
    all_pairs_sql = "FROM unnest($1) a(x), unnest($1) b(y) SELECT x, y, levenshtein(x, y) AS n WHERE x > y AND n <= 2"
    expected = sorted(duckdb.execute(all_pairs_sql, [first_names]).fetchall())
    assert (
        collect_rows(
            find_similar_pairs(df, ["block"], "word"),
            "left(a.word, 5)",
            "left(b.word, 5)",
            "distance",
        )
        == expected
    )


@pytest.mark.parametrize("members", [7, 131])
def test_distinct_counts_match_builtin_cube(spark, members):
    df = make_skewed_df(spark, 4000).selectExpr(
        "key",
        "string(id DIV 9) AS tag",
        "nullif(id % 4, 0) AS a",
        f"string(nullif(id % {members}, 1)) AS b",
    )
    expected_df = df.cube("a", "b").agg(
        F.grouping_id(), F.count_distinct("key"), F.count_distinct("tag")
    )
    actual_df = count_distinct_in_cube(
        df, ["a", "b"], list(map(str, range(members))), keys="key", tags="tag"
    )
    assert collect_rows(actual_df) == collect_rows(expected_df)
