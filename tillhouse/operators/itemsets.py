"""Level-wise (Apriori-style) frequent itemset mining over baskets.

An itemset is a candidate only if both of its parents are frequent: the subset without its last item, and the one
without its second-to-last item. Each task pre-aggregates its counts, so shuffle size scales with the number of
distinct itemsets rather than the number of baskets. FP-growth would instead collect all baskets of a popular item
into one tree in a single task.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import search_floor, all_not_null
from tillhouse.operators.frames import repartition_across_cores
from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize

ITEMS_PER_CHUNK = 32


def collect_baskets(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Materialize one row per non-null basket, with its distinct non-null ``items`` in ascending order.

    A basket's size is bounded by the number of distinct items, regardless of how many input rows it has.
    """
    baskets = df.filter(all_not_null(basket_col, item_col)).groupBy(basket_col)
    return materialize(
        baskets.agg(F.sort_array(F.collect_set(item_col)).alias("items")).select(
            "items"
        )
    )


def item_columns(size: int) -> list[str]:
    """Return the names of the columns that hold an itemset's items, in ascending order."""
    return [f"item_{position}" for position in range(1, size + 1)]


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> Iterator[DataFrame]:
    """For sizes 1, 2, 3, ..., yield the itemsets whose support count, ``baskets``, is at least ``min_baskets``."""
    for size, candidate_counts in enumerate(
        count_candidate_itemsets(baskets, min_baskets), start=1
    ):
        items = [*(F.col("prefix")[i] for i in range(size - 1)), F.col("item")]
        frequent_itemsets = candidate_counts.filter(F.col("baskets") >= min_baskets)
        yield frequent_itemsets.select(*items, "baskets").toDF(
            *item_columns(size), "baskets"
        )


def count_candidate_itemsets(
    baskets: DataFrame, min_baskets: int
) -> Iterator[DataFrame]:
    """Yield the candidate itemsets of each size as ``prefix``, last ``item`` and support count ``baskets``.

    Between levels, a basket is represented as branches: a frequent ``prefix`` that it contains, and the
    subsequent ``items`` that can still extend that prefix.
    """
    branches = baskets.select(F.slice("items", 1, 0).alias("prefix"), "items")
    for size in count(1):
        candidates = branches.select(
            "prefix", F.explode("items").alias("item")
        ).groupBy("prefix", "item")
        candidate_counts = materialize(candidates.agg(F.count("*").alias("baskets")))
        yield candidate_counts
        pruned_branches = _prune_branches(
            branches, candidate_counts.filter(F.col("baskets") >= min_baskets)
        )
        if size == 1:
            branches = _expand_branches(
                _split_large_baskets(pruned_branches), F.lit(ITEMS_PER_CHUNK)
            )
        else:
            branches = _expand_branches(pruned_branches, F.size("items"))


def _prune_branches(branches: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep only the frequent extensions of each prefix, and materialize the branches with at least two left."""
    extensions = frequent_itemsets.groupBy("prefix").agg(
        F.sort_array(F.collect_list("item")).alias("followers")
    )
    frequent_items = F.filter(
        "items", lambda item: search_floor(F.col("followers"), item) == item
    )
    joined_df = lookup(
        branches.filter("size(items) > 1"),
        extensions.filter("size(followers) > 1"),
        "prefix",
        "inner",
    )
    # The generator blocks predicate pushdown, so the array filter is evaluated only once.
    return materialize(
        joined_df.select(
            "prefix", F.explode(F.array(frequent_items)).alias("items")
        ).filter("size(items) > 1")
    )


def _split_large_baskets(branches: DataFrame) -> DataFrame:
    """Split large baskets into suffixes, one per chunk of starting items, to spread their expansion across tasks."""
    size = F.size("items")
    suffixes = (
        branches.filter(size > ITEMS_PER_CHUNK)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), size, F.lit(ITEMS_PER_CHUNK)))
        )
        .select("prefix", F.slice("items", "start", size).alias("items"))
    )
    return branches.filter(size <= ITEMS_PER_CHUNK).union(
        repartition_across_cores(suffixes)
    )


def _expand_branches(branches: DataFrame, num_items: Column) -> DataFrame:
    """Emit a branch for each of the first ``num_items`` items: the prefix plus that item, and the items after it."""
    return branches.select(
        "*", F.posexplode(F.slice("items", 1, num_items)).alias("skipped", "item")
    ).selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(items, skipped + 2, size(items)) AS items",
    )
