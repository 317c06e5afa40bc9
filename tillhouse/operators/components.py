"""Connected components, using the alternating large-star and small-star algorithm of Kiveris et al. (2014).

Both steps need only each node's minimum neighbour, which is an aggregation, so neither a high-degree node
nor a large component is ever collected in a single task. Each iteration halves the length of a chain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Connect nodes that share a non-null value, with one edge per row to that value's minimum node."""
    non_null_df = df.filter(all_not_null(*value_cols)).select(node_col, *value_cols)
    node_bounds = non_null_df.groupBy(*value_cols).agg(
        F.min(node_col).alias("neighbour"), F.max(node_col).alias("largest")
    )
    return lookup(
        non_null_df, node_bounds.filter("neighbour < largest"), value_cols, "inner"
    ).select(F.col(node_col).alias("node"), "neighbour")


def label_components(
    df: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col``: the minimum node reachable from each row's ``node_col`` via ``edges`` (node, neighbour)."""
    roots = _contract_to_stars(edges).toDF(node_col, "_root")
    return lookup(df, roots, node_col).select(
        *df.columns, F.coalesce("_root", node_col).alias(label_col)
    )


def _contract_to_stars(input_edges: DataFrame) -> DataFrame:
    """Iterate until each non-root node has a single edge, to the minimum node of its component."""
    directed_edges = input_edges.select(
        F.greatest("node", "neighbour").alias("high"),
        F.least("node", "neighbour").alias("low"),
    )
    edges = materialize(directed_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _find_min_neighbours(edges, "low"), "low")
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _find_min_neighbours(edges, "high"), "high", "inner")
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "high").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND edges > 1").isEmpty()
