"""Exact top-k inner product search using term-at-a-time scoring over an inverted index."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.words import lengths_to_offsets


def quantize_vectors(
    vectors: DataFrame,
    scale: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors to sparse rows of ``id``, ``terms`` and ``weights`` (non-zero ``floor(scale * x)``).

    Integer weights make scores, and therefore ties, independent of summation order. Null vectors and vectors
    with a null or non-finite component are dropped. Weights are clamped to the 64-bit range.
    """

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    def to_entry(value: Column, term: Column) -> Column:
        return F.struct(term.alias("term"), F.floor(value * scale).alias("weight"))

    values = F.col(vector_col).cast("array<double>")
    entries = F.filter(
        F.transform(values, to_entry), lambda entry: entry["weight"] != 0
    )
    sparse = vectors.filter(F.forall(values, is_finite)).select(
        F.col(id_col).alias("id"), entries.alias("entries")
    )
    return sparse.select(
        "id",
        F.col("entries.term").alias("terms"),
        F.col("entries.weight").alias("weights"),
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_entries: int = 1 << 19
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, 1-based ``rank``, ``id``, ``score``.

    Both inputs are sparse rows of integer ``id``, ``terms`` and ``weights``. Every candidate is scored except those
    with the query's own id. Both inputs are hash-partitioned into blocks of about ``block_entries`` weights. Each
    pair of blocks is a bounded unit of work that produces a local top ``k``, and the local results are then merged.

    Ties go to the smaller id. A candidate with no shared terms scores 0 and is still ranked, so a query has fewer
    than ``k`` results only if there are fewer candidates. Scores wrap around on 64-bit overflow. Rows containing
    any null, or with different numbers of terms and weights, are dropped. Duplicate candidates are ranked
    separately, and queries with the same id share one ranking. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    query_blocks = _count_blocks(queries, block_entries)
    candidate_blocks = _count_blocks(candidates, block_entries)

    def assign_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id", "weights"), F.lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    query_rows = queries.withColumns(
        {
            "row": assign_block(query_blocks),
            "column": explode_blocks(candidate_blocks),
            "asks": F.lit(True),
        }
    )
    candidate_rows = candidates.withColumns(
        {
            "row": explode_blocks(query_blocks),
            "column": assign_block(candidate_blocks),
            "asks": F.lit(False),
        }
    )
    cells = query_rows.unionByName(candidate_rows).groupBy("row", "column")
    local_top_k = cells.applyInArrow(
        lambda cell: _search_cell(cell, k), "query_id bigint, id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("terms").cast("array<bigint>").alias("terms"),
        F.col("weights").cast("array<bigint>").alias("weights"),
    )
    has_no_nulls = ~F.exists(F.concat("terms", "weights"), lambda value: value.isNull())
    return typed.filter(
        F.isnotnull("id") & (F.size("terms") == F.size("weights")) & has_no_nulls
    )


def _count_blocks(df: DataFrame, block_entries: int) -> int:
    return (df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0) // block_entries + 1


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of entries per row and the flattened terms and weights."""
    terms = vectors["terms"].combine_chunks()
    weights = vectors["weights"].combine_chunks()
    return (
        terms.value_lengths().to_numpy(),
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )


class Postings:
    """Inverted index over a block of candidates, mapping each term to the rows that contain it and their weights."""

    def __init__(self, candidates: pa.Table):
        sizes, terms, weights = _entries(candidates)
        order = np.argsort(terms, kind="stable")
        self._n_rows = len(sizes)
        self._terms = terms[order]
        self._weights = weights[order]
        self._rows = np.repeat(np.arange(len(sizes)), sizes)[order]

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score every row against one query by scatter-adding each term's posting list into a dense array."""
        scores = np.zeros(self._n_rows, np.int64)
        starts = np.searchsorted(self._terms, terms)
        ends = np.searchsorted(self._terms, terms, "right")
        for start, end, weight in zip(
            starts.tolist(), ends.tolist(), weights, strict=True
        ):
            np.add.at(scores, self._rows[start:end], weight * self._weights[start:end])
        return scores


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the top ``k`` scores using ``np.partition``. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > kth_score)
    return np.append(above, np.flatnonzero(scores == kth_score)[: k - len(above)])


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    is_query = cell["asks"].to_numpy()
    queries = cell.filter(is_query)
    candidates = cell.filter(~is_query).sort_by("id")
    postings = Postings(candidates)
    ids = candidates["id"].to_numpy()
    sizes, terms, weights = _entries(queries)
    bounds = lengths_to_offsets(sizes)
    results = [np.empty((3, 0), np.int64)]
    for query_id, start, end in zip(
        queries["id"].to_pylist(), bounds[:-1], bounds[1:], strict=True
    ):
        scores = postings.scores(terms[start:end], weights[start:end])
        eligible_idx = np.flatnonzero(ids != query_id)
        top_idx = eligible_idx[highest(scores[eligible_idx], k)]
        results.append(
            np.stack([np.full(len(top_idx), query_id), ids[top_idx], scores[top_idx]])
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])
