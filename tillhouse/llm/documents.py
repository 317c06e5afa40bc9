"""Shared helpers for document operators: document keys, annotation joins and Arrow UDFs over text."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.memory import limit_arrow_batch_size, release_memory_after
from tillhouse.llm.words import iter_batch_slices
from tillhouse.operators.sieve import MAX_SIEVE_WORDS, split_by_bloom_filter

MAX_DOC_ID = 2**63 - 1
KEY_TYPE = "struct<id: bigint, digest: bigint>"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a non-null key that identifies and orders documents, even when IDs are null or duplicated."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("digest"))


def doc_id_of(key_col: str) -> Column:
    """Extract ``doc_id`` from a document key column."""
    return F.nullif(F.col(f"{key_col}.id"), F.lit(MAX_DOC_ID))


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text``, nesting the input in a ``row`` struct to avoid column name collisions."""
    return docs.select(
        document_key().alias("key"),
        text_or_empty().alias("text"),
        F.struct("*").alias("row"),
    )


def unwrap_documents(docs: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_documents`` and add ``outputs``, replacing columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in docs.schema["row"].dataType.names
    }
    columns.update({name: value.alias(name) for name, value in outputs.items()})
    return docs.select(*columns.values())


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents (left, inner or anti) to materialized ``annotations`` with at most one row per ``key``.

    Most documents have no annotation, so a Bloom filter on the annotation keys lets them bypass the shuffle.
    The filter is broadcast and therefore capped at ``MAX_SIEVE_WORDS`` 64-bit words. Far more annotations than
    that saturate it, which only sends more documents through the join.
    """
    candidates, unmatched = split_by_bloom_filter(
        docs, annotations, ["key"], MAX_SIEVE_WORDS
    )
    joined = candidates.join(annotations.hint("shuffle_hash"), "key", how)
    if how == "inner":
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def apply_text_udf(
    func_factory: Callable[[], Callable[..., pa.Array]],
    return_type: pa.DataType,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply an Arrow function to ``text`` and ``extra_cols`` in batch slices of bounded text size.

    ``func_factory`` is called once per non-empty task and returns the function to apply to the Arrow arrays.
    """
    limit_arrow_batch_size(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            for batch_slice in iter_batch_slices(batch.field("text")):
                yield func(*batch[batch_slice].flatten())

    @F.arrow_udf(from_arrow_type(return_type))
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(process_batches(batches))

    inputs = F.struct(
        text.alias("text"),
        *(col.alias(f"input_{n}") for n, col in enumerate(extra_cols)),
    )
    # Mark the UDF nondeterministic so Spark doesn't evaluate it again in a filter on its result.
    return text_udf.asNondeterministic()(inputs)
