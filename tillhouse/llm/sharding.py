"""Assign documents to contiguous, size-balanced shards using a global prefix sum of bytes."""

from collections import Counter
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import KEY_TYPE, unwrap_documents, wrap_documents
from tillhouse.llm.workspace import workspace
from tillhouse.operators.frames import create_literal_df
from tillhouse.session import get_shuffle_partitions

QUANTILE_ACCURACY_PER_PARTITION = 20
DIGESTS, HIGHEST_DIGEST = 2**64, 2**63 - 1


def assign_shards(docs: DataFrame, shards: int, record_bytes: int = 16) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless position within the shard.

    A row's size is the UTF-8 byte length of its text plus ``record_bytes``. Rows are ordered by ``doc_id``, the
    cumulative size is split into equal ranges, and each row goes to the shard containing its midpoint. Each shard
    is therefore an id range within one maximum row size of its target, regardless of the input partitioning.

    Rows are range-partitioned by id, one range per shuffle partition. Each partition computes a local running sum
    and adds the totals of the preceding partitions, so rows are shuffled once, with only the columns used
    downstream. A skewed id, as null may be, is split further by text hash.

    A null or empty text has size ``record_bytes``. Null ids sort last, and duplicate rows each get a slot. Shards
    can be empty if there are too few rows or one row exceeds the target size. Existing columns with the same
    names as the three outputs are replaced, and empty input returns no rows.
    """
    if shards < 1 or record_bytes < 1:
        raise ValueError("shards and record_bytes must be at least 1")
    spark = docs.sparkSession
    size = F.octet_length("text").cast("bigint") + record_bytes
    rows = wrap_documents(docs).select("key", size.alias("size"), "row")

    with workspace(spark) as materialize:
        sizes = materialize(rows.drop("row"))
        bounds = _compute_range_bounds(sizes, get_shuffle_partitions(spark))
        partition = _count_bounds_below(F.col("key"), bounds)
        totals = sorted(
            sizes.groupBy(partition).agg(F.sum("size"), F.count("*")).collect()
        )
        bytes_before = list(accumulate((size for _, size, _ in totals), initial=0))
        rows_before = list(accumulate((count for _, _, count in totals), initial=0))
        offsets = [
            (partition_id, bytes_before[i], rows_before[i])
            for i, (partition_id, _, _) in enumerate(totals)
        ]
        offsets = create_literal_df(
            spark, offsets, "partition int, bytes_before bigint, rows_before bigint"
        )

        def partition_and_rank(df: DataFrame) -> DataFrame:
            partitioned = df.withColumn("partition", partition).repartitionById(
                len(bounds) + 1, "partition"
            )
            return _with_shard_and_rank(
                partitioned.join(F.broadcast(offsets), "partition"),
                shards,
                bytes_before[-1],
            )

        first_ranks = (
            partition_and_rank(sizes).groupBy("shard").agg(F.min("rank")).collect()
        )

    ranked = partition_and_rank(rows).join(
        F.broadcast(
            create_literal_df(spark, first_ranks, "shard int, first_rank bigint")
        ),
        "shard",
    )
    return unwrap_documents(
        ranked,
        size=F.col("size"),
        shard=F.col("shard"),
        slot=F.col("rank") - F.col("first_rank"),
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    assign_shards(docs, shards).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _array_literal(literals: Iterable[float | str], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.expr(f"array({', '.join(map(str, literals))})").cast(
        f"array<{element_type}>"
    )


def _compute_range_bounds(sizes: DataFrame, n_partitions: int) -> list[tuple[int, int]]:
    """Return boundary keys for roughly even range partitions. They affect a row's partition, never its shard."""
    percentages = _array_literal(
        [i / n_partitions for i in range(1, n_partitions + 1)], "double"
    )
    quantiles = F.percentile_approx(
        "key.id", percentages, QUANTILE_ACCURACY_PER_PARTITION * n_partitions
    )
    ranges_per_id = Counter(sizes.agg(quantiles).first()[0])
    upper_bounds = [
        (doc_id, HIGHEST_DIGEST - i * DIGESTS // n_ranges)
        for doc_id, n_ranges in ranges_per_id.items()
        for i in range(n_ranges)
    ]
    return sorted(upper_bounds)[:-1]


def _count_bounds_below(value: Column, bounds: list[tuple[int, int]]) -> Column:
    """Count the sorted ``bounds`` that are less than ``value``, using binary search."""
    bounds_array = _array_literal(
        (f"struct({doc_id}L, {digest}L)" for doc_id, digest in bounds), KEY_TYPE
    )
    steps = _array_literal(
        [1 << power for power in range(len(bounds).bit_length(), -1, -1)], "int"
    )

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, acc + step - 1) < value, acc + step
        ).otherwise(acc)

    return F.aggregate(steps, F.lit(0), advance)


def _with_shard_and_rank(df: DataFrame, shards: int, total_bytes: int) -> DataFrame:
    window = Window.partitionBy("partition").orderBy("key", "size")
    end_offset = F.col("bytes_before") + F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rank = F.col("rows_before") + F.row_number().over(window)
    ranked = df.withColumns(
        {
            "twice_middle": (2 * end_offset - F.col("size")).cast("decimal(20, 0)"),
            "rank": rank,
        }
    )
    return ranked.withColumn(
        "shard", F.expr(f"int(twice_middle * {shards} div {2 * max(total_bytes, 1)})")
    )
