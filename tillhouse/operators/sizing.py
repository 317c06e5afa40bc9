"""Sizing heuristics for joins and aggregations: broadcast eligibility, hot key detection and partition counts."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.session import get_shuffle_partitions

TYPICAL_COMPRESSION_RATIO = 10
"""Files within the broadcast threshold are broadcast if their uncompressed size is at most this multiple of it."""

BYTES_PER_VALUE = 8
VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")

HOT_KEY_SAMPLE_FRACTION = 0.01
SALT_BUCKETS_PER_PARTITION = 4

ROWS_PER_TASK = 400_000
"""Target number of rows for a task to sort or count, which takes about 100 MB of memory."""

MAX_TASKS = 50_000
"""Task limit, unless the session has more shuffle partitions. Beyond it, tasks get more rows and may spill."""

UNSORTED_TASKS_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
UNSORTED_TASKS = 200
"""Spark skips the map-side sort for up to this many reducers. Above it, each mapper buffers and sorts its rows."""

ROWS_PER_SENDER = 1_000_000
"""Number of rows a mapper can sort with little memory. A single Parquet split may have ten times as many."""


def fits_broadcast(table: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate is far too high after a join, filter or aggregation, and far too low for files that
    compress well. So all but tiny tables are measured: that costs a pass over the small side, and may save
    a shuffle of the large one or keep a huge table out of every executor's memory.
    """
    threshold = _get_broadcast_threshold(table)
    if threshold < 0:
        return False
    estimate = _estimate_size_bytes(table)
    if estimate * TYPICAL_COMPRESSION_RATIO <= threshold:
        return True
    return _measure_size_bytes(table) <= (
        threshold * TYPICAL_COMPRESSION_RATIO if estimate <= threshold else threshold
    )


def is_estimated_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold, without scanning ``table``."""
    return _estimate_size_bytes(table) <= _get_broadcast_threshold(table)


def _get_broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_size_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _measure_size_bytes(table: DataFrame) -> int:
    row_bytes = F.lit(BYTES_PER_VALUE * (len(table.columns) + 1)).cast("bigint")
    for name, data_type in table.dtypes:
        if data_type.startswith(VARIABLE_WIDTH_TYPES):
            row_bytes += zero_if_null(F.octet_length(F.col(name).cast("string")))
    return table.agg(zero_if_null(F.sum(row_bytes))).first()[0]


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in ``df``, so that both sides of a join hash identically."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))


@dataclass(frozen=True)
class ShufflePlan:
    """Shuffle settings for a table: its ``hot`` keys (see ``find_hot_keys``) and the number of reduce ``tasks``.

    Tasks target ``ROWS_PER_TASK`` rows each. ``tasks`` is None if one per core is enough, which Spark handles
    by itself. Fewer, larger tasks are used when that saves more memory on the map side.
    """

    hot: dict[int, int] = field(default_factory=dict)
    tasks: int | None = None


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``key_hash`` of each key that would skew a shuffle partition to its number of salt buckets.

    A salt bucket holds a fixed fraction of an average partition, so the partition count bounds the result size.
    """
    return plan_shuffle(df, keys).hot


def plan_shuffle(df: DataFrame, keys: Sequence[str]) -> ShufflePlan:
    """Plan a shuffle of ``df`` from sampled key counts. Sampling affects only partitioning, never the results."""
    spark = df.sparkSession
    total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    hashes = df.select(
        key_hash(df, keys).alias("key_hash"), F.spark_partition_id().alias("sender")
    )
    groups = hashes.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).rollup("key_hash")
    top_groups = (
        groups.agg(F.count("*").alias("count"), F.max("sender"))
        .orderBy(F.desc("count"))
        .take(total_buckets + 1)
    )
    counts = {hash_value: count for hash_value, count, _ in top_groups}
    num_mappers = (
        max((partition_id for _, _, partition_id in top_groups), default=0) + 1
    )
    sample_size = counts.pop(None, 0)
    bucket_size = sample_size / total_buckets
    hot_keys = {
        hash_value: ceil(count / bucket_size)
        for hash_value, count in counts.items()
        if count > bucket_size
    }
    return ShufflePlan(
        hot_keys,
        _choose_reducer_count(
            spark, sample_size / HOT_KEY_SAMPLE_FRACTION, num_mappers
        ),
    )


def _choose_reducer_count(
    spark: SparkSession, num_rows: float, num_mappers: int
) -> int | None:
    """Choose the reducer count, or return None to leave it to Spark.

    With few, large mappers, the count is capped to bypass the map-side sort, provided that a reducer then gets
    at most half as many rows as a mapper.
    """
    sc = spark.sparkContext
    num_reducers = min(
        ceil(num_rows / ROWS_PER_TASK), max(MAX_TASKS, get_shuffle_partitions(spark))
    )
    bypass_threshold = int(
        sc.getConf().get(UNSORTED_TASKS_SETTING, str(UNSORTED_TASKS))
    )
    if num_reducers <= sc.defaultParallelism:
        return None
    return (
        min(num_reducers, bypass_threshold)
        if num_rows > num_mappers * ROWS_PER_SENDER
        and 2 * num_mappers <= bypass_threshold
        else num_reducers
    )
