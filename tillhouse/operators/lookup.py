"""Lookup joins: broadcast the lookup table if it is small enough, otherwise use a salted shuffle join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import rebalance_by, create_literal_df
from tillhouse.operators.sizing import (
    ShufflePlan,
    fits_broadcast,
    find_hot_keys,
    key_hash,
    plan_shuffle,
)

STREAM_SALT_BUCKETS = 32


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform ``rows.join(table, on, how)`` as a left, inner, semi or anti join, handling key skew in ``rows``.

    ``where`` is an additional join condition. ``keys_like`` is a cheaper DataFrame with the same join keys as
    ``rows``, used in its place to detect hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return _join(rows, F.broadcast(table), keys, how, where)
    return shuffled_lookup(rows, table, keys, how, where, keys_like)


def shuffled_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "left",
    where: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``lookup`` against a table known to be large, skipping the scan that would measure its size."""
    hot_keys = (
        {}
        if rows.isStreaming
        else find_hot_keys(rows if keys_like is None else keys_like, keys)
    )
    return _salted_join(rows, table, keys, how, where, ShufflePlan(hot_keys))


def star_join(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], cluster_by: str | None = None
) -> DataFrame:
    """Left-join ``facts`` to each of ``dimensions``, a mapping from join key to dimension table.

    If ``cluster_by`` names a fact column, the result is rebalanced for a write partitioned by it. All shuffles
    run before the broadcast joins, so the columns of broadcast dimensions are never shuffled. A shuffle join
    sorts the facts, so its partition count scales with their size.
    """
    broadcast_keys = [
        key for key, dimension in dimensions.items() if fits_broadcast(dimension)
    ]
    joined_df = facts
    for key, dimension in dimensions.items():
        if key not in broadcast_keys:
            plan = ShufflePlan() if facts.isStreaming else plan_shuffle(facts, [key])
            joined_df = _salted_join(joined_df, dimension, [key], "left", None, plan)
    if cluster_by:
        joined_df = rebalance_by(joined_df, cluster_by)
    for key in broadcast_keys:
        joined_df = joined_df.join(F.broadcast(dimensions[key]), key, "left")
    return joined_df


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    where: Column | None,
    plan: ShufflePlan,
) -> DataFrame:
    """Join with each hot key spread across salt buckets, replicating the matching ``table`` rows to every bucket.

    A stream's hot keys can't be known in advance, so all of its keys are salted.
    """
    hot_keys = plan.hot
    default_buckets = STREAM_SALT_BUCKETS if rows.isStreaming else 1

    def sort_merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return _join(
            left.repartition(plan.tasks, *on) if plan.tasks else left,
            right.hint("merge"),
            on,
            how,
            where,
        )

    if not hot_keys and default_buckets == 1:
        return sort_merge_join(rows, table, keys)
    hot_keys_df = F.broadcast(
        create_literal_df(
            rows.sparkSession, hot_keys.items(), "_key_hash bigint, _pieces int"
        )
    )
    is_hot = key_hash(rows, keys) == F.col("_key_hash")
    num_buckets = F.coalesce("_pieces", F.lit(default_buckets))
    # Salt by input partition id: it spreads even identical rows, and is deterministic across task retries.
    salted_df = rows.join(hot_keys_df, is_hot, "left").select(
        *rows.columns, (F.spark_partition_id() % num_buckets).alias("_salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    replicated_df = table.join(hot_keys_df, is_hot, "left").select(
        *table.columns, all_salts.alias("_salt")
    )
    return sort_merge_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return rows.join(table, keys, how)
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        *(F.col(key) == F.col(right_key) for key, right_key in right_keys.items()),
        where,
    ]
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
