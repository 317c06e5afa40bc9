"""Verify that task count, not task size, grows with the input wherever tasks buffer rows in memory."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_rows, sale, table
from tillhouse.operators.lookup import star_join
from tillhouse.operators.sizing import plan_shuffle
from tillhouse.quality.kinds import unique

TASK_ROWS = 1000
UNSORTED_TASKS = 200


@pytest.fixture
def many(spark, no_broadcast, monkeypatch) -> int:
    """Return a row count large enough to fill several tasks per core."""
    monkeypatch.setattr(
        "tillhouse.operators.sizing.ROWS_PER_TASK", TASK_ROWS, raising=False
    )
    return 4 * TASK_ROWS * max(spark.sparkContext.defaultParallelism, 8)


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def first_shuffle_or_hash_step(df: DataFrame) -> str:
    """Return whichever physical operator executes first: Exchange or HashAggregate."""
    return re.findall(r"\bExchange|HashAggregate", get_physical_plan(df))[-1]


@pytest.mark.parametrize("times", [1, 3])
def test_unique_check_partition_size_stays_bounded_as_input_grows(spark, many, times):
    df = spark.range(times * many, numPartitions=2).selectExpr(
        "xxhash64(id DIV 2) AS key"
    )
    duplicates_df = unique(df, "key", {})
    assert first_shuffle_or_hash_step(duplicates_df) == "Exchange"
    assert max_partition_rows(duplicates_df) < TASK_ROWS
    assert collect_rows(duplicates_df) == collect_rows(df.groupBy("key").count())


def test_hot_key_is_aggregated_before_shuffle_and_counted_exactly(spark, many):
    key_expr = "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN NULL WHEN 2 THEN string(id DIV 12) ELSE string(-id) END"
    df = spark.range(2 * many).selectExpr(f"struct({key_expr} AS key) AS sale")
    duplicates_df = unique(df, "sale.key", {})
    assert re.search(
        "REPARTITION_BY_NUM.*partial_count", get_physical_plan(duplicates_df), re.DOTALL
    )
    assert collect_rows(duplicates_df) == collect_rows(
        df.groupBy("sale.key").count().filter("count > 1 AND key IS NOT NULL")
    )


@pytest.mark.parametrize(
    "key", ["id DIV 2", "CASE id % 20 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id DIV 2 END"]
)
def test_star_join_with_large_dimension_keeps_partitions_small(spark, many, key):
    fact_df = spark.range(many, numPartitions=16).selectExpr(f"{key} AS key", "id")
    dimension_df = spark.range(many // 4).selectExpr(
        "IF(id = 8, 9, id) AS key", "-id AS tag"
    )
    joined_df = star_join(fact_df, {"key": dimension_df})
    assert max_partition_rows(joined_df) < many / 6
    assert collect_rows(joined_df) == collect_rows(
        fact_df.join(dimension_df, "key", "left")
    )


@pytest.fixture
def very_many(many, monkeypatch) -> int:
    """Return a row count that needs more partitions than the bypass-merge threshold, above which shuffles sort."""
    monkeypatch.setattr(
        "tillhouse.operators.sizing.ROWS_PER_SENDER", TASK_ROWS, raising=False
    )
    return many + UNSORTED_TASKS * TASK_ROWS


def get_repartition_counts(df: DataFrame) -> list[int]:
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


def test_unique_check_uses_bypass_merge_shuffle_for_few_large_splits(spark, very_many):
    duplicates_df = unique(
        spark.range(very_many, numPartitions=2).selectExpr("IF(id = 8, 9, id) AS key"),
        "key",
        {},
    )
    assert get_repartition_counts(duplicates_df) == [UNSORTED_TASKS]
    assert collect_rows(duplicates_df) == [(9, 2)]


def test_star_join_uses_bypass_merge_shuffle_for_few_large_splits(spark, very_many):
    fact_df = spark.range(very_many, numPartitions=2).selectExpr(
        "IF(id % 9 = 0, 7, nullif(id DIV 2, 3)) AS key", "id"
    )
    dimension_df = spark.range(very_many // 4).selectExpr(
        "IF(id = 8, 9, id) AS key", "-id AS tag"
    )
    joined_df = star_join(fact_df, {"key": dimension_df})
    assert get_repartition_counts(joined_df) == [UNSORTED_TASKS]
    assert collect_rows(joined_df) == collect_rows(
        fact_df.join(dimension_df, "key", "left")
    )


def test_task_count_scales_with_row_count_for_many_splits(spark, very_many):
    assert (
        plan_shuffle(spark.range(2 * very_many, numPartitions=150), ["id"]).tasks
        > 2 * UNSORTED_TASKS
    )
