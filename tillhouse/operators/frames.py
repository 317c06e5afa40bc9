"""Helpers for creating, combining and repartitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Frames = Mapping[str, DataFrame]
"""DataFrames keyed by table or model name."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    The union is built as a balanced tree rather than a chain, since Spark analyses both sides at every step.
    """
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Its size is known, and reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Cluster rows by ``column``, so that a write partitioned by it produces few, evenly sized files.

    Rebalancing splits skewed partitions across as many tasks as needed, and coalesces small ones.
    """
    return df.hint("rebalance", column)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, ahead of a compute-heavy step on a small input."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
