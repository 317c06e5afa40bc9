"""Column profiling: null counts, cardinality, and counts of blank or padded strings."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.operators.frames import Frames, create_literal_df, union_all

COUNT_METRICS = ("row_count", "null_count", "distinct_count")
TEXT_COUNT_METRICS = ("blank_count", "padded_count")


def profile_tables(tables: Frames) -> DataFrame:
    """Return one row of metrics per table column. The last three metrics are null for non-string columns.

    Each column is read separately and aggregated to value counts, from which all metrics are derived.
    Columns of the same data type share that aggregation across tables.
    """
    columns = [
        (table, name, data_type)
        for table, df in tables.items()
        for name, data_type in df.dtypes
    ]
    dfs_by_type = defaultdict(list)
    for index, (table, name, data_type) in enumerate(columns):
        dfs_by_type[data_type].append(
            tables[table].select(
                F.lit(index).alias("number"), F.col(name).alias("value")
            )
        )
    metrics = union_all(
        _compute_column_metrics(union_all(dfs), data_type)
        for data_type, dfs in dfs_by_type.items()
    )
    column_metadata = create_literal_df(
        metrics.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "number int, table_name string, column_name string, data_type string",
    )
    return column_metadata.join(metrics, "number", "left").select(
        "table_name",
        "column_name",
        *(zero_if_null(name).alias(name) for name in COUNT_METRICS),
        *(
            F.when(F.col("data_type") == "string", zero_if_null(name)).alias(name)
            for name in TEXT_COUNT_METRICS
        ),
        "max_length",
    )


def _compute_column_metrics(values: DataFrame, data_type: str) -> DataFrame:
    frequency = F.col("count")
    text = F.col("value") if data_type == "string" else F.lit(None).cast("string")
    is_blank = F.trim(text) == ""
    return (
        values.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(F.isnull("value"), frequency)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum(F.when(is_blank, frequency)).alias("blank_count"),
            F.sum(F.when(~is_blank & (F.trim(text) != text), frequency)).alias(
                "padded_count"
            ),
            F.max(F.length(text)).alias("max_length"),
        )
    )
