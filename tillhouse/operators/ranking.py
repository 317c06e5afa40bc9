"""Running totals and ranks over groups too large for a window function to process in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, zero_if_null, sum_columns
from tillhouse.operators.frames import union_all
from tillhouse.storage.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    **measures: Column,
) -> DataFrame:
    """Add each measure's sum over the group's preceding rows (``<name>_before``) and all rows (``<name>_total``).

    ``order_cols`` must be unique within a group, so aggregate ties first. The rows are range-partitioned into
    evenly sized partitions. Each computes its own running sum and adds the subtotals of the preceding ranges.
    """
    range_key = F.struct(*group_cols, F.spark_partition_id().alias("_range"))
    measure_cols = {f"_{name}": measure for name, measure in measures.items()}
    # Every job resamples the range boundaries, so both passes below must read the same checkpointed partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumns(
            {"_piece": range_key, **measure_cols}
        )
    )

    group_window = Window.partitionBy(*(f"_piece.{name}" for name in group_cols))
    preceding_ranges = group_window.orderBy("_piece._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned_df.groupBy("_piece").agg(*sum_columns(*measure_cols))
    offsets = subtotals.select(
        "_piece",
        F.lit(True).alias("_is_offset"),
        *(
            F.sum(measure_col).over(preceding_ranges).alias(measure_col)
            for measure_col in measure_cols
        ),
        *(
            F.sum(f"_{name}").over(group_window).alias(f"{name}_total")
            for name in measures
        ),
    )

    # Prepend each range's offset as an extra row, so that the running sum includes it.
    range_window = Window.partitionBy("_piece").orderBy(
        F.desc_nulls_last("_is_offset"), *order_cols
    )
    preceding_rows = range_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {}
    for name in measures:
        totals[f"{name}_before"] = zero_if_null(F.sum(f"_{name}").over(preceding_rows))
        totals[f"{name}_total"] = F.first(f"{name}_total").over(preceding_rows)
    totals_df = union_all([partitioned_df, offsets]).withColumns(totals)
    return totals_df.filter("_is_offset IS NULL").select(*df.columns, *totals)
