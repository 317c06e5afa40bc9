"""Approximate aggregates from fixed-size sketches, for metrics whose exact computation would shuffle all sales."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null, sum_columns
from tillhouse.functions.times import month_of, year_of
from tillhouse.reports.baskets import invoice_totals

DISTINCT_SKETCH_BITS = 15
"""2**15 registers: 32 KB per sketch and a standard error of 0.6%."""

QUANTILE_ACCURACY = 1000
"""The relative rank error of an estimated quantile is at most ``1 / QUANTILE_ACCURACY``."""

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

FREQUENT_ITEMS_TRACKED = 10_000
"""The error of an estimated count is at most ``3.5 / FREQUENT_ITEMS_TRACKED`` of the total row count."""

MERGE_GROUPS = 512
"""Per-partition sketches are first merged in this many groups, so that no single task has to merge them all."""


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)


def monthly_activity_sketches(sales: DataFrame) -> DataFrame:
    """Build monthly line counts and HyperLogLog sketches of customers and invoices."""
    # Add a prefix because the sketch skips empty strings, which are valid invoice numbers.
    invoice_key = F.concat(F.lit("#"), "transaction_number")
    return (
        _with_merge_group(sales.filter(all_not_null("sales_date")))
        .groupBy(month_of("sales_date").alias("sales_month"), "merge_group")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg(invoice_key, DISTINCT_SKETCH_BITS).alias("invoices"),
        )
        .groupBy("sales_month")
        .agg(
            *sum_columns("line_count"),
            *(F.hll_union_agg(name).alias(name) for name in ("customers", "invoices")),
        )
    )


def activity_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and invoices per month, per year and overall, using only the monthly sketches."""
    period_starts = {
        "month": F.col("sales_month"),
        "year": year_of("sales_month"),
        "all": F.lit(None).cast("date"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["line_count", "customers", "invoices"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start")
        .agg(
            *sum_columns("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("customers", "invoices")
            ),
        )
    )


def invoice_value_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of invoice value per month."""
    estimates = F.percentile_approx(
        F.col("net_revenue").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        invoice_totals(sales, products)
        .filter(all_not_null("sold_at", "net_revenue"))
        .groupBy(month_of("sold_at").alias("sales_month"))
        .agg(
            F.count("*").alias("invoices"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.005
) -> DataFrame:
    """Find the non-null IDs in each column that account for at least ``share`` of all rows, in a single pass.

    The threshold is lowered by the sketch's error bound to avoid false negatives, so IDs just below
    ``share`` may also be returned.
    """
    threshold = share - 3.5 / FREQUENT_ITEMS_TRACKED
    if threshold * FREQUENT_ITEMS_TRACKED < 1:
        raise ValueError(
            f"a share of {share} is too small to be told from the sketch's error"
        )

    def apply_to_columns(function_name: str, size: int) -> list[Column]:
        return [
            F.call_function(function_name, column, F.lit(size)).alias(column)
            for column in columns
        ]

    top_items = (
        _with_merge_group(df)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            *apply_to_columns("approx_top_k_accumulate", FREQUENT_ITEMS_TRACKED),
        )
        # Group by an always-true key so that empty input, which has no sketch to combine, produces no group.
        .groupBy(F.col("rows") > 0)
        .agg(
            F.sum("rows").alias("total_rows"),
            *apply_to_columns("approx_top_k_combine", FREQUENT_ITEMS_TRACKED),
        )
        .select(
            "total_rows",
            *apply_to_columns("approx_top_k_estimate", ceil(1 / threshold)),
        )
    )
    return (
        top_items.unpivot("total_rows", list(columns), "column_name", "leaders")
        .select(
            "column_name",
            F.inline("leaders").alias("hot_id", "estimated_rows"),
            "total_rows",
        )
        .filter(
            all_not_null("hot_id")
            & (F.col("estimated_rows") >= F.col("total_rows") * threshold)
        )
    )
