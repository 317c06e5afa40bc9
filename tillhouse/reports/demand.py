"""Product demand over time. Sales are pre-aggregated by day or month to bound the size of each window partition."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null, all_not_null, sum_columns
from tillhouse.functions.times import day_of, timestamp_lit, month_of
from tillhouse.operators.lookup import lookup


def rolling_demand(sales: DataFrame) -> DataFrame:
    """Compute units per product and day with sales, plus rolling 7 and 28 calendar-day totals ending on that day."""

    def trailing_window(days: int) -> WindowSpec:
        return (
            Window.partitionBy("product_id")
            .orderBy("day_number")
            .rangeBetween(1 - days, 0)
        )

    return (
        sales.filter(all_not_null("product_id", "sales_date", "quantity"))
        .groupBy("product_id", F.unix_date(day_of("sales_date")).alias("day_number"))
        .agg(F.sum("quantity").alias("units"))
        .select(
            "product_id",
            F.date_from_unix_date("day_number").alias("sales_day"),
            "units",
            F.sum("units").over(trailing_window(7)).alias("units_7d"),
            F.sum("units").over(trailing_window(28)).alias("units_28d"),
            F.count("*").over(trailing_window(28)).alias("days_sold_28d"),
        )
    )


def product_lifecycle_metrics(
    sales: DataFrame, products: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each catalogue product's first and last sale, active month count and peak month before ``as_of``."""
    metrics = (
        sales.filter(
            (F.col("quantity") > 0) & (F.col("sales_date") < timestamp_lit(as_of))
        )
        .groupBy("product_id", month_of("sales_date").alias("month"))
        .agg(
            F.min("sales_date").alias("first"),
            F.max("sales_date").alias("last"),
            F.sum("quantity").alias("units"),
        )
        .groupBy("product_id")
        .agg(
            day_of(F.min("first")).alias("first_sold"),
            day_of(F.max("last")).alias("last_sold"),
            F.datediff(timestamp_lit(as_of), F.max("last")).alias("idle_days"),
            F.count("*").alias("active_months"),
            *sum_columns("units"),
            F.min_by("month", F.struct(-F.col("units"), "month")).alias("peak_month"),
            F.max("units").alias("peak_units"),
        )
    )
    product_ids = (
        products.select("product_id").filter(all_not_null("product_id")).distinct()
    )
    zero_filled_columns = {
        name: zero_if_null(name) for name in ("active_months", "units")
    }
    return product_ids.join(metrics, "product_id", "left").withColumns(
        zero_filled_columns
    )


def replacement_demand(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the units due for replacement per product and month, using sale date plus shelf life in whole days."""
    shelf_life = products.filter("vitality_days >= 0").withColumn(
        "lasts", F.floor("vitality_days").cast("int")
    )
    due_date = F.date_add(day_of("sales_date"), "lasts")
    return (
        lookup(sales.filter("quantity > 0"), shelf_life, "product_id", "inner")
        .filter(due_date <= date.max)
        .groupBy("product_id", month_of(due_date).alias("due_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units_due"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def repurchase_intervals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare the days between repeat purchases of each product with its shelf life.

    The exact median is computed from a per-product histogram of gaps rather than the full list of gaps.
    """
    window = Window.partitionBy("product_id", "customer_id").orderBy("day")
    histogram = (
        sales.filter(
            all_not_null("product_id", "customer_id", "sales_date")
            & (F.col("quantity") > 0)
        )
        .select("product_id", "customer_id", day_of("sales_date").alias("day"))
        .distinct()
        .withColumns(
            {
                "gap": F.datediff("day", F.lag("day").over(window)),
                "nth": F.row_number().over(window),
            }
        )
        .filter("nth > 1")
        .groupBy("product_id", "gap")
        .agg(
            F.count("*").alias("times"),
            F.count_if(F.col("nth") == 2).alias("first_repeats"),
        )
    )
    shelf_life = products.groupBy("product_id").agg(
        F.max("vitality_days").alias("lasts")
    )
    gap, frequency = F.col("gap"), F.col("times")
    return (
        histogram.join(shelf_life, "product_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum(frequency).alias("gaps"),
            F.sum("first_repeats").alias("repeat_customers"),
            (F.sum(gap * frequency) / F.sum(frequency)).alias("mean_gap_days"),
            F.percentile(gap, 0.5, frequency).alias("median_gap_days"),
            F.max("lasts").alias("vitality_days"),
            F.sum((gap <= F.col("lasts")).cast("int") * frequency).alias(
                "gaps_within_vitality"
            ),
        )
    )
