"""Customer profiles, segments and retention. Aggregating before each shuffle avoids skew from the walk-in account."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null, all_not_null, sum_columns
from tillhouse.functions.money import safe_divide
from tillhouse.functions.times import timestamp_lit, month_of, months_apart
from tillhouse.operators.ranking import with_running_totals
from tillhouse.reports.lines import priced_lines
from tillhouse.storage.scratch import materialize

NUM_SCORE_LEVELS = 5


def registered_accounts(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null ``customer_id`` values, flagged as ``registered``."""
    return (
        customers.filter(all_not_null("customer_id"))
        .select("customer_id", F.lit(True).alias("registered"))
        .distinct()
    )


def build_customer_profiles(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one row per registered or purchasing customer. The favourite product has the most sales lines."""
    identified_sales = sales.filter(all_not_null("customer_id"))
    favourite_sort_key = F.struct(
        F.isnull("product_id"), -F.col("line_count"), "product_id"
    )
    purchase_stats = (
        priced_lines(identified_sales, products)
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("line_count"), *sum_columns("net_revenue"))
        .groupBy("customer_id")
        .agg(
            *sum_columns("line_count", "net_revenue"),
            F.count("product_id").alias("products"),
            F.min_by("product_id", favourite_sort_key).alias("favourite_product_id"),
        )
    )
    transaction_stats = identified_sales.groupBy("customer_id").agg(
        F.min("sales_date").alias("first_sold_at"),
        F.max("sales_date").alias("last_sold_at"),
        F.count_distinct("transaction_number").alias("invoices"),
    )
    return (
        purchase_stats.join(transaction_stats, "customer_id")
        .join(registered_accounts(customers), "customer_id", "full")
        .select(
            "customer_id",
            all_not_null("registered").alias("registered"),
            "first_sold_at",
            "last_sold_at",
            *(
                zero_if_null(name).alias(name)
                for name in ("line_count", "invoices", "products", "net_revenue")
            ),
            safe_divide(zero_if_null("net_revenue"), "invoices").alias(
                "average_order_value"
            ),
            "favourite_product_id",
        )
    )


def compute_rfm_segments(
    sales: DataFrame, products: DataFrame, as_of: datetime
) -> DataFrame:
    """Score customers 1 to 5 on recency, frequency and monetary value, by the fraction ranked strictly lower."""
    rfm_values = materialize(
        priced_lines(
            sales.filter(
                all_not_null("customer_id")
                & (F.col("sales_date") < timestamp_lit(as_of))
            ),
            products,
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(timestamp_lit(as_of), F.max("sales_date")).alias("recency_days"),
            F.count_distinct("transaction_number").alias("frequency"),
            zero_if_null(F.sum("net_revenue")).alias("monetary"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, threshold in sorted(
        _compute_score_thresholds(rfm_values, metrics).collect()
    ):
        scores[name] = F.when(metrics[name] >= threshold, score).otherwise(scores[name])
    return rfm_values.withColumns(scores).withColumn(
        "segment", F.concat_ws("", *scores)
    )


def _compute_score_thresholds(
    rfm_values: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    """Compute exact score thresholds. There are at most 15, so scoring customers needs no sort or join."""
    value_counts = (
        rfm_values.withColumns(metrics)
        .unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    score = F.expr(f"1 + {NUM_SCORE_LEVELS} * customers_before DIV customers_total")
    return (
        with_running_totals(value_counts, ["name"], ["merit"], customers=F.col("count"))
        .groupBy("name", score.alias("score"))
        .agg(F.min("merit").alias("lowest"))
    )


def _active_months(sales: DataFrame) -> DataFrame:
    dated_sales = sales.filter(all_not_null("customer_id", "sales_date"))
    return dated_sales.select(
        "customer_id", month_of("sales_date").alias("month")
    ).distinct()


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute active customers and retention by first-purchase month and months elapsed since then."""
    return (
        _active_months(sales)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month", months_apart("month", "cohort_month").alias("months_since")
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def compute_monthly_flows(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Count each month's active customers as new, retained from the previous month, or returning after a gap.

    ``lapsing_customers`` counts those with no sale in the following month, and is null until that month ends.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    months_since_last = F.col("since_last")
    months_until_next = F.col("until_next")
    is_next_month_complete = months_apart(timestamp_lit(as_of), "sales_month") > 1
    return (
        _active_months(sales)
        .select(
            F.col("month").alias("sales_month"),
            months_apart("month", F.lag("month").over(customer_window)).alias(
                "since_last"
            ),
            months_apart(F.lead("month").over(customer_window), "month").alias(
                "until_next"
            ),
        )
        .groupBy("sales_month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(months_since_last.isNull()).alias("new_customers"),
            F.count_if(months_since_last == 1).alias("retained_customers"),
            F.count_if(months_since_last > 1).alias("returning_customers"),
            F.when(
                is_next_month_complete, F.count_if(~months_until_next.eqNullSafe(1))
            ).alias("lapsing_customers"),
        )
    )
