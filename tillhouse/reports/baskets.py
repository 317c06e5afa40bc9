"""Market basket analysis: invoice size, invoice value and products bought together.

An invoice consists of the lines with exactly the same ``transaction_number``. Lines where it is null are excluded.
"""

from fractions import Fraction
from itertools import islice
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null, sum_columns
from tillhouse.functions.money import safe_divide
from tillhouse.functions.times import month_of
from tillhouse.operators.frames import union_all
from tillhouse.operators.itemsets import (
    collect_baskets,
    find_frequent_itemsets,
    item_columns,
)
from tillhouse.operators.lookup import star_join
from tillhouse.reports.lines import priced_lines


def invoice_totals(
    sales: DataFrame, products: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per invoice with its earliest sale timestamp, its totals and any ``extra_aggs``."""
    return (
        priced_lines(sales.filter(all_not_null("transaction_number")), products)
        .groupBy("transaction_number")
        .agg(
            F.min("sales_date").alias("sold_at"),
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            *sum_columns("gross_revenue", "net_revenue"),
            *extra_aggs,
        )
    )


def invoices(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return invoice totals with counts of distinct products, distinct customers and lines with null revenue."""
    customer_count = F.count_distinct("customer_id").alias("customer_count")
    unpriced_count = F.count_if(F.isnull("net_revenue")).alias("unpriced_lines")
    # Products rarely repeat within an invoice, so counting them with the totals would shuffle sums for most lines.
    product_counts = sales.groupBy("transaction_number").agg(
        F.count_distinct("product_id").alias("product_count")
    )
    return (
        invoice_totals(sales, products, customer_count, unpriced_count)
        .join(product_counts, "transaction_number")
        .select(
            "transaction_number",
            "sold_at",
            "line_count",
            "product_count",
            "customer_count",
            "units",
            "gross_revenue",
            "net_revenue",
            "unpriced_lines",
        )
    )


def monthly_basket_metrics(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly invoice count, basket size and average order value, dating invoices by their earliest line."""
    invoice_count = F.count("*")
    return (
        invoice_totals(sales, products)
        .groupBy(month_of("sold_at").alias("sales_month"))
        .agg(
            invoice_count.alias("invoices"),
            *sum_columns("net_revenue"),
            safe_divide(F.sum("line_count"), invoice_count).alias("lines_per_invoice"),
            safe_divide(F.sum("units"), invoice_count).alias("units_per_invoice"),
            safe_divide(F.sum("net_revenue"), invoice_count).alias(
                "average_order_value"
            ),
        )
    )


def products_bought_together(sales: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur on at least ``min_baskets`` invoices."""
    baskets = collect_baskets(sales, "transaction_number", "product_id")
    singletons, pairs = islice(find_frequent_itemsets(baskets, min_baskets), 2)
    counts = star_join(
        pairs.toDF("product_a", "product_b", "baskets_both"),
        {
            f"product_{side}": singletons.toDF(f"product_{side}", f"baskets_{side}")
            for side in "ab"
        },
    )
    confidence_a_to_b = safe_divide("baskets_both", "baskets_a")
    return counts.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        confidence_a_to_b.alias("confidence_a_to_b"),
        safe_divide("baskets_both", "baskets_b").alias("confidence_b_to_a"),
        safe_divide(confidence_a_to_b * baskets.count(), "baskets_b").alias("lift"),
    )


def frequent_product_sets(
    sales: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find frequent itemsets of any size that meet both the ``min_baskets`` and ``min_support`` thresholds."""
    baskets = collect_baskets(sales, "transaction_number", "product_id")
    total = baskets.count()
    results = []
    for k, itemsets in enumerate(
        find_frequent_itemsets(baskets, max(min_baskets, ceil(min_support * total))),
        start=1,
    ):
        product_ids = F.concat_ws(",", *item_columns(k))
        results.append(
            itemsets.select(
                product_ids.alias("product_ids"), F.lit(k).alias("set_size"), "baskets"
            )
        )
        # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if itemsets.count() <= k:
            break
    return union_all(results).withColumn(
        "support", safe_divide("baskets", F.lit(total))
    )
