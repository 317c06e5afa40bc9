"""Sales performance reports by product, class and category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null, all_not_null, sum_columns
from tillhouse.functions.money import subtract_amounts, multiply_amount, safe_divide
from tillhouse.functions.times import year_of
from tillhouse.models.staging import stage
from tillhouse.operators.ranking import with_running_totals
from tillhouse.reports.lines import join_product_categories, priced_lines, priced_totals
from tillhouse.sources.schemas import PRODUCTS


def class_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate volume and revenue by product class. Revenue per unit excludes units with null revenue."""
    priced_units = F.sum(F.when(all_not_null("net_revenue"), F.col("units")))
    return (
        priced_totals(sales, stage(products, PRODUCTS))
        .groupBy("product_class")
        .agg(
            *sum_columns("line_count"),
            F.count_distinct("product_id").alias("products"),
            *sum_columns("units", "net_revenue"),
            safe_divide(F.sum("net_revenue"), priced_units).alias("net_per_unit"),
        )
        .withColumn(
            "net_share",
            safe_divide("net_revenue", F.sum("net_revenue").over(Window.partitionBy())),
        )
    )


def sales_by_product_flags(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by durability and allergen flag, with each group's share of all buying customers."""
    total_customers = sales.agg(F.count_distinct("customer_id")).scalar()
    return (
        priced_lines(sales, stage(products, PRODUCTS))
        .groupBy("resistant", "is_allergic")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("quantity").alias("units"),
            *sum_columns("net_revenue"),
        )
        .withColumn("customer_reach", safe_divide("customers", total_customers))
    )


def category_shares(
    sales: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each category's share of yearly net revenue, with descending and ascending ranks.

    Categories with the same name are grouped together.
    """
    dated_sales = sales.filter(all_not_null("sales_date"))
    year_window = Window.partitionBy("sales_year")
    return (
        priced_totals(
            dated_sales,
            join_product_categories(products, categories),
            year_of("sales_date").alias("sales_year"),
        )
        .filter(all_not_null("net_revenue"))
        .groupBy("sales_year", "category_name")
        .agg(*sum_columns("net_revenue"))
        .select(
            "*",
            safe_divide("net_revenue", F.sum("net_revenue").over(year_window)).alias(
                "net_share"
            ),
            F.rank()
            .over(year_window.orderBy(F.desc("net_revenue")))
            .alias("rank_from_top"),
            F.rank().over(year_window.orderBy("net_revenue")).alias("rank_from_bottom"),
        )
    )


def volume_revenue_correlation(
    sales: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of line quantity and net revenue per category; null if either is constant."""
    # Spark's built-in corr raises on a constant column, and floating-point error can mask zero variance.
    pearson = safe_divide(
        F.covar_pop("quantity", "net"), F.stddev_pop("quantity") * F.stddev_pop("net")
    )
    both_vary = (F.min("quantity") < F.max("quantity")) & (F.min("net") < F.max("net"))
    correlation = F.when(
        both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
    )
    return (
        priced_lines(sales, join_product_categories(products, categories))
        .filter(all_not_null("price", "quantity", "discount"))
        .withColumn("net", F.col("net_revenue").cast("double"))
        .groupBy("category_name")
        .agg(F.count("*").alias("line_count"), correlation.alias("correlation"))
    )


def discount_rates(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's discount as a fraction of gross revenue, using only lines with a known discount."""
    return (
        priced_totals(sales, products)
        .filter(all_not_null("net_revenue"))
        .withColumn(
            "discounted_lines",
            F.when(F.col("discount") > 0, F.col("line_count")).otherwise(0),
        )
        .groupBy("product_id")
        .agg(
            *sum_columns(
                "line_count", "discounted_lines", "gross_revenue", "net_revenue"
            )
        )
        .withColumn("discount_amount", subtract_amounts("gross_revenue", "net_revenue"))
        .withColumn("discount_rate", safe_divide("discount_amount", "gross_revenue"))
    )


def abc_classes(
    sales: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank every catalogue product by net revenue and assign its ABC class.

    A product is class A if higher-ranked products account for less than ``a_percent`` of all positive revenue,
    or else class B if they account for less than ``b_percent``. Products without positive revenue are always class C.
    """
    revenue_totals = (
        priced_totals(sales, products)
        .groupBy("product_id")
        .agg(*sum_columns("net_revenue"))
    )
    product_ids = (
        products.select("product_id").filter(all_not_null("product_id")).distinct()
    )
    product_revenue = product_ids.join(revenue_totals, "product_id", "left").withColumn(
        "net_revenue", zero_if_null("net_revenue")
    )
    net_revenue = F.col("net_revenue")
    sort_order = [F.desc("net_revenue"), "product_id"]
    ranked = with_running_totals(
        product_revenue,
        [],
        sort_order,
        products=F.lit(1),
        earned=F.greatest(net_revenue, F.lit(0)),
    )

    def is_within_threshold(percent: int) -> Column:
        return (net_revenue > 0) & (
            multiply_amount("earned_before", F.lit(100))
            < multiply_amount("earned_total", F.lit(percent))
        )

    return ranked.select(
        "product_id",
        "net_revenue",
        (F.col("products_before") + 1).alias("revenue_rank"),
        F.when(
            net_revenue > 0,
            safe_divide(
                subtract_amounts("earned_before", -net_revenue), "earned_total"
            ),
        ).alias("cumulative_share"),
        F.when(is_within_threshold(a_percent), "A")
        .when(is_within_threshold(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )
