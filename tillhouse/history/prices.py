"""Point-in-time pricing of sales. The wide sales table only carries the catalogue price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.money import subtract_amounts, net_revenue
from tillhouse.functions.times import month_of
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.frames import union_all


def build_price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one ``unit_price`` per product and effective time (``price_from``), keeping the highest on ties."""
    return (
        union_all([products, updates])
        .filter(all_not_null("product_id", "price"))
        .groupBy("product_id", F.col("modify_date").alias("price_from"))
        .agg(F.max("price").alias("unit_price"))
    )


def join_price_as_of_sale(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per sale with the price in effect at sale time, if any, and the resulting net revenue."""
    return as_of_join(
        sales, prices, "product_id", at="sales_date", since="price_from"
    ).select(
        "sales_id",
        "product_id",
        "sales_date",
        "unit_price",
        "price_from",
        net_revenue("unit_price").alias("net_revenue"),
    )


def restate_at_latest_prices(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare monthly net revenue at historical prices and at the latest prices."""
    latest_first = Window.partitionBy("product_id").orderBy(F.desc("price_from"))
    prices_with_latest = prices.withColumn(
        "newest_price", F.first("unit_price").over(latest_first)
    )
    valid_sales = sales.filter(all_not_null("sales_date", "quantity", "discount"))
    return (
        as_of_join(
            valid_sales,
            prices_with_latest,
            "product_id",
            at="sales_date",
            since="price_from",
        )
        .filter(all_not_null("unit_price"))
        .groupBy(month_of("sales_date").alias("sales_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("unit_price") != F.col("newest_price")).alias(
                "repriced_lines"
            ),
            F.sum(net_revenue("unit_price")).alias("net_then"),
            F.sum(net_revenue("newest_price")).alias("net_now"),
        )
        .withColumn("restatement", subtract_amounts("net_now", "net_then"))
    )
