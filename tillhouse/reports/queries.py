"""Entry points that run each report against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF
from tillhouse.reports import (
    baskets,
    demand,
    estimates,
    markets,
    products,
    staff,
    trends,
)
from tillhouse.reports.lines import join_product_categories, build_location_lookup
from tillhouse.sources.folder import read_table, read_tables
from tillhouse.storage.warehouse import MARTS, Warehouse


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with month-over-month growth and a year-to-date total."""
    return trends.monthly_trend(*_read_sales_and_products(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue, invoices and customers with year-over-year growth."""
    return trends.yearly_trend(*_read_sales_and_products(spark, data_dir))


def date_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines and revenue excluded from time-based reports because the sales date is missing."""
    return trends.undated_share(*_read_sales_and_products(spark, data_dir))


def trading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, invoices and revenue by weekday and hour."""
    return trends.trading_hours(*_read_sales_and_products(spark, data_dir))


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice with its basket size and value."""
    return baskets.invoices(*_read_sales_and_products(spark, data_dir))


def basket_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count, basket size and average order value per month."""
    return baskets.monthly_basket_metrics(*_read_sales_and_products(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for pairs of products bought together."""
    return baskets.products_bought_together(read_table(spark, data_dir, "raw_sales"))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets: sets of products that often appear on the same invoice."""
    return baskets.frequent_product_sets(read_table(spark, data_dir, "raw_sales"))


def product_class_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue and revenue per unit by product class."""
    return products.class_performance(*_read_sales_and_products(spark, data_dir))


def special_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and customer reach by durability and allergen flag."""
    return products.sales_by_product_flags(*_read_sales_and_products(spark, data_dir))


def category_share_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of yearly revenue, with descending and ascending ranks."""
    return products.category_shares(
        *_read_sales_and_products(spark, data_dir, "raw_categories")
    )


def volume_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of line quantity and net revenue per category."""
    return products.volume_revenue_correlation(
        *_read_sales_and_products(spark, data_dir, "raw_categories")
    )


def discount_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's effective discount rate."""
    return products.discount_rates(*_read_sales_and_products(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of net revenue."""
    return products.abc_classes(*_read_sales_and_products(spark, data_dir))


def rolling_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units per product with trailing 7-day and 28-day totals."""
    return demand.rolling_demand(read_table(spark, data_dir, "raw_sales"))


def product_lifecycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each product's first and last sale, active months and sales peak."""
    return demand.product_lifecycle_metrics(
        *_read_sales_and_products(spark, data_dir), as_of
    )


def replacement_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project replacement demand per product and month from when sold units reach end of life."""
    return demand.replacement_demand(*_read_sales_and_products(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's repurchase intervals with its stated lifespan in days."""
    return demand.repurchase_intervals(*_read_sales_and_products(spark, data_dir))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and customers by city, with country subtotals and a grand total."""
    return markets.market_rollup(
        *_read_sales_and_products(spark, data_dir, "raw_customers"),
        _read_locations(spark, data_dir)
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish and return the dashboard's revenue cube by year, country and category, including totals."""
    sales, raw_products, categories, customers = _read_sales_and_products(
        spark, data_dir, "raw_categories", "raw_customers"
    )
    cube = markets.revenue_cube(
        sales,
        join_product_categories(raw_products, categories),
        customers,
        _read_locations(spark, data_dir),
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.publish_table(MARTS, "revenue_cube", cube)


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net revenue in each customer city."""
    return markets.top_products_per_city(
        *_read_sales_and_products(spark, data_dir, "raw_customers")
    )


def category_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each country's buyers who purchased from each category."""
    tables = _read_sales_and_products(spark, data_dir, "raw_customers")
    return markets.category_penetration(*tables, _read_locations(spark, data_dir))


def sales_force_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down sales force revenue by gender, age and tenure."""
    return staff.sales_force_profile(
        *_read_sales_and_products(spark, data_dir, "raw_employees"), as_of
    )


def sales_person_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales people by net revenue within their country."""
    return staff.country_ranking(
        *_read_sales_and_products(spark, data_dir, "raw_employees"),
        _read_locations(spark, data_dir)
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate customers and invoices per month, per year and overall."""
    sketches = estimates.monthly_activity_sketches(
        read_table(spark, data_dir, "raw_sales")
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    return estimates.activity_by_period(
        warehouse.publish_table(MARTS, "monthly_activity", sketches)
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value per month."""
    return estimates.invoice_value_quantiles(*_read_sales_and_products(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and sales people that appear on at least 0.5% of all sales lines."""
    key_columns = ("customer_id", "product_id", "sales_person_id")
    return estimates.find_heavy_hitters(
        read_table(spark, data_dir, "raw_sales"), key_columns
    )


def _read_sales_and_products(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "raw_sales", "raw_products", *extra_tables)


def _read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_location_lookup(
        *read_tables(spark, data_dir, "raw_cities", "raw_countries")
    )
