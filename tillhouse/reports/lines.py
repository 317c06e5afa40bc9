"""Sales pricing and lookup helpers shared by the reports.

As in the wide sales table, duplicate product IDs cause join fan-out, and lines with no matching product
are kept with null revenue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import gross_revenue, gross_total, net_revenue, net_total
from tillhouse.models.marts import dim_products, int_locations
from tillhouse.models.staging import stage
from tillhouse.operators.lookup import lookup
from tillhouse.sources.schemas import CATEGORIES, CITIES, COUNTRIES


def join_product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each raw product's price and cleaned ``category_name``."""
    return dim_products(products, stage(categories, CATEGORIES)).select(
        "product_id", "price", "category_name"
    )


def build_location_lookup(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the location lookup directly from the raw tables."""
    return int_locations(stage(cities, CITIES), stage(countries, COUNTRIES)).drop(
        "country_code", "zipcode"
    )


def priced_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich each sales line with its product's columns, ``gross_revenue`` and ``net_revenue``."""
    lines = lookup(sales, products, "product_id")
    return lines.withColumns(
        {"gross_revenue": gross_revenue(), "net_revenue": net_revenue()}
    )


def priced_totals(
    sales: DataFrame, products: DataFrame, *group_by: Column
) -> DataFrame:
    """Aggregate ``line_count``, ``units`` and revenue by product row, discount and the ``group_by`` columns.

    This is cheaper for reports with few groups: sales are pre-aggregated with integer sums, so the join and
    decimal multiplication run only on the totals. Lines with null and non-null revenue never share a group.
    """
    grouped = sales.groupBy(
        "product_id",
        "discount",
        F.isnull("quantity").alias("lacks_quantity"),
        *group_by
    )
    totals = grouped.agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("units")
    )
    priced = lookup(totals, products, "product_id", keys_like=sales)
    return priced.withColumns(
        {"gross_revenue": gross_total(), "net_revenue": net_total()}
    )
