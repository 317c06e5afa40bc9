"""Dimension tables and the denormalized sales fact table, built from the staging models.

These joins do not mask data quality issues: a duplicate key on the right side fans out rows, and a row with a
null or unmatched key is kept with null attributes. ``tillhouse.quality`` is responsible for detecting such keys.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.money import gross_revenue, net_revenue
from tillhouse.functions.text import full_name
from tillhouse.functions.times import midnight_text, month_of, time_text, year_of
from tillhouse.operators.lookup import lookup, star_join

NAME = ("first_name", "middle_initial", "last_name")
LOCATION_COLUMNS = ("city_name", "country_name", "country_code", "zipcode")


def int_locations(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Join cities to countries, dropping cities with no matching country."""
    return lookup(cities, countries, "country_id", "inner").select(
        "city_id", "city_name", "country_id", "country_name", "country_code", "zipcode"
    )


def dim_customers(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Enrich customers with their city and country."""
    return lookup(customers, locations, "city_id").select(
        "customer_id", *NAME, "address", *LOCATION_COLUMNS
    )


def dim_employees(employees: DataFrame, locations: DataFrame) -> DataFrame:
    """Enrich employees with their city and country."""
    return lookup(employees, locations, "city_id").select(
        "employee_id", *NAME, "birth_date", "gender", "hire_date", *LOCATION_COLUMNS
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Enrich products with their category. Both the category id and name are null if there is no match."""
    category_lookup = categories.selectExpr("*", "category_id AS known_category_id")
    return lookup(products, category_lookup, "category_id").selectExpr(
        "product_id",
        "product_name",
        "known_category_id AS category_id",
        "category_name",
        "price",
        "product_class",
        "modify_date",
        "resistant",
        "is_allergic",
        "vitality_days",
    )


def fct_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    cluster_by: str | None = None,
) -> DataFrame:
    """Enrich each sales line with revenue at the catalogue price, calendar keys and its three dimensions.

    ``cluster_by`` is the calendar key that the output will be partitioned by on write.
    """
    sales_lines = sales.select(
        "*",
        month_of("sales_date").cast("timestamp_ntz").alias("sales_month"),
        year_of("sales_date").cast("timestamp_ntz").alias("sales_year"),
    )
    customer_dim = _select_customer_attributes(customers)
    sales_person_dim = _select_sales_person_attributes(employees)
    product_dim = _select_product_attributes(products)
    joined_df = star_join(
        sales_lines,
        {
            "customer_id": customer_dim,
            "sales_person_id": sales_person_dim,
            "product_id": product_dim,
        },
        cluster_by,
    )
    return joined_df.select(
        "sales_id",
        "transaction_number",
        "sales_date",
        "sales_month",
        "sales_year",
        "quantity",
        "discount",
        net_revenue("unit_price").alias("net_revenue"),
        gross_revenue("unit_price").alias("gross_revenue"),
        "sales_date_status",
        *product_dim.columns,
        *customer_dim.columns,
        *sales_person_dim.columns,
    )


def _select_customer_attributes(customers: DataFrame) -> DataFrame:
    return customers.withColumn("customer_full_name", full_name()).selectExpr(
        "customer_id",
        "customer_full_name",
        "city_name AS market_city",
        "country_name AS market_country",
    )


def _select_sales_person_attributes(employees: DataFrame) -> DataFrame:
    attributes_df = employees.withColumn("full_name", full_name()).selectExpr(
        "employee_id AS id",
        "full_name",
        "city_name AS city",
        "country_name AS country",
        "birth_date",
        "gender",
        "hire_date",
    )
    return attributes_df.toDF(
        *(f"sales_person_{name}" for name in attributes_df.columns)
    )


def _select_product_attributes(products: DataFrame) -> DataFrame:
    return products.selectExpr(
        "product_id",
        "product_name",
        "price AS unit_price",
        "product_class",
        "category_name",
        "resistant",
        "is_allergic",
        "vitality_days",
        "modify_date AS product_last_modified",
    )


def with_sales_times_as_text(df: DataFrame) -> DataFrame:
    """Format sales timestamps as strings, as pandas and many BI tools can't represent the missing-date sentinel."""
    formatters = {
        "sales_date": time_text,
        "sales_month": midnight_text,
        "sales_year": midnight_text,
    }
    return df.withColumns(
        {
            name: formatter(name)
            for name, formatter in formatters.items()
            if name in df.columns
        }
    )
