"""Sales reports by customer geography.

Duplicate customer or city ids fan out the matching sales lines, as in the wide sales table. Here duplicates are
counted in ``copies`` and applied as a weight, which avoids the cost of the join fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null, sum_columns
from tillhouse.functions.money import multiply_amount, safe_divide
from tillhouse.functions.times import year_of
from tillhouse.operators.cubes import count_distinct_in_cube
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup
from tillhouse.reports.lines import priced_lines
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize

ROLLUP_LEVELS = ("city", "country", "total")

# Maps each cube dimension to the flag column that marks its subtotal rows.
CUBE_DIMENSIONS = {
    "sales_year": "all_years",
    "market_country": "all_countries",
    "category_name": "all_categories",
}


def _get_customer_markets(
    customers: DataFrame, locations: DataFrame, *market_columns: str
) -> DataFrame:
    market_lookup = locations.selectExpr(
        "city_id", "country_name AS market_country", "city_name AS market_city"
    )
    customer_markets = lookup(
        customers.select("customer_id", "city_id"), market_lookup, "city_id"
    )
    return customer_markets.groupBy("customer_id", *market_columns).agg(
        F.count("*").alias("copies")
    )


def _weighted_count(count: Column) -> Column:
    return F.sum(count * F.coalesce("copies", F.lit(1)))


def _weighted_net_revenue() -> Column:
    net_revenue = F.when(
        F.col("copies") > 1, multiply_amount("net_revenue", "copies")
    ).otherwise(F.col("net_revenue"))
    return F.sum(net_revenue).alias("net_revenue")


def market_rollup(
    sales: DataFrame, products: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Roll up lines, customers and revenue by city, country and grand total. Unknown locations form null groups."""
    market_columns = ("market_country", "market_city")
    return (
        priced_lines(sales, products)
        .groupBy("customer_id")
        .agg(F.count("*").alias("lines"), *sum_columns("net_revenue"))
        .join(
            _get_customer_markets(customers, locations, *market_columns),
            "customer_id",
            "left",
        )
        .rollup(*market_columns)
        .agg(
            F.get(F.lit(list(ROLLUP_LEVELS)), F.bit_count(F.grouping_id())).alias(
                "rollup_level"
            ),
            _weighted_count(F.col("lines")).alias("line_count"),
            F.count_distinct("customer_id").alias("customers"),
            _weighted_net_revenue(),
        )
        .select(
            "rollup_level", *market_columns, "line_count", "customers", "net_revenue"
        )
    )


def revenue_cube(
    sales: DataFrame, catalogue: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build a cube of lines, invoices, customers and revenue by year, country and category.

    ``catalogue`` provides each product's price and ``category_name``. Sums are rolled up from the finest grain
    and distinct counts are computed separately, because a plain cube would expand every line into 24 rows.
    """
    customer_markets, products = run_concurrently(
        sales.sparkSession,
        lambda: materialize(
            _get_customer_markets(customers, locations, "market_country")
        ),
        lambda: materialize(catalogue),
    )
    market_sales = lookup(sales, customer_markets, "customer_id")
    lines = priced_lines(market_sales, products).withColumn(
        "sales_year", year_of("sales_date")
    )
    base_totals = lines.groupBy(*CUBE_DIMENSIONS).agg(
        _weighted_count(F.lit(1)).alias("line_count"), _weighted_net_revenue()
    )
    cube_totals = base_totals.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().alias("grouping_id"), *sum_columns("line_count", "net_revenue")
    )
    categories = [
        name
        for (name,) in products.select("category_name").dropna().distinct().collect()
    ]
    distinct_counts = count_distinct_in_cube(
        lines,
        list(CUBE_DIMENSIONS),
        categories,
        invoices="transaction_number",
        customers="customer_id",
    )
    flag_bits = zip(CUBE_DIMENSIONS.values(), reversed(range(len(CUBE_DIMENSIONS))))
    return (
        union_all([cube_totals, distinct_counts])
        .groupBy(
            *CUBE_DIMENSIONS,
            *(
                (F.getbit("grouping_id", F.lit(bit)) == 1).alias(flag)
                for flag, bit in flag_bits
            )
        )
        .agg(*sum_columns("line_count", "invoices", "customers", "net_revenue"))
    )


def top_products_per_city(
    sales: DataFrame, products: DataFrame, customers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each customer city's ``top_n`` products by net revenue, aggregating by city and product before ranking."""
    customer_cities = (
        customers.filter(all_not_null("city_id"))
        .groupBy("customer_id", "city_id")
        .agg(F.count("*").alias("copies"))
    )
    valid_sales = sales.filter(all_not_null("quantity", "discount"))
    city_window = Window.partitionBy("city_id")
    return (
        priced_lines(
            lookup(valid_sales, customer_cities, "customer_id", "inner"), products
        )
        .filter(all_not_null("price"))
        .groupBy("city_id", "product_id")
        .agg(_weighted_net_revenue(), _weighted_count(F.col("quantity")).alias("units"))
        .select(
            "city_id",
            F.row_number()
            .over(city_window.orderBy(F.desc("net_revenue"), "product_id"))
            .alias("product_rank"),
            "product_id",
            "net_revenue",
            "units",
            safe_divide("net_revenue", F.sum("net_revenue").over(city_window)).alias(
                "city_share"
            ),
        )
        .filter(F.col("product_rank") <= top_n)
    )


def category_penetration(
    sales: DataFrame, products: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute the share of each country's buyers who purchased from each category."""
    customer_countries = lookup(
        customers, locations.select("city_id", "country_id"), "city_id", "inner"
    )
    # Also count every buyer under the null category, so that it holds the total number of buyers.
    customer_categories = (
        lookup(
            sales.filter("quantity > 0"),
            products.select("product_id", "category_id").distinct(),
            "product_id",
        )
        .select(
            "customer_id",
            F.explode(F.array("category_id", F.lit(None))).alias("category_id"),
        )
        .distinct()
    )
    return (
        customer_categories.join(
            customer_countries.select("customer_id", "country_id").distinct(),
            "customer_id",
        )
        .groupBy("country_id", "category_id")
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "country_buyers", F.max("buyers").over(Window.partitionBy("country_id"))
        )
        .filter(all_not_null("category_id"))
        .withColumn("penetration", safe_divide("buyers", "country_buyers"))
    )
