"""Linear regression of sales line quantity on discount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.operators.lookup import lookup


def discount_response(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit ``quantity = intercept + slope * discount`` per category by least squares, in a single pass.

    The fit is null without at least two distinct discounts; ``r_squared`` also requires two distinct quantities.
    """
    valid_sales = sales.filter("quantity > 0 AND discount BETWEEN 0 AND 1")
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    return (
        lookup(
            valid_sales,
            products.filter(all_not_null("category_id")),
            "product_id",
            "inner",
        )
        .selectExpr("category_id", "double(quantity) AS y", "double(discount) AS x")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("line_count"),
            F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
            F.when(x_varies, F.regr_slope("y", "x")).alias("slope"),
            F.when(x_varies & y_varies, F.least(F.regr_r2("y", "x"), F.lit(1.0))).alias(
                "r_squared"
            ),
        )
    )
