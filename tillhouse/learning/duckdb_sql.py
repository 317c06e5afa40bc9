"""Reference DuckDB SQL for the closed-form regression. Tests compare the Spark results against this query."""

DISCOUNT_RESPONSE = """
SELECT category_id, line_count, mean_quantity - slope * mean_discount AS intercept, slope,
       IF(slope NOTNULL AND quantities > 1, correlation * correlation, NULL) AS r_squared
FROM (SELECT category_id, count(*) AS line_count, avg(quantity) AS mean_quantity, avg(discount) AS mean_discount,
             count(DISTINCT quantity) AS quantities, corr(quantity, discount) AS correlation,
             IF(count(DISTINCT discount) > 1, covar_pop(quantity, discount) / var_pop(discount), NULL) AS slope
      FROM raw_sales JOIN raw_products USING (product_id)
      WHERE category_id NOTNULL AND quantity > 0 AND discount BETWEEN 0 AND 1 GROUP BY 1)"""
