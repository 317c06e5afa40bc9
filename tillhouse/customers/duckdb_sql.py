"""Brute-force DuckDB reference SQL for customer analytics. Tests compare the Spark results against these queries."""

from tillhouse.history.duckdb_sql import CUSTOMER_ROWS
from tillhouse.models.duckdb_sql import NOW
from tillhouse.reports.duckdb_sql import SALES_LINES

CUSTOMER_PROFILE = f"""
WITH sold AS (SELECT *, count(product_id) OVER (PARTITION BY customer_id, product_id) AS product_lines FROM {SALES_LINES}),
accounts AS (
    SELECT customer_id, bool_or(listed) AS registered
    FROM (SELECT customer_id, true AS listed FROM raw_customers UNION SELECT customer_id, false FROM raw_sales)
    WHERE customer_id NOTNULL GROUP BY 1)
SELECT customer_id, registered, min(sales_date) AS first_sold_at, max(sales_date) AS last_sold_at,
       count(load_date) AS line_count, count(DISTINCT transaction_number) AS invoices,
       count(DISTINCT product_id) AS products, coalesce(sum(net), 0) AS net_revenue,
       net_revenue / nullif(invoices, 0) AS average_order_value,
       first(product_id ORDER BY product_lines DESC, product_id) AS favourite_product_id
FROM accounts LEFT JOIN sold USING (customer_id) GROUP BY 1, 2"""

_SCORE_TEMPLATE = "(1 + 5 * (rank() OVER (ORDER BY {}) - 1) // count(*) OVER ())::INT"

CUSTOMER_RFM_SEGMENTS = f"""
SELECT *, {_SCORE_TEMPLATE.format("recency_days DESC")} AS r_score, {_SCORE_TEMPLATE.format("frequency")} AS f_score,
       {_SCORE_TEMPLATE.format("monetary")} AS m_score, concat(r_score, f_score, m_score) AS segment
FROM (SELECT customer_id, ({NOW}::DATE - max(sales_day))::INT AS recency_days,
             count(DISTINCT transaction_number) AS frequency, coalesce(sum(net), 0) AS monetary
      FROM {SALES_LINES} WHERE customer_id NOTNULL AND sales_date < {NOW} GROUP BY 1)"""

COHORT_RETENTION = """
WITH active AS (
    SELECT customer_id, date_trunc('month', sales_date)::DATE AS sales_month
    FROM raw_sales WHERE customer_id NOTNULL AND sales_date NOTNULL),
cohorts AS (
    SELECT customer_id, min(sales_month) AS cohort_month, count(*) OVER (PARTITION BY min(sales_month)) AS cohort_size
    FROM active GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, sales_month)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) GROUP BY 1, 2, 4"""

CUSTOMER_FLOWS = f"""
SELECT month AS sales_month, count(*) AS active_customers, count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (is_retained) AS retained_customers,
       count(*) FILTER (NOT is_new AND NOT is_retained) AS returning_customers,
       IF(month + INTERVAL 2 MONTH <= {NOW},
          count(*) FILTER (NOT list_contains(months, (month + INTERVAL 1 MONTH)::DATE)), NULL) AS lapsing_customers
FROM (SELECT *, month = list_min(months) AS is_new,
             list_contains(months, (month - INTERVAL 1 MONTH)::DATE) AS is_retained
      FROM (SELECT months, unnest(months) AS month
            FROM (SELECT list(DISTINCT date_trunc('month', sales_date)::DATE) AS months
                  FROM raw_sales WHERE customer_id NOTNULL AND sales_date NOTNULL GROUP BY customer_id)))
GROUP BY 1"""

_HAS_HOUSEHOLD_KEY = "city_id NOTNULL AND lower(trim(address, ' ')) NOT IN ('', 'unknown') AND trim(last_name, ' ') <> ''"

# DuckDB computes edit distance on bytes, so first map each character in a pair of names to a single byte.
_SINGLE_BYTE_NAME_TEMPLATE = """array_to_string(
    list_transform({}.name, lambda c: chr(list_position(list_distinct(a.name || b.name), c))), '')"""

CUSTOMER_DUPLICATE_PAIRS = f"""
WITH accounts AS (
    SELECT customer_id, city_id, lower(trim(address, ' ')) AS street,
           string_split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') AS name
    FROM raw_customers WHERE {_HAS_HOUSEHOLD_KEY} AND trim(first_name, ' ') <> '')
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
       min(levenshtein({_SINGLE_BYTE_NAME_TEMPLATE.format("a")}, {_SINGLE_BYTE_NAME_TEMPLATE.format("b")}))::INT AS name_distance
FROM accounts a JOIN accounts b USING (city_id, street)
WHERE a.customer_id < b.customer_id GROUP BY 1, 2 HAVING name_distance <= 2"""

CUSTOMER_HOUSEHOLDS = f"""
WITH RECURSIVE homes AS (
    SELECT DISTINCT customer_id, row(city_id, lower(trim(last_name, ' ')), lower(trim(address, ' '))) AS home
    FROM {CUSTOMER_ROWS} WHERE {_HAS_HOUSEHOLD_KEY}),
reached AS (
    SELECT customer_id, customer_id AS member FROM {CUSTOMER_ROWS}
    UNION
    SELECT r.customer_id, b.customer_id FROM reached r JOIN homes a ON a.customer_id = member JOIN homes b USING (home))
SELECT customer_id, min(member) AS household_id, count(*) AS household_size FROM reached GROUP BY 1"""
