"""Reference DuckDB SQL for the reports, computed from individual sales lines. Tests compare Spark results to it."""

from tillhouse.models.duckdb_sql import (
    INT_LOCATIONS,
    NOW,
    STG_CATEGORIES,
    STG_EMPLOYEES,
    STG_PRODUCTS,
)

SALES_LINES = f"""(
    SELECT *, sales_date::DATE AS sales_day, date_trunc('month', sales_date)::DATE AS sales_month,
           date_trunc('year', sales_date)::DATE AS sales_year,
           price::DECIMAL(29, 4) * quantity AS gross, gross * (1 - discount) AS net
    FROM raw_sales LEFT JOIN ({STG_PRODUCTS}) USING (product_id))"""

_CATEGORY_JOIN = f"LEFT JOIN ({STG_CATEGORIES}) USING (category_id)"
_MARKET_JOIN = f"LEFT JOIN raw_customers USING (customer_id) LEFT JOIN ({INT_LOCATIONS}) USING (city_id)"
_CATALOGUE = "(SELECT DISTINCT product_id FROM raw_products WHERE product_id NOTNULL)"

MONTHLY_TREND = f"""
WITH months AS (
    SELECT sales_month, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(gross) AS gross_revenue,
           sum(net) AS net_revenue
    FROM {SALES_LINES} WHERE sales_date NOTNULL GROUP BY 1)
SELECT m.*, earlier.net_revenue AS previous_net, (m.net_revenue - previous_net) / nullif(previous_net, 0) AS growth,
       sum(m.net_revenue) OVER (PARTITION BY year(m.sales_month) ORDER BY m.sales_month) AS year_to_date_net
FROM months m LEFT JOIN months earlier ON earlier.sales_month + INTERVAL 1 MONTH = m.sales_month"""

YEARLY_TREND = f"""
WITH years AS (
    SELECT sales_year, count(DISTINCT transaction_number) AS invoices, count(DISTINCT customer_id) AS customers,
           sum(quantity)::BIGINT AS units, sum(net) AS net_revenue
    FROM {SALES_LINES} WHERE sales_date NOTNULL GROUP BY 1)
SELECT y.*, (y.net_revenue - earlier.net_revenue) / nullif(earlier.net_revenue, 0) AS growth
FROM years y LEFT JOIN years earlier ON year(earlier.sales_year) + 1 = year(y.sales_year)"""

DATE_STATUS_REPORT = f"""
SELECT *, line_count / sum(line_count) OVER loaded AS line_share,
       net_revenue / nullif(sum(net_revenue) OVER loaded, 0) AS net_share
FROM (SELECT date_trunc('month', load_date)::DATE AS load_month,
             IF(sales_date ISNULL, 'Data_Error', 'Valid') AS sales_date_status,
             count(*) AS line_count, sum(net) AS net_revenue
      FROM {SALES_LINES} GROUP BY ALL)
WINDOW loaded AS (PARTITION BY load_month)"""

TRADING_HOURS = f"""
SELECT isodow(sales_date)::INT AS iso_weekday, hour(sales_date)::INT AS hour_of_day, count(*) AS line_count,
       count(DISTINCT transaction_number) AS invoices, sum(net) AS net_revenue
FROM {SALES_LINES} WHERE sales_date NOTNULL GROUP BY ALL"""

INVOICE_BASKETS = f"""
SELECT transaction_number, min(sales_date) AS sold_at, count(*) AS line_count,
       count(DISTINCT product_id) AS product_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS units, sum(gross) AS gross_revenue, sum(net) AS net_revenue,
       count(*) - count(net) AS unpriced_lines
FROM {SALES_LINES} WHERE transaction_number NOTNULL GROUP BY 1"""

BASKET_KPIS = f"""
SELECT date_trunc('month', sold_at)::DATE AS sales_month, count(*) AS invoices, sum(i.net_revenue) AS net_revenue,
       sum(line_count) / invoices AS lines_per_invoice, sum(units) / invoices AS units_per_invoice,
       sum(i.net_revenue) / invoices AS average_order_value
FROM ({INVOICE_BASKETS}) i GROUP BY 1"""

_BASKET_ITEMS = """items AS (
    SELECT DISTINCT transaction_number AS basket, product_id FROM raw_sales
    WHERE transaction_number NOTNULL AND product_id NOTNULL)"""
_BASKET_COUNT = "(SELECT count(DISTINCT basket) FROM items)"

PRODUCT_PAIRS = f"""
WITH {_BASKET_ITEMS}, counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT *, baskets_both / baskets_a AS confidence_a_to_b, baskets_both / baskets_b AS confidence_b_to_a,
       baskets_both * {_BASKET_COUNT} / (baskets_a * baskets_b) AS lift
FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
             a.baskets AS baskets_a, b.baskets AS baskets_b
      FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id GROUP BY ALL)
WHERE baskets_both >= 2"""

_MIN_SUPPORT_COUNT = f"greatest(5, {_BASKET_COUNT} * 0.001)"

FREQUENT_BASKETS = f"""
WITH RECURSIVE {_BASKET_ITEMS},
held AS (
    SELECT basket, [product_id] AS ids FROM items QUALIFY count(*) OVER (PARTITION BY product_id) >= {_MIN_SUPPORT_COUNT}
    UNION ALL
    SELECT basket, list_append(ids, product_id) FROM held JOIN items USING (basket) WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= {_MIN_SUPPORT_COUNT})
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets,
       count(*) / {_BASKET_COUNT} AS support
FROM held GROUP BY ids"""

PRODUCT_CLASS_PERFORMANCE = f"""
SELECT product_class, count(*) AS line_count, count(DISTINCT product_id) AS products,
       sum(quantity)::BIGINT AS units, sum(net) AS net_revenue,
       sum(net) / nullif(sum(quantity) FILTER (net NOTNULL), 0) AS net_per_unit,
       sum(net) / nullif(sum(sum(net)) OVER (), 0) AS net_share
FROM {SALES_LINES} GROUP BY 1"""

SPECIAL_PRODUCT_GROUPS = f"""
SELECT resistant, is_allergic, count(*) AS line_count, count(DISTINCT product_id) AS products,
       count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units, sum(net) AS net_revenue,
       customers / (SELECT nullif(count(DISTINCT customer_id), 0) FROM raw_sales) AS customer_reach
FROM {SALES_LINES} GROUP BY 1, 2"""

CATEGORY_SHARE_RANK = f"""
SELECT sales_year, category_name, sum(net) AS net_revenue,
       sum(net) / nullif(sum(sum(net)) OVER (PARTITION BY sales_year), 0) AS net_share,
       (rank() OVER (PARTITION BY sales_year ORDER BY sum(net) DESC))::INT AS rank_from_top,
       (rank() OVER (PARTITION BY sales_year ORDER BY sum(net)))::INT AS rank_from_bottom
FROM {SALES_LINES} {_CATEGORY_JOIN} WHERE sales_date NOTNULL AND net NOTNULL GROUP BY 1, 2"""

VOLUME_REVENUE_CORRELATION = f"""
SELECT category_name, count(*) AS line_count,
       IF(count(DISTINCT quantity) > 1 AND count(DISTINCT net) > 1, corr(quantity, net), NULL) AS correlation
FROM {SALES_LINES} {_CATEGORY_JOIN} WHERE net NOTNULL GROUP BY 1"""

DISCOUNT_RATE_BY_PRODUCT = f"""
SELECT product_id, count(*) AS line_count, count(*) FILTER (discount > 0) AS discounted_lines,
       sum(gross) AS gross_revenue, sum(net) AS net_revenue, sum(gross * discount) AS discount_amount,
       discount_amount / nullif(gross_revenue, 0) AS discount_rate
FROM {SALES_LINES} WHERE net NOTNULL GROUP BY 1"""

PRODUCT_ABC = f"""
WITH revenue AS (
    SELECT product_id, coalesce(sum(net), 0) AS net_revenue
    FROM {_CATALOGUE} LEFT JOIN {SALES_LINES} USING (product_id) GROUP BY 1),
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(net_revenue) OVER best - net_revenue AS ahead,
           sum(greatest(net_revenue, 0)) OVER () AS total
    FROM revenue WINDOW best AS (ORDER BY net_revenue DESC, product_id))
SELECT product_id, net_revenue, revenue_rank,
       IF(net_revenue > 0, (ahead + net_revenue) / total, NULL) AS cumulative_share,
       CASE WHEN net_revenue <= 0 THEN 'C' WHEN ahead < 0.8 * total THEN 'A' WHEN ahead < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked"""

ROLLING_PRODUCT_DEMAND = """
WITH days AS (
    SELECT product_id, sales_date::DATE AS sales_day, sum(quantity)::BIGINT AS units
    FROM raw_sales WHERE quantity NOTNULL GROUP BY ALL)
SELECT d.*, (sum(past.units) FILTER (d.sales_day - past.sales_day < 7))::BIGINT AS units_7d,
       sum(past.units)::BIGINT AS units_28d, count(*) AS days_sold_28d
FROM days d JOIN days past ON d.product_id = past.product_id AND d.sales_day - past.sales_day BETWEEN 0 AND 27
GROUP BY ALL"""

PRODUCT_LIFECYCLE = f"""
WITH sold AS (
    SELECT product_id, sales_date::DATE AS sales_day, date_trunc('month', sales_date)::DATE AS sales_month,
           quantity, sum(quantity) OVER (PARTITION BY product_id, sales_month) AS month_units
    FROM raw_sales WHERE quantity > 0 AND sales_date < {NOW})
SELECT product_id, min(sales_day) AS first_sold, max(sales_day) AS last_sold,
       ({NOW}::DATE - last_sold)::INT AS idle_days, count(DISTINCT sales_month) AS active_months,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       first(sales_month ORDER BY month_units DESC, sales_month) AS peak_month, max(month_units)::BIGINT AS peak_units
FROM {_CATALOGUE} LEFT JOIN sold USING (product_id) GROUP BY 1"""

REPLACEMENT_DEMAND = """
SELECT product_id, date_trunc('month', sales_date::DATE + floor(vitality_days)::INT)::DATE AS due_month,
       count(*) AS line_count, sum(quantity)::BIGINT AS units_due, count(DISTINCT customer_id) AS customers
FROM raw_sales JOIN raw_products USING (product_id)
WHERE quantity > 0 AND vitality_days >= 0 AND year(due_month) <= 9999 GROUP BY ALL"""

REPURCHASE_INTERVALS = """
WITH waits AS (
    SELECT *, sales_day - lag(sales_day) OVER (PARTITION BY customer_id, product_id ORDER BY sales_day) AS gap
    FROM (SELECT DISTINCT customer_id, product_id, sales_date::DATE AS sales_day FROM raw_sales
          WHERE quantity > 0 AND customer_id NOTNULL AND product_id NOTNULL AND sales_date NOTNULL))
SELECT product_id, count(*) AS gaps, count(DISTINCT customer_id) AS repeat_customers, avg(gap) AS mean_gap_days,
       median(gap) AS median_gap_days, lasts AS vitality_days,
       IF(lasts ISNULL, NULL, count(*) FILTER (gap <= lasts)) AS gaps_within_vitality
FROM waits LEFT JOIN (SELECT product_id, max(vitality_days) AS lasts FROM raw_products GROUP BY 1) USING (product_id)
WHERE gap NOTNULL GROUP BY product_id, lasts"""

MARKET_ROLLUP = f"""
SELECT ['city', 'country', 'total'][1 + grouping(country_name) + grouping(city_name)] AS rollup_level,
       country_name AS market_country, city_name AS market_city, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, sum(net) AS net_revenue
FROM {SALES_LINES} {_MARKET_JOIN} GROUP BY ROLLUP (country_name, city_name) HAVING count(*) > 0"""

REVENUE_CUBE = f"""
SELECT sales_year, country_name AS market_country, category_name, grouping(sales_year) = 1 AS all_years,
       grouping(country_name) = 1 AS all_countries, grouping(category_name) = 1 AS all_categories,
       count(*) AS line_count, count(DISTINCT transaction_number) AS invoices,
       count(DISTINCT customer_id) AS customers, sum(net) AS net_revenue
FROM {SALES_LINES} {_CATEGORY_JOIN} {_MARKET_JOIN}
GROUP BY CUBE (sales_year, country_name, category_name) HAVING count(*) > 0"""

TOP_PRODUCTS_PER_MARKET = f"""
SELECT city_id, (row_number() OVER (PARTITION BY city_id ORDER BY sum(net) DESC, product_id))::INT AS product_rank,
       product_id, sum(net) AS net_revenue, sum(quantity)::BIGINT AS units,
       sum(net) / nullif(sum(sum(net)) OVER (PARTITION BY city_id), 0) AS city_share
FROM {SALES_LINES} JOIN raw_customers USING (customer_id) WHERE net NOTNULL AND city_id NOTNULL
GROUP BY city_id, product_id QUALIFY product_rank <= 5"""

CATEGORY_PENETRATION = """
WITH bought AS (
    SELECT customer_id, country_id, category_id
    FROM raw_sales JOIN raw_customers USING (customer_id) JOIN raw_cities USING (city_id)
    JOIN raw_countries USING (country_id) LEFT JOIN raw_products USING (product_id) WHERE quantity > 0)
SELECT *, buyers / country_buyers AS penetration
FROM (SELECT country_id, category_id, count(DISTINCT customer_id) AS buyers FROM bought GROUP BY ALL)
JOIN (SELECT country_id, count(DISTINCT customer_id) AS country_buyers FROM bought GROUP BY ALL) USING (country_id)
WHERE category_id NOTNULL"""

_BAND = f"IF({{0}} <= {NOW}, (year(age({NOW}, {{0}}::DATE::TIMESTAMP)) // {{1}} * {{1}})::TEXT, NULL)"

SALES_FORCE_PROFILE = f"""
SELECT breakdown, band, count(DISTINCT employee_id) AS sales_people, count(*) AS line_count,
       sum(net) AS net_revenue, net_revenue / sales_people AS net_per_person
FROM (SELECT employee_id, net, unnest(['gender', 'age', 'tenure']) AS breakdown,
             unnest([gender, {_BAND.format("birth_date", 10)}, {_BAND.format("hire_date", 5)}]) AS band
      FROM {SALES_LINES} JOIN ({STG_EMPLOYEES}) ON sales_person_id = employee_id)
GROUP BY 1, 2"""

SALES_PERSON_RANKING = f"""
SELECT *, rank() OVER (PARTITION BY sales_person_country ORDER BY net_revenue DESC) AS country_rank,
       net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY sales_person_country), 0) AS country_share
FROM (SELECT country_name AS sales_person_country, sales_person_id,
             count(DISTINCT transaction_number) AS invoices, coalesce(sum(net), 0) AS net_revenue
      FROM {SALES_LINES} JOIN raw_employees ON sales_person_id = employee_id
      LEFT JOIN ({INT_LOCATIONS}) USING (city_id) GROUP BY ALL)"""
