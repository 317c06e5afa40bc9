"""Reference DuckDB SQL for the merges and as-of views. Tests compare the Spark results against these queries."""

from tillhouse.defaults import INCREMENTS_FROM
from tillhouse.models.duckdb_sql import FCT_SALES
from tillhouse.sources.schemas import CUSTOMERS, SALES, Feed


def _latest_first_row_number(feed: Feed) -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["load_date", *feed.columns]
    )
    return f"row_number() OVER (PARTITION BY {feed.key} ORDER BY {order_by})"


def _latest_sales_sql(predicate: str = "true") -> str:
    return f"SELECT * FROM raw_sales WHERE sales_id NOTNULL AND {predicate} QUALIFY {_latest_first_row_number(SALES)} = 1"


UPSERT_SALES = _latest_sales_sql()

FCT_SALES_INCREMENTAL = FCT_SALES.replace("FROM raw_sales", f"FROM ({UPSERT_SALES})")

RESTATE_LATE_MONTHS = f"""
SELECT date_trunc('month', sales_date)::DATE AS sales_month,
       count(*) FILTER (state = 'before') AS sales_before, count(*) FILTER (state = 'after') AS sales_after,
       coalesce(sum(quantity) FILTER (state = 'before'), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (state = 'after'), 0)::BIGINT AS units_after,
       bool_or(EXISTS (FROM raw_sales late
                       WHERE late.sales_id = states.sales_id AND late.load_date >= '{INCREMENTS_FROM}')) AS rewritten
FROM (SELECT *, 'before' AS state FROM ({_latest_sales_sql(f"load_date < '{INCREMENTS_FROM}'")})
      UNION ALL SELECT *, 'after' FROM ({UPSERT_SALES})) states
GROUP BY 1"""

CUSTOMER_ROWS = "(FROM (FROM raw_customers UNION ALL BY NAME FROM customer_updates) WHERE customer_id NOTNULL)"

UPSERT_CUSTOMERS = f"""
SELECT *, CASE count(load_date) OVER account WHEN 0 THEN 'kept' WHEN count(*) OVER account THEN 'inserted'
               ELSE 'updated' END AS merge_action
FROM {CUSTOMER_ROWS} WINDOW account AS (PARTITION BY customer_id) QUALIFY {_latest_first_row_number(CUSTOMERS)} = 1"""

CUSTOMER_HISTORY = f"""
WITH daily AS (
    SELECT customer_id, city_id, trim(address, ' ') AS street, load_date AS valid_from FROM {CUSTOMER_ROWS}
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_date
                               ORDER BY city_id DESC NULLS LAST, street DESC NULLS LAST) = 1),
moves AS (
    FROM daily WINDOW life AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER life = 1 OR city_id IS DISTINCT FROM lag(city_id) OVER life
            OR street IS DISTINCT FROM lag(street) OVER life)
SELECT customer_id, (row_number() OVER life)::INT AS version_number, city_id, street AS address, valid_from,
       lead(valid_from) OVER life AS valid_to, valid_to ISNULL AS is_current
FROM moves WINDOW life AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)"""

_CITY_AT_SALE_TEMPLATE = f"""
SELECT city_id FROM {CUSTOMER_ROWS} c WHERE c.customer_id = s.customer_id AND {{}}
ORDER BY c.load_date DESC NULLS LAST, city_id DESC NULLS LAST LIMIT 1"""

MARKET_AS_OF_SALE = f"""
SELECT date_trunc('month', sales_date)::DATE AS sales_month, city_then AS city_id, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, count(*) FILTER (city_then IS DISTINCT FROM city_now) AS moved_lines
FROM (SELECT *, ({_CITY_AT_SALE_TEMPLATE.format("(c.load_date ISNULL OR c.load_date <= s.sales_date)")}) AS city_then,
             ({_CITY_AT_SALE_TEMPLATE.format("true")}) AS city_now
      FROM raw_sales s WHERE sales_date NOTNULL)
GROUP BY ALL"""

_PRICED_SALES_CTE = """
WITH entries AS (
    SELECT product_id, modify_date, coalesce(modify_date, '-infinity') AS start, max(price) AS price
    FROM (FROM raw_products UNION ALL BY NAME FROM product_updates) WHERE price NOTNULL GROUP BY ALL),
priced AS (
    SELECT s.*, price, modify_date, quantity::DECIMAL(19, 0) * (1 - discount) AS paid_units,
           (SELECT arg_max(n.price, n.start) FROM entries n WHERE n.product_id = s.product_id) AS price_now
    FROM raw_sales s ASOF LEFT JOIN entries e ON s.product_id = e.product_id AND s.sales_date >= e.start)"""

SALES_PRICE_AS_OF = f"""{_PRICED_SALES_CTE}
SELECT sales_id, product_id, sales_date, price AS unit_price, modify_date AS price_from,
       price * paid_units AS net_revenue
FROM priced"""

REVENUE_RESTATEMENT = f"""{_PRICED_SALES_CTE}
SELECT date_trunc('month', sales_date)::DATE AS sales_month, count(*) AS line_count,
       count(*) FILTER (price <> price_now) AS repriced_lines, sum(price * paid_units) AS net_then,
       sum(price_now * paid_units) AS net_now, net_now - net_then AS restatement
FROM priced WHERE price * paid_units NOTNULL GROUP BY 1"""
