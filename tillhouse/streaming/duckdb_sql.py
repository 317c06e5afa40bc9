"""DuckDB batch queries for each stream's expected final output. Tests compare the Spark results against them."""

from tillhouse.loading.duckdb_sql import validate_files_sql
from tillhouse.models.duckdb_sql import FCT_SALES
from tillhouse.reports.duckdb_sql import SALES_LINES
from tillhouse.sources.schemas import SALES

STREAM_LOAD_FILES_ONCE = f"""
SELECT file_path, feed, records AS rows_loaded FROM ({validate_files_sql("landing_files")})
WHERE header_ok AND malformed_records = 0 AND records > 0"""

STREAM_FACT_APPEND = FCT_SALES

STREAM_DEDUP_SALES = f"""
SELECT * FROM raw_sales WHERE sales_id NOTNULL
QUALIFY row_number() OVER (PARTITION BY sales_id
                           ORDER BY load_date, {", ".join(f"{name} NULLS FIRST" for name in SALES.columns)}) = 1"""

STREAM_DAILY_REVENUE = f"""
SELECT sales_day, category_id, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(net) AS net_revenue,
       count(*) FILTER (load_date > sales_day + 1) AS late_lines
FROM {SALES_LINES} GROUP BY ALL"""

STREAM_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(net) AS net_revenue,
       min(sales_date) AS first_sold_at, max(sales_date) AS last_sold_at,
       max(transaction_number) FILTER (sales_date = latest) AS last_invoice
FROM (SELECT *, max(sales_date) OVER (PARTITION BY customer_id) AS latest FROM {SALES_LINES})
WHERE customer_id NOTNULL GROUP BY 1"""

STREAM_DELIVERY_MONITOR = """
SELECT load_date, count(*) AS row_count, count(*) - count(sales_date) AS undated_rows,
       count(*) FILTER (delay > 1) AS late_rows, count(*) FILTER (delay < 0) AS future_rows,
       max(delay)::INT AS max_delay_days, count(*) FILTER (quantity < 0 OR discount < 0) AS negative_rows,
       count(*) FILTER (is_orphan) AS orphan_rows
FROM (SELECT *, load_date - sales_date::DATE AS delay,
             customer_id NOTNULL AND NOT EXISTS (FROM raw_customers c WHERE c.customer_id = s.customer_id)
             OR product_id NOTNULL AND NOT EXISTS (FROM raw_products p WHERE p.product_id = s.product_id) AS is_orphan
      FROM raw_sales s)
GROUP BY 1"""
