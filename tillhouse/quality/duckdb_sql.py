"""DuckDB reference SQL for the checks and audits. Tests compare the Spark output against these queries."""

from collections.abc import Iterable

from tillhouse.models.duckdb_sql import (
    DIM_CUSTOMERS,
    DIM_EMPLOYEES,
    DIM_PRODUCTS,
    NOW,
    WITH_MODELS,
)
from tillhouse.models.graph import MODELS
from tillhouse.reports.duckdb_sql import SALES_LINES
from tillhouse.sources.schemas import FEEDS, FOREIGN_KEYS, TABLE_COLUMNS

_REQUIRED_COLUMNS = {
    "cities": ["country_id"],
    "customers": ["city_id"],
    "employees": ["city_id"],
    "products": ["category_id", "price"],
    "sales": [
        "product_id",
        "customer_id",
        "sales_person_id",
        "quantity",
        "transaction_number",
    ],
}
_NON_NEGATIVE_COLUMNS = [
    ("products", "price"),
    ("products", "vitality_days"),
    ("sales", "quantity"),
    ("sales", "discount"),
]
_DIMENSIONS = {
    "customer_id": "dim_customers",
    "product_id": "dim_products",
    "sales_person_id": "dim_employees",
}


def union_all_sql(statements: Iterable[str]) -> str:
    """Combine SQL statements with UNION ALL."""
    return "\nUNION ALL ".join(statements)


def _check_sql(model: str, name: str, column: str, failure_clause: str) -> str:
    return f"SELECT '{model}', '{name}', '{column}', count(*) FROM (SELECT {column} FROM {model} WHERE {failure_clause})"


_NOT_NULL_COLUMNS = [
    *((model.name, model.key) for model in MODELS.values()),
    *(
        (f"stg_{feed}", column)
        for feed, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
    ("stg_sales", "sales_date"),
    *(("fct_sales", column) for column in [*_DIMENSIONS, "unit_price"]),
]
_CHECKS = [
    *(
        _check_sql(
            m.name, "unique", m.key, f"{m.key} NOTNULL GROUP BY 1 HAVING count(*) > 1"
        )
        for m in MODELS.values()
    ),
    *(
        _check_sql(model, "not_null", column, f"{column} ISNULL")
        for model, column in _NOT_NULL_COLUMNS
    ),
    *(
        _check_sql(f"stg_{feed}", "non_negative", column, f"{column} < 0")
        for feed, column in _NON_NEGATIVE_COLUMNS
    ),
    *(
        _check_sql(
            "fct_sales",
            "relationships",
            key,
            f"{key} NOTNULL AND ({key} IN (SELECT #1 FROM {dim})) IS NOT TRUE",
        )
        for key, dim in _DIMENSIONS.items()
    ),
]

CHECK_SUITE = f"""{WITH_MODELS}
SELECT *, failures = 0 AS passed FROM ({union_all_sql(_CHECKS)}) results(model, check_name, column_name, failures)"""

CHECK_CUSTOM_RULES = """
SELECT *, failures = 0 AS passed FROM (
    SELECT 'discount_in_range', count(*) FROM raw_sales WHERE discount < 0 OR discount > 1
    UNION ALL SELECT 'sold_before_load', count(*) FROM raw_sales WHERE sales_date::DATE > load_date
    UNION ALL SELECT 'invoice_has_one_customer', count(*) FROM (
        SELECT 1 FROM raw_sales WHERE transaction_number NOTNULL
        GROUP BY transaction_number HAVING count(DISTINCT customer_id) > 1)
    UNION ALL SELECT 'hired_after_birth', count(*) FROM raw_employees WHERE hire_date <= birth_date
    UNION ALL SELECT 'sold_after_hire', count(*) FROM raw_sales
        WHERE sales_date < (SELECT min(hire_date) FROM raw_employees WHERE employee_id = sales_person_id)
) results(check_name, failures)"""

CHECK_UNIQUE = union_all_sql(
    f"""SELECT '{feed.table}' AS table_name, {feed.key} AS repeated_id, count(*) AS occurrences,
               count(DISTINCT row({", ".join(feed.columns)})) AS versions
        FROM {feed.table} WHERE {feed.key} NOTNULL GROUP BY {feed.key} HAVING count(*) > 1"""
    for feed in FEEDS
)

CHECK_NOT_NULL = union_all_sql(
    f"""SELECT '{feed.table}' AS table_name, '{column}' AS column_name, {feed.key} AS row_id
        FROM {feed.table} WHERE {column} ISNULL"""
    for feed in FEEDS
    for column in [feed.key, *_REQUIRED_COLUMNS.get(feed.name, [])]
)

CHECK_NON_NEGATIVE = union_all_sql(
    f"""SELECT 'raw_{feed}' AS table_name, '{column}' AS column_name, #1 AS row_id,
               {column}::DECIMAL(18, 4) AS bad_value
        FROM raw_{feed} WHERE {column} < 0""" for feed, column in _NON_NEGATIVE_COLUMNS
)

CHECK_RELATIONSHIPS = union_all_sql(
    f"""SELECT '{fk.child.table}' AS child_table, '{fk.column}' AS column_name, {fk.column} AS missing_id,
               '{fk.parent.table}' AS parent_table, count(*) AS child_rows
        FROM {fk.child.table} child
        ANTI JOIN {fk.parent.table} parent ON child.{fk.column} = parent.{fk.parent.key}
        WHERE {fk.column} NOTNULL GROUP BY {fk.column}"""
    for fk in FOREIGN_KEYS
)

_TEXT_METRICS = """count(*) FILTER (regexp_full_match({0}, ' *')) AS blank_count,
    count(*) FILTER (regexp_matches({0}, '^ | $') AND regexp_matches({0}, '[^ ]')) AS padded_count,
    max(length({0})) AS max_length"""
_NULL_TEXT_METRICS = "NULL AS blank_count, NULL AS padded_count, NULL AS max_length"

PROFILE_RAW_TABLES = union_all_sql(
    f"""SELECT '{feed.table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               {_TEXT_METRICS.format(column) if data_type == "string" else _NULL_TEXT_METRICS}
        FROM {feed.table}"""
    for feed in FEEDS
    for column, data_type in TABLE_COLUMNS[feed.table].items()
)

AUDIT_JOIN_FANOUT = union_all_sql(
    f"""SELECT *, sales_rows * (dimension_rows - 1) AS extra_rows FROM (
            SELECT 'dim_{feed}' AS dimension_name, repeated_id,
                   (SELECT count(*) FROM raw_{feed} WHERE {key} = repeated_id) AS source_rows, dimension_rows,
                   (SELECT count(*) FROM raw_sales WHERE {sales_column} = repeated_id) AS sales_rows
            FROM (SELECT {key} AS repeated_id, count({key}) AS dimension_rows FROM ({dimension}) GROUP BY 1)
            WHERE dimension_rows > 1)"""
    for feed, key, sales_column, dimension in [
        ("customers", "customer_id", "customer_id", DIM_CUSTOMERS),
        ("employees", "employee_id", "sales_person_id", DIM_EMPLOYEES),
        ("products", "product_id", "product_id", DIM_PRODUCTS),
    ]
)

AUDIT_MISSING_GEOGRAPHY = union_all_sql(
    f"""SELECT '{role}' AS person_type, {role}_id AS person_id, city_id,
               CASE WHEN city_id ISNULL THEN 'no_city'
                    WHEN NOT EXISTS (FROM raw_cities c WHERE c.city_id = p.city_id) THEN 'unknown_city'
                    WHEN NOT EXISTS (FROM raw_cities c WHERE c.city_id = p.city_id AND country_id NOTNULL)
                        THEN 'no_country'
                    ELSE 'unknown_country' END AS cause,
               (SELECT count(*) FROM raw_sales s WHERE s.{sales_column} = p.{role}_id) AS sales_rows
        FROM raw_{role}s p
        WHERE NOT EXISTS (FROM raw_cities c JOIN raw_countries USING (country_id) WHERE c.city_id = p.city_id)"""
    for role, sales_column in [
        ("customer", "customer_id"),
        ("employee", "sales_person_id"),
    ]
)

RECONCILE_TOTAL_PRICE = f"""
SELECT sales_month,
       CASE WHEN total_price - net ISNULL THEN 'not_comparable'
            WHEN total_price - net BETWEEN -0.01 AND 0.01 THEN 'match'
            WHEN total_price = 0 THEN 'zero_total'
            WHEN total_price > net THEN 'till_higher'
            ELSE 'till_lower' END AS verdict,
       count(*) AS line_count, sum(total_price) AS till_total, sum(net) AS net_revenue
FROM {SALES_LINES} GROUP BY ALL"""

DEDUP_EXACT_SALES = """
SELECT * EXCLUDE (load_date), min(load_date) AS first_load_date, count(*) AS copies FROM raw_sales GROUP BY ALL"""

QUARANTINE_SALES = """
SELECT sales_id, load_date, reasons = '' AS accepted, reasons FROM (
    SELECT sales_id, load_date, concat_ws(',',
        IF(sales_id ISNULL OR sales_person_id ISNULL OR customer_id ISNULL OR product_id ISNULL
           OR quantity ISNULL OR transaction_number ISNULL, 'null_value', NULL),
        IF(count(sales_id) OVER (PARTITION BY sales_id) > 1, 'repeated_id', NULL),
        IF(quantity < 0, 'negative_quantity', NULL),
        IF(discount < 0, 'negative_discount', NULL),
        IF(customer_id NOTNULL AND NOT EXISTS (FROM raw_customers c WHERE c.customer_id = s.customer_id),
           'unknown_customer', NULL),
        IF(product_id NOTNULL AND NOT EXISTS (FROM raw_products p WHERE p.product_id = s.product_id),
           'unknown_product', NULL),
        IF(sales_person_id NOTNULL AND NOT EXISTS (FROM raw_employees WHERE employee_id = sales_person_id),
           'unknown_sales_person', NULL),
        IF(product_id IN (SELECT product_id FROM raw_products WHERE price ISNULL), 'no_price', NULL)) AS reasons
    FROM raw_sales s)"""

AUDIT_INVOICES = """
SELECT upper(trim(transaction_number, ' ')) AS invoice, count(*) AS row_count,
       count(DISTINCT transaction_number) > 1 AS several_spellings,
       count(DISTINCT customer_id) > 1 AS several_customers,
       count(DISTINCT sales_person_id) > 1 AS several_sales_people,
       count(DISTINCT sales_date::DATE) > 1 AS several_days
FROM raw_sales WHERE invoice <> '' GROUP BY 1
HAVING several_spellings OR several_customers OR several_sales_people OR several_days"""

AUDIT_DELIVERY_VOLUMES = f"""
WITH days AS (
    SELECT day::DATE AS day, count(load_date) AS row_count
    FROM (SELECT unnest(range(min(load_date), {NOW}, INTERVAL 1 DAY)) AS day FROM raw_sales)
    LEFT JOIN raw_sales ON load_date = day GROUP BY 1)
SELECT d.day AS load_date, d.row_count, median(earlier.row_count) AS usual_rows,
       CASE WHEN d.row_count = 0 THEN 'missing' WHEN d.row_count < usual_rows / 2 THEN 'low'
            WHEN d.row_count > usual_rows * 2 THEN 'high' ELSE 'usual' END AS verdict
FROM days d LEFT JOIN days earlier ON d.day - earlier.day IN (7, 14, 21, 28) GROUP BY 1, 2"""

_SHARES = ", ".join(
    f"avg((load_date <= last_day(sales_date) + {days})::INT)"
    f" FILTER (last_day(sales_date) + {days} < {NOW}) AS share_after_{days}d"
    for days in (1, 7, 30, 90)
)

AUDIT_MONTH_COMPLETENESS = f"""
SELECT date_trunc('month', sales_date)::DATE AS sales_month, count(*) AS row_count, {_SHARES},
       max(load_date) AS last_changed
FROM raw_sales WHERE sales_date NOTNULL GROUP BY 1"""
