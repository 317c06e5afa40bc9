"""DuckDB reference SQL for the models, run on the raw tables. Tests compare the Spark results against it."""

from tillhouse.defaults import AS_OF

NOW = f"TIMESTAMP '{AS_OF}'"

# Word delimiters, written as the body of a regex character class.
_WORD_DELIMITERS = r"""\t-\r !?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>"""


def title_case_sql(column: str) -> str:
    """Build the DuckDB equivalent of ``tillhouse.functions.text.title_case``."""
    words = f"regexp_extract_all(lower(trim({column}, ' ')), '[^{_WORD_DELIMITERS}]*[{_WORD_DELIMITERS}]?')"
    return f"array_to_string(list_transform({words}, lambda word: upper(word[1]) || word[2:]), '')"


STG_CATEGORIES = f"SELECT category_id, {title_case_sql('category_name')} AS category_name FROM raw_categories"

STG_CITIES = f"""
SELECT city_id, {title_case_sql("city_name")} AS city_name, trim(zipcode, ' ') AS zipcode, country_id
FROM raw_cities"""

STG_COUNTRIES = f"""
SELECT country_id, {title_case_sql("country_name")} AS country_name, trim(country_code, ' ') AS country_code
FROM raw_countries"""

_NAMES = f"""{title_case_sql("first_name")} AS first_name, trim(middle_initial, ' ') AS middle_initial,
       {title_case_sql("last_name")} AS last_name"""

STG_CUSTOMERS = f"SELECT customer_id, {_NAMES}, city_id, trim(address, ' ') AS address FROM raw_customers"

STG_EMPLOYEES = f"""
SELECT employee_id, {_NAMES}, IF(birth_date <= {NOW}, birth_date, NULL) AS birth_date,
       CASE lower(trim(gender, ' ')) WHEN 'f' THEN 'Female' WHEN 'm' THEN 'Male' ELSE 'N/A' END AS gender,
       city_id, hire_date
FROM raw_employees"""

STG_PRODUCTS = f"""
SELECT * REPLACE ({title_case_sql("product_name")} AS product_name, {title_case_sql("product_class")} AS product_class,
                  {title_case_sql("resistant")} AS resistant, {title_case_sql("is_allergic")} AS is_allergic)
FROM raw_products"""

STG_SALES = """
SELECT sales_id, sales_person_id, customer_id, product_id, quantity, discount, total_price,
       coalesce(strftime(r.sales_date, '%Y-%m-%d %H:%M:%S.%g'), '1200-01-01 00:00:00.000') AS sales_date,
       IF(r.sales_date IS NULL, 'Data_Error', 'Valid') AS sales_date_status, transaction_number
FROM raw_sales r"""

INT_LOCATIONS = f"""
SELECT city_id, city_name, country_id, country_name, country_code, zipcode
FROM ({STG_CITIES}) JOIN ({STG_COUNTRIES}) USING (country_id)"""

DIM_CUSTOMERS = f"""
SELECT * EXCLUDE (city_id, country_id) FROM ({STG_CUSTOMERS}) LEFT JOIN ({INT_LOCATIONS}) USING (city_id)"""

DIM_EMPLOYEES = f"""
SELECT * EXCLUDE (city_id, country_id) FROM ({STG_EMPLOYEES}) LEFT JOIN ({INT_LOCATIONS}) USING (city_id)"""

DIM_PRODUCTS = f"""
SELECT product_id, product_name, shelf.*, goods.* EXCLUDE (product_id, product_name, category_id)
FROM ({STG_PRODUCTS}) goods LEFT JOIN ({STG_CATEGORIES}) shelf ON goods.category_id = shelf.category_id"""

_FULL_NAME = "first_name || coalesce(' ' || middle_initial, '') || ' ' || last_name"

FCT_SALES = f"""
SELECT sales_id, transaction_number, sales_date,
       sales_date[:7] || '-01 00:00:00.000' AS sales_month, sales_date[:4] || '-01-01 00:00:00.000' AS sales_year,
       quantity, discount, price::DECIMAL(29, 4) * quantity * (1 - discount) AS net_revenue,
       price::DECIMAL(29, 4) * quantity AS gross_revenue, sales_date_status,
       product_id, product_name, price AS unit_price, product_class, category_name, resistant, is_allergic,
       vitality_days, modify_date AS product_last_modified,
       customer_id, buyer.* EXCLUDE (customer_id), sales_person_id, seller.* EXCLUDE (sales_person_id)
FROM ({STG_SALES})
LEFT JOIN ({DIM_PRODUCTS}) USING (product_id)
LEFT JOIN (SELECT customer_id, {_FULL_NAME} AS customer_full_name, city_name AS market_city,
                  country_name AS market_country
           FROM ({DIM_CUSTOMERS})) buyer USING (customer_id)
LEFT JOIN (SELECT employee_id AS sales_person_id, {_FULL_NAME} AS sales_person_full_name,
                  city_name AS sales_person_city, country_name AS sales_person_country,
                  birth_date AS sales_person_birth_date, gender AS sales_person_gender,
                  hire_date AS sales_person_hire_date
           FROM ({DIM_EMPLOYEES})) seller USING (sales_person_id)"""

MODEL_STATEMENTS = {
    "stg_categories": STG_CATEGORIES,
    "stg_cities": STG_CITIES,
    "stg_countries": STG_COUNTRIES,
    "stg_customers": STG_CUSTOMERS,
    "stg_employees": STG_EMPLOYEES,
    "stg_products": STG_PRODUCTS,
    "stg_sales": STG_SALES,
    "int_locations": INT_LOCATIONS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_employees": DIM_EMPLOYEES,
    "dim_products": DIM_PRODUCTS,
    "fct_sales": FCT_SALES,
}

WITH_MODELS = "WITH " + ",\n".join(
    f"{name} AS ({statement})" for name, statement in MODEL_STATEMENTS.items()
)
