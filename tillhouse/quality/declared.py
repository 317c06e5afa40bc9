"""Data quality check definitions for the warehouse. Add new checks here."""

from tillhouse.models.graph import MODELS
from tillhouse.quality.checks import Check, is_row_check
from tillhouse.sources.schemas import Feed

FILLED_BY_STAGING = ("sales_date",)


def _build_column_checks(table: str, kind: str, *columns: str) -> list[Check]:
    return [Check(table, kind, column) for column in columns]


MODEL_CHECKS = (
    *(
        Check(model.name, kind, model.key)
        for model in MODELS.values()
        for kind in ("unique", "not_null")
    ),
    *_build_column_checks("stg_cities", "not_null", "country_id"),
    *_build_column_checks("stg_customers", "not_null", "city_id"),
    *_build_column_checks("stg_employees", "not_null", "city_id"),
    *_build_column_checks("stg_products", "not_null", "category_id", "price"),
    *_build_column_checks("stg_products", "non_negative", "price", "vitality_days"),
    *_build_column_checks(
        "stg_sales", "not_null", "product_id", "customer_id", "sales_person_id"
    ),
    *_build_column_checks(
        "stg_sales", "not_null", "quantity", "sales_date", "transaction_number"
    ),
    *_build_column_checks("stg_sales", "non_negative", "quantity", "discount"),
    *_build_column_checks(
        "fct_sales",
        "not_null",
        "customer_id",
        "product_id",
        "sales_person_id",
        "unit_price",
    ),
    Check(
        "fct_sales",
        "relationships",
        "customer_id",
        {"parent": "dim_customers", "key": "customer_id"},
    ),
    Check(
        "fct_sales",
        "relationships",
        "product_id",
        {"parent": "dim_products", "key": "product_id"},
    ),
    Check(
        "fct_sales",
        "relationships",
        "sales_person_id",
        {"parent": "dim_employees", "key": "employee_id"},
    ),
)
"""Constraints that the star schema must satisfy."""

BUSINESS_RULES = (
    Check(
        "raw_sales",
        "in_range",
        "discount",
        {"low": 0, "high": 1},
        name="discount_in_range",
    ),
    Check(
        "raw_sales",
        "by_day_of",
        "sales_date",
        {"other": "load_date"},
        name="sold_before_load",
    ),
    Check(
        "raw_sales",
        "determines",
        "transaction_number",
        {"dependent": "customer_id"},
        name="invoice_has_one_customer",
    ),
    Check(
        "raw_employees",
        "later_than",
        "hire_date",
        {"other": "birth_date"},
        name="hired_after_birth",
    ),
    Check(
        "raw_sales",
        "not_before_parent",
        "sales_date",
        {
            "via": "sales_person_id",
            "parent": "raw_employees",
            "key": "employee_id",
            "start": "hire_date",
        },
        name="sold_after_hire",
    ),
)
"""Rules that the raw data should satisfy if the till and employee records are correct."""


def get_model_checks(model: str) -> list[Check]:
    """Return the checks declared on a model."""
    return [check for check in MODEL_CHECKS if check.table == model]


def get_raw_row_checks(feed: Feed) -> list[Check]:
    """Return the row checks on a feed's staging view that give the same result for raw and staged rows."""
    checks = get_model_checks(f"stg_{feed.name}")
    return [
        check
        for check in checks
        if is_row_check(check) and check.column not in FILLED_BY_STAGING
    ]
