"""Tests for the star schema models against hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

from tests.support import (
    make_valid_tables,
    customer,
    collect_rows,
    sale,
    table,
    write_data_dir,
)
from tillhouse.models.graph import MODELS, define_models, get_lineage
from tillhouse.models.staging import Staging
from tillhouse.sources.folder import attach_table, read_table
from tillhouse.sources.schemas import SALES


def model(spark, name: str, **table_overrides):
    raw_tables = {
        raw_name: table(spark, raw_name, rows)
        for raw_name, rows in {**make_valid_tables(), **table_overrides}.items()
    }
    return define_models(raw_tables, Staging(), name)[name]


def test_sale_is_enriched_with_revenue_calendar_keys_and_all_three_dimensions(spark):
    (row,) = model(spark, "fct_sales").filter("sales_id = 2").toArrow().to_pylist()
    assert len(row) == 30
    assert {name: value for name, value in row.items() if value is not None} == {
        "sales_id": 2,
        "transaction_number": "T1",
        "sales_date": datetime(2026, 2, 1, 9),
        "sales_month": datetime(2026, 2, 1),
        "sales_year": datetime(2026, 1, 1),
        "quantity": 4,
        "discount": Decimal("0.1"),
        "net_revenue": 9,
        "gross_revenue": 10,
        "sales_date_status": "Valid",
        "product_id": 1,
        "product_name": "Milk",
        "unit_price": Decimal("2.5"),
        "category_name": "Dairy",
        "customer_id": 1,
        "customer_full_name": "Ann Lee",
        "market_city": "Port Ash",
        "market_country": "Norland",
        "sales_person_id": 1,
        "sales_person_full_name": "Bo Ek",
        "sales_person_city": "Port Ash",
        "sales_person_country": "Norland",
        "sales_person_gender": "Male",
    }


def test_sale_with_unmatched_foreign_keys_is_kept_with_null_attributes(spark):
    fact_df = model(
        spark,
        "fct_sales",
        raw_sales=[sale(1, customer_id=7, product_id=8, sales_person_id=9)],
    )
    ids_and_attributes = (
        "customer_id",
        "product_id",
        "sales_person_id",
        "net_revenue",
        "sales_person_gender",
    )
    assert collect_rows(fact_df, *ids_and_attributes) == [(7, 8, 9, None, None)]


def test_null_sales_date_is_flagged_and_replaced_with_sentinel_date(spark):
    fact_df = model(spark, "fct_sales", raw_sales=[sale(1, sales_date=None)])
    sentinel_date = datetime(1200, 1, 1)
    assert collect_rows(fact_df, "sales_date_status", "sales_date", "sales_month") == [
        ("Data_Error", sentinel_date, sentinel_date)
    ]


def test_duplicate_dimension_key_fans_out_fact_rows(spark):
    fact_df = model(
        spark,
        "fct_sales",
        raw_sales=[sale(1)],
        raw_customers=[customer(1), customer(1, "Eva Lee")],
    )
    assert collect_rows(fact_df, "sales_id", "customer_full_name") == [
        (1, "Ann Lee"),
        (1, "Eva Lee"),
    ]


def test_city_with_unmatched_country_yields_null_location_attributes(spark):
    customers_df = model(spark, "dim_customers", raw_countries=[{"country_id": 2}])
    assert collect_rows(
        customers_df, "customer_id", "city_name", "zipcode", "country_name"
    ) == [(1, None, None, None)]


def test_unmatched_category_id_is_set_to_null(spark):
    products_df = model(
        spark, "dim_products", raw_products=[{"product_id": 1, "category_id": 5}]
    )
    assert collect_rows(products_df, "product_id", "category_id") == [(1, None)]


def test_staging_deduplication_is_opt_in_for_dataframes_and_views(
    spark, warehouse, tmp_path
):
    data_dir = write_data_dir(
        tmp_path,
        {"raw_sales": [sale(1), sale(1, load_date="2026-02-02"), sale(1, quantity=2)]},
    )
    attach_table(warehouse, data_dir, "raw_sales")
    for staging, expected_count in ((Staging(), 3), (Staging(drop_copies=True), 2)):
        view_df = MODELS["stg_sales"].publish(warehouse, {}, staging)
        assert collect_rows(view_df) == collect_rows(
            staging.apply(read_table(spark, data_dir, "raw_sales"), SALES)
        )
        assert view_df.count() == expected_count
        assert dict(view_df.dtypes)["sales_date"] == "timestamp_ntz"


def test_models_are_in_topological_order():
    order = list(MODELS)
    assert all(
        order.index(parent) < order.index(name)
        for name in order
        for parent in MODELS[name].parents
    )
    assert [model.name for model in get_lineage("dim_products")] == [
        "stg_categories",
        "stg_products",
        "dim_products",
    ]
