"""Verify the physical plan optimizations that matter at scale, using small datasets."""

import re

import pytest

from tests.support import get_physical_plan, sample_data_dir
from tillhouse.models.enrichment import Dimensions
from tillhouse.queries import get_named_queries
from tillhouse.sources.folder import read_raw_tables
from tillhouse.storage.warehouse import MARTS

QUERIES = get_named_queries()


def get_query_plan(spark, name: str) -> str:
    return get_physical_plan(
        QUERIES[name](spark, sample_data_dir("sf0.001")), "formatted"
    )


def find_sales_scan(plan: str) -> str:
    (scan,) = [node for node in plan.split("\n\n") if "raw_sales.parquet" in node]
    return scan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_trend", ["product_id", "quantity", "discount", "sales_date"]),
        ("cohort_retention", ["customer_id", "sales_date"]),
        (
            "sales_force_profile",
            ["sales_person_id", "product_id", "quantity", "discount"],
        ),
        ("approx_hot_keys", ["sales_person_id", "customer_id", "product_id"]),
    ],
)
def test_sales_scan_prunes_unused_columns(spark, name, columns):
    (schema,) = re.findall(
        r"ReadSchema: (.*)", find_sales_scan(get_query_plan(spark, name))
    )
    assert re.findall(r"(\w+):", schema) == columns


def test_salting_preserves_column_pruning_and_predicate_pushdown(spark, no_broadcast):
    scan = find_sales_scan(get_query_plan(spark, "discount_response"))
    assert "GreaterThan(quantity,0)" in scan and "transaction_number" not in scan


@pytest.mark.parametrize("name", ["check_relationships", "audit_join_fanout"])
def test_sales_foreign_keys_are_read_in_one_scan(spark, name):
    assert (
        "sales_person_id:bigint,customer_id:bigint,product_id:bigint"
        in find_sales_scan(get_query_plan(spark, name))
    )


def test_row_check_predicates_are_pushed_down(spark):
    assert "Or(LessThan(quantity,0),LessThan(discount,0.0000))" in find_sales_scan(
        get_query_plan(spark, "check_non_negative")
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_price_as_of",
        "special_product_groups",
        "check_custom_rules",
        "crew_messages",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python", get_query_plan(spark, name)
    )


def test_wide_table_shuffles_once_before_joins_and_prunes_month_partitions(
    spark, warehouse
):
    raw_tables = read_raw_tables(spark, sample_data_dir("sf0.001"))
    wide_df = Dimensions.publish(warehouse, raw_tables).enrich(raw_tables["raw_sales"])
    assert re.findall(
        r"BroadcastHashJoin|\bExchange \w+", get_physical_plan(wide_df)
    ) == [
        *["BroadcastHashJoin"] * 3,
        "Exchange hashpartitioning",
    ]
    warehouse.publish_table(MARTS, "wide", wide_df, partition_by="sales_month")
    january_df = warehouse.read(MARTS, "wide").filter("sales_month = '2025-01-01'")
    assert re.search(
        r"PartitionFilters: \[.*sales_month#\d+ = 2025-01-01",
        get_physical_plan(january_df, "formatted"),
    )
    assert (
        january_df.count() == wide_df.filter("sales_month = '2025-01-01'").count() > 0
    )
