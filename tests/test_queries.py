"""Compare the named queries with their DuckDB reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, sample_data_dir
from tillhouse.queries import get_named_queries

QUERIES = get_named_queries()
MAX_CONCURRENT_QUERIES = 4

# Sketches and ML models have no exact reference result. Dedicated tests check their error bounds.
QUERIES_WITHOUT_SQL = [
    "approx_active_customers",
    "approx_hot_keys",
    "approx_invoice_quantiles",
    "churn_scores",
    "customer_clusters",
    "customer_golden_records",
    "customer_lifetime_value",
    "customer_persons",
    "demand_forecast",
    "product_recommendations",
]


def get_reference_sql(name: str) -> str:
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(import_module(f"{package}.duckdb_sql"), name.upper())


def assert_right(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data, empty_data):
    """Return a future for each selected comparison. Queries this small are latency-bound, so run them concurrently."""
    data_dirs = {
        "sample": sample_data_dir("sf0.001"),
        "odd": odd_data,
        "empty": empty_data,
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            (case["name"], case["rows"]): pool.submit(
                assert_right, spark, case["name"], data_dirs[case["rows"]]
            )
            for case in cases
        }


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
@pytest.mark.parametrize("rows", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(comparisons, name, rows):
    comparisons[name, rows].result()


@pytest.mark.parametrize(
    "name",
    [
        "fct_sales",
        "quarantine_sales",
        "load_backfill_quarantine",
        "sales_price_as_of",
        "product_pairs",
        "sales_person_ranking",
        "customer_duplicate_pairs",
        "stream_daily_revenue",
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, odd_data, no_broadcast, name
):
    assert_right(spark, name, odd_data)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_approximate_and_ml_queries_return_no_rows_for_empty_input(
    spark, empty_data, name
):
    assert QUERIES[name](spark, empty_data).collect() == []
