"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, sample_data_dir, fetch_duckdb_rows
from tillhouse.reports import queries
from tillhouse.reports.duckdb_sql import INVOICE_BASKETS
from tillhouse.reports.estimates import QUANTILES, find_heavy_hitters


@pytest.fixture(params=["sample", "odd"])
def data(request, odd_data):
    return odd_data if request.param == "odd" else sample_data_dir("sf0.1")


def test_distinct_customers_and_invoices_are_within_five_percent(spark, data):
    exact_rows = fetch_duckdb_rows(
        """SELECT grain, start::DATE, count(*), count(DISTINCT customer_id), count(DISTINCT transaction_number)
           FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain,
                        unnest([date_trunc('month', sales_date), date_trunc('year', sales_date), NULL]) AS start
                 FROM raw_sales WHERE sales_date NOTNULL)
           GROUP BY ALL""",
        data,
    )
    for approx_row, exact_row in zip(
        collect_rows(queries.approx_active_customers(spark, data)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    exact_rows = fetch_duckdb_rows(
        f"""SELECT date_trunc('month', sold_at)::DATE, list(net_revenue::DOUBLE ORDER BY net_revenue)
            FROM ({INVOICE_BASKETS}) WHERE sold_at NOTNULL AND net_revenue NOTNULL GROUP BY 1""",
        data,
    )
    approx_rows = collect_rows(queries.approx_invoice_quantiles(spark, data))
    for (month, count, *estimates), (exact_month, values) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (month, count) == (exact_month, len(values))
        for estimate, quantile in zip(estimates, QUANTILES.values()):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count + 1), count)
            assert (
                values[min_rank - 1] - 1e-6 <= estimate <= values[max_rank - 1] + 1e-6
            )


def test_approx_hot_keys_includes_all_frequent_keys_and_no_infrequent_keys(spark, data):
    ((total,),) = fetch_duckdb_rows("SELECT count(*) FROM raw_sales", data)
    key_counts_sql = """SELECT name, value, count(*)
               FROM (UNPIVOT raw_sales ON customer_id, product_id, sales_person_id) GROUP BY ALL"""
    exact_counts = {
        (column, value): count
        for column, value, count in fetch_duckdb_rows(key_counts_sql, data)
    }
    hot_keys = collect_rows(queries.approx_hot_keys(spark, data))
    assert {row[:2] for row in hot_keys} >= {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    }
    for column, value, estimate, reported_total in hot_keys:
        assert reported_total == total and exact_counts[column, value] >= 0.004 * total
        assert abs(estimate - exact_counts[column, value]) <= ceil(0.001 * total)


def test_heavy_hitter_at_threshold_is_found_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    key_expr = F.expr(
        "CASE WHEN id < 2000 THEN -1 WHEN id < 3599 THEN -2 WHEN id % 4 > 0 THEN id END"
    )
    df = spark.range(400_000, numPartitions=3).select(key_expr.alias("key"))
    ((column, value, estimate, total),) = collect_rows(find_heavy_hitters(df, ["key"]))
    assert (column, value, total) == ("key", -1, 400_000) and abs(
        estimate - 2000
    ) <= 400


def test_share_below_sketch_error_is_rejected(spark):
    with pytest.raises(ValueError, match="too small"):
        find_heavy_hitters(spark.range(1), ["id"], share=0.0001)
