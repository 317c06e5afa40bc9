"""Tests for declaring and running data quality checks and retrieving the failing rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import make_valid_tables, collect_rows, sale, table, collect_values
from tillhouse.operators.frames import create_literal_df
from tillhouse.quality import (
    Check,
    ChecksFailed,
    all_passed,
    failing_rows,
    raise_on_failure,
    row_check,
    run_checks,
    table_check,
)
from tillhouse.quality.cleansing import split_sales
from tillhouse.quality.declared import MODEL_CHECKS
from tillhouse.quality.kinds import not_null


@row_check
def shorter_than(value, length):
    return F.length(value) >= length


@table_check
def at_most_times(rows, column, tables, times):
    return rows.groupBy(column).count().filter(F.col("count") > times)


@pytest.fixture
def tables(spark):
    rows = [
        (1, "", 0.0),
        (1, None, -0.5),
        (1, "abc", None),
        (None, "a", 2.0),
        (None, "a", 2.0),
        (4, "a", -1.0),
    ]
    return {
        "child": create_literal_df(spark, rows, "id int, name string, amount double"),
        "parent": create_literal_df(spark, [(4,), (4,), (None,)], "key int"),
    }


def test_model_check_counts_by_kind():
    counts_by_kind = Counter(check.kind for check in MODEL_CHECKS)
    assert counts_by_kind == {
        "unique": 12,
        "not_null": 27,
        "relationships": 3,
        "non_negative": 4,
    }


def test_builtin_checks_count_failures_and_only_not_null_flags_nulls(tables):
    checks = [
        Check("child", "unique", "id"),
        Check("child", "not_null", "name"),
        Check("child", "non_negative", "amount"),
        Check("child", "relationships", "id", {"parent": "parent", "key": "key"}),
        Check("child", "in_range", "id", {"low": 1, "high": 4}),
    ]
    assert collect_rows(run_checks(tables, checks)) == [
        ("child", "in_range", "id", 0, True),
        ("child", "non_negative", "amount", 2, False),
        ("child", "not_null", "name", 1, False),
        ("child", "relationships", "id", 3, False),
        ("child", "unique", "id", 1, False),
    ]


def test_custom_checks_report_failure_counts_and_failing_rows(tables):
    length_check = Check(
        "child", "shorter_than", "name", {"length": 2}, name="short_names"
    )
    frequency_check = Check("child", "at_most_times", "id", {"times": 2})
    results_df = run_checks(tables, [length_check, frequency_check])
    assert collect_rows(results_df, "check_name", "failures") == [
        ("at_most_times", 1),
        ("short_names", 1),
    ]
    assert collect_rows(failing_rows(tables, length_check)) == [(1, "abc", None)]
    assert collect_rows(failing_rows(tables, frequency_check)) == [(1, 3)]


def test_overall_result_passes_only_when_all_checks_pass(tables):
    passing_check = Check("child", "non_negative", "id")
    failing_check = Check("parent", "unique", "key")
    assert all_passed(run_checks(tables, [passing_check]))
    raise_on_failure(run_checks(tables, [passing_check]))
    assert not all_passed(run_checks(tables, [passing_check, failing_check]))
    with pytest.raises(ChecksFailed, match="^parent.key unique: 1$"):
        raise_on_failure(run_checks(tables, [passing_check, failing_check]))


def test_rejects_unknown_and_redefined_check_kinds(tables):
    with pytest.raises(ValueError, match="unknown kind of check 'uniqe'"):
        run_checks(tables, [Check("child", "uniqe", "id")])
    with pytest.raises(ValueError, match="already is a kind"):
        row_check(not_null)


def test_split_sales_routes_every_row_unchanged_to_clean_or_quarantine(
    spark, warehouse
):
    sales = [
        sale(1, sales_date=None, discount=None, transaction_number=""),
        sale(2),
        sale(2, quantity=-1),
        sale(None, discount="-0.1", customer_id=9),
        sale(5, product_id=9, sales_person_id=9),
    ]
    raw_tables = {
        name: table(spark, name, rows)
        for name, rows in {**make_valid_tables(), "raw_sales": sales}.items()
    }
    clean_df, quarantined_df = split_sales(warehouse, raw_tables)
    assert collect_values(clean_df, "sales_id") == [1]
    assert collect_rows(quarantined_df, "sales_id", "reasons") == [
        (None, "null_value,negative_discount,unknown_customer"),
        (2, "repeated_id"),
        (2, "repeated_id,negative_quantity"),
        (5, "unknown_product,unknown_sales_person"),
    ]
    assert collect_rows(
        clean_df.unionByName(quarantined_df.drop("reasons"))
    ) == collect_rows(raw_tables["raw_sales"])
