"""End-to-end tests that pipeline runs can be safely repeated, interrupted and resumed."""

import pytest

from tests.support import (
    make_valid_tables,
    csv_text,
    write_landing_files,
    collect_rows,
    sale,
    sales_line,
    table,
    collect_values,
    write_data_dir,
)
from tillhouse.defaults import AS_OF
from tillhouse.loading.raw_table import copy_history
from tillhouse.plans.certify import build_certified
from tillhouse.plans.queries import daily_refresh
from tillhouse.plans.refresh import (
    CHECK_RESULTS,
    GATED_RUNS,
    refresh,
    refresh_with_gates,
)
from tillhouse.sources.folder import attach_table, read_raw_tables
from tillhouse.sources.schemas import CUSTOMERS, FEEDS, SALES
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import MARTS, QUALITY


def attach_raw_tables(warehouse, folder, **table_overrides) -> None:
    data_dir = write_data_dir(folder, {**make_valid_tables(), **table_overrides})
    for feed in FEEDS:
        attach_table(warehouse, data_dir, feed.table)


def test_refresh_retries_failed_steps_without_reloading_files(
    spark, warehouse, tmp_path, monkeypatch
):
    copy_history(
        warehouse,
        read_raw_tables(
            spark, write_data_dir(tmp_path / "history", make_valid_tables())
        ),
    )
    new_files = {
        "sales/a.csv": csv_text(SALES, "3,1,2,1,1,0,,,T2"),
        "customers/a.csv": csv_text(CUSTOMERS, "2,eva,,moss,1,"),
    }
    landing_dir = write_landing_files(tmp_path / "landing", new_files)
    original_commit = Table.commit
    tables_to_fail = {"raw_sales", "dim_products"}

    def commit_and_fail_once(table, *args):
        original_commit(table, *args)
        table_name = table.root.uri.rpartition("/")[2]
        if table_name in tables_to_fail:
            tables_to_fail.remove(table_name)
            raise OSError("stopped on purpose")

    monkeypatch.setattr(Table, "commit", commit_and_fail_once)
    for _ in range(2):
        refresh(warehouse, landing_dir, AS_OF)
        wide_df = warehouse.read(MARTS, "fct_sales")
        assert collect_rows(wide_df, "sales_id", "customer_full_name") == [
            (1, "Ann Lee"),
            (2, "Ann Lee"),
            (3, "Eva Moss"),
        ]
        assert (
            collect_values(warehouse.read(QUALITY, CHECK_RESULTS), "passed")
            == [True] * 46
        )
    assert not tables_to_fail


def test_refresh_builds_no_marts_when_load_aborts(warehouse, tmp_path):
    result = refresh(
        warehouse,
        write_landing_files(
            tmp_path / "landing", {"sales/a.csv": csv_text(SALES, sales_line("one"))}
        ),
        AS_OF,
    )
    assert [load.feed for load in result.loads if load.status == "aborted"] == ["sales"]
    assert result.models is None and not warehouse.table(MARTS, "dim_customers").exists


def test_daily_refresh_returns_no_rows_when_load_aborts(spark, tmp_path):
    files = [
        {
            "file_path": "cities/a.csv",
            "landed_at": "2026-06-01",
            "file_text": "not the header",
        }
    ]
    wide_df = daily_refresh(
        spark, write_data_dir(tmp_path, {**make_valid_tables(), "landing_files": files})
    )
    assert len(wide_df.columns) == 30 and wide_df.isEmpty()


def test_certified_marts_exclude_sales_of_quarantined_products(
    spark, warehouse, tmp_path
):
    tables = make_valid_tables()
    tables["raw_products"].append({"product_id": 2, "price": -1})
    tables["raw_sales"] += [
        sale(1, quantity=5, load_date="2026-03-01"),
        sale(3, product_id=2),
    ]
    report_df = build_certified(
        warehouse, read_raw_tables(spark, write_data_dir(tmp_path / "raw", tables))
    )
    assert collect_rows(report_df.filter("raw_rows > certified_rows")) == [
        ("products", 2, 0, 1, 1),
        ("sales", 4, 1, 1, 2),
    ]
    assert collect_rows(warehouse.read(MARTS, "fct_sales"), "sales_id", "quantity") == [
        (1, 5),
        (2, 4),
    ]
    reasons = [
        collect_values(warehouse.read(QUALITY, f"held_back_{feed}"), "reasons")
        for feed in ("products", "sales")
    ]
    assert reasons == [
        ["not_null:category_id,non_negative:price"],
        ["relationships:product_id"],
    ]


def test_gated_refresh_skips_marts_downstream_of_failed_check_or_aborted_load(
    spark, warehouse, tmp_path
):
    copy_history(
        warehouse,
        read_raw_tables(
            spark, write_data_dir(tmp_path / "history", make_valid_tables())
        ),
    )
    outcomes = []
    for name, line in {
        "_sound": sales_line(3),
        "negative": sales_line(4, quantity=-1),
        "faulty": "5",
    }.items():
        landing_dir = write_landing_files(
            tmp_path / "landing", {f"sales/{name}.csv": csv_text(SALES, line)}
        )
        outcomes.append(refresh_with_gates(warehouse, landing_dir, AS_OF).passed)
    assert outcomes == [True, False, False]
    assert collect_rows(
        warehouse.table(QUALITY, GATED_RUNS)
        .read()
        .filter("step LIKE '%sales' AND run_number > 1")
    ) == [
        (2, "fct_sales", "skipped", None, 3, False),
        (2, "sales", "loaded", None, 4, False),
        (2, "stg_sales", "failed", 1, None, False),
        (3, "fct_sales", "skipped", None, 3, False),
        (3, "sales", "aborted", None, 4, False),
        (3, "stg_sales", "skipped", None, None, False),
    ]
