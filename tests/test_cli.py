"""Tests for the CLI commands, in the order an operator would run them on a new warehouse."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    make_valid_tables,
    csv_text,
    write_landing_files,
    sale,
    sales_line,
    table,
    collect_values,
    write_data_dir,
)
from tillhouse.cli import main
from tillhouse.defaults import (
    AS_OF,
    FORECAST_FROM,
    HOLDOUT_FROM,
    INCREMENTS_FROM,
    get_date_params,
)
from tillhouse.queries import get_named_queries
from tillhouse.sources.schemas import SALES
from tillhouse.storage.warehouse import MARTS


def test_end_to_end_from_historical_data_and_malformed_file_to_reports(
    spark, warehouse, tmp_path, capsys
):
    files = {
        "sales/a.csv": csv_text(SALES, sales_line(3), sales_line(3), sales_line("four"))
    }
    warehouse_args = ["--warehouse", warehouse.root, "--target", warehouse.target]
    landing_args = ["--landing", write_landing_files(tmp_path / "landing", files)]
    assert (
        main(
            [
                "adopt",
                *warehouse_args,
                "--data",
                write_data_dir(tmp_path / "history", make_valid_tables()),
            ]
        )
        == 0
    )

    assert main(["validate", *landing_args]) == 1
    assert "sales/a.csv" in capsys.readouterr().out
    assert (
        main(["load", *warehouse_args, *landing_args])
        == main(["refresh", *warehouse_args, *landing_args])
        == 1
    )
    assert (
        main(["backfill", *warehouse_args, *landing_args, "--load-date", "2026-06-02"])
        == 0
    )
    write_landing_files(
        tmp_path / "landing", {"sales/b.csv": csv_text(SALES, sales_line(5))}
    )
    assert (
        main(["intake", *warehouse_args, *landing_args, "--load-date", "2026-06-03"])
        == 0
    )

    assert main(["build", *warehouse_args]) == 0
    assert collect_values(warehouse.read(MARTS, "fct_sales"), "sales_id") == [
        1,
        2,
        3,
        3,
        5,
    ]
    assert (
        main(["check", *warehouse_args])
        == main(["refresh", *warehouse_args, *landing_args, "--gated"])
        == 1
    )
    assert main(["changes", *warehouse_args, *landing_args]) == 0
    assert (
        main(
            [
                "diff",
                *warehouse_args,
                "--drop-copies",
                "--output",
                str(tmp_path / "diff"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "diff")).collect() == [
        ("fct_sales", 3, "changed", 2, 1, "")
    ]
    assert (
        main(["gated-build", *warehouse_args, "--drop-copies", "--as-of", "2026-06-04"])
        == 0
    )
    assert collect_values(warehouse.read(MARTS, "fct_sales"), "sales_id") == [
        1,
        2,
        3,
        5,
    ]

    assert main(["merge", *warehouse_args, "--through", "2026-06-02"]) == 0
    assert collect_values(
        warehouse.table(MARTS, "fct_current_sales").read(), "sales_id"
    ) == [1, 2, 3]
    table(spark, "raw_sales", [sale(9)]).write.parquet(str(tmp_path / "inbox"))
    assert (
        main(
            [
                "stream",
                *warehouse_args,
                "--job",
                "customer-totals",
                "--inbox",
                str(tmp_path / "inbox"),
            ]
        )
        == 0
    )
    assert collect_values(
        warehouse.table(MARTS, "customer_totals").read(), "net_revenue"
    ) == [Decimal("2.5")]
    with pytest.raises(ValueError, match="holds loaded raw tables"):
        main(["certify", *warehouse_args, "--data", warehouse.root])

    assert (
        main(
            [
                "query",
                "customer_profile",
                "--data",
                warehouse.root,
                "--publish-to",
                *warehouse_args[1:],
            ]
        )
        == 0
    )
    assert collect_values(warehouse.read(MARTS, "customer_profile"), "line_count") == [
        5
    ]
    assert (
        main(
            [
                "query",
                "monthly_trend",
                "--data",
                warehouse.root,
                "--output",
                str(tmp_path / "trend"),
            ]
        )
        == 0
    )
    assert collect_values(
        spark.read.parquet(str(tmp_path / "trend")), "net_revenue"
    ) == [Decimal("2.5"), Decimal("6.75"), 9]
    assert main(["query", "stg_sales", "--data", warehouse.root]) == 0
    assert "T5" in capsys.readouterr().out


def test_query_as_of_defaults_to_now(spark, tmp_path):
    yesterday = datetime.now() - timedelta(days=1)
    data_dir = write_data_dir(
        tmp_path / "data",
        {**make_valid_tables(), "raw_sales": [sale(1, sales_date=yesterday)]},
    )
    command = ["query", "customer_rfm_segments", "--data", data_dir, "--output"]
    assert main([*command, str(tmp_path / "now")]) == main(
        [*command, str(tmp_path / "then"), "--as-of", "2020-01-01"]
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count() for name in ("now", "then")
    ] == [1, 0]
    assert list(get_date_params(AS_OF).values()) == [
        AS_OF,
        HOLDOUT_FROM,
        FORECAST_FROM,
        INCREMENTS_FROM,
    ]
    with pytest.raises(SystemExit, match="no use for cutoff"):
        main([*command, "unused", "--cutoff", "2026-01-01"])


def test_lists_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_rejects_unknown_query_before_spark_starts():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
