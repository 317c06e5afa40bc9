"""Verify exactly-once processing when a stream restarts from a crash before or after a commit."""

from collections.abc import Callable
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    csv_text,
    write_landing_files,
    collect_rows,
    sale,
    sales_line,
    table,
    collect_values,
)
from tillhouse.defaults import AS_OF
from tillhouse.loading.loads import load_feed
from tillhouse.loading.raw_table import RawTable
from tillhouse.models.enrichment import Dimensions
from tillhouse.models.marts import with_sales_times_as_text
from tillhouse.models.staging import Staging
from tillhouse.sources.folder import read_raw_tables
from tillhouse.sources.schemas import SALES
from tillhouse.storage.table import Table
from tillhouse.streaming import duckdb_sql
from tillhouse.streaming.intake import FileIngestionJob, load_history, ingest_files
from tillhouse.streaming.job import StreamingJob
from tillhouse.streaming.sales import (
    CustomerTotalsAggregator,
    DailyRevenueAggregator,
    DeliveryMonitor,
    SalesDeduplicator,
    SalesJob,
    WideSalesAppender,
)


def run_with_commit_failure(job: StreamingJob, after_commit: bool) -> None:
    original_commit = Table.commit

    def failing_commit(table, *args):
        if after_commit:
            original_commit(table, *args)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Table, "commit", failing_commit)
        job.catch_up()


@pytest.fixture
def raw(spark, odd_data):
    return read_raw_tables(spark, odd_data)


@pytest.fixture
def after_crashes(raw, tmp_path):
    def run_with_restarts(job_factory: Callable[[str], SalesJob]):
        input_dir = str(tmp_path / "inbox")
        raw["raw_sales"].filter("load_date < '2026-04-01'").write.parquet(
            f"{input_dir}/first"
        )
        run_with_commit_failure(job_factory(input_dir), after_commit=False)
        run_with_commit_failure(job_factory(input_dir), after_commit=True)
        raw["raw_sales"].filter("load_date >= '2026-04-01'").write.parquet(
            f"{input_dir}/second"
        )
        job_factory(input_dir).catch_up()
        return job_factory(input_dir).read()

    return run_with_restarts


def test_wide_sales_appender_recovers_from_crashes(
    warehouse, raw, odd_data, after_crashes
):
    dimensions = Dimensions.publish(warehouse, raw, Staging(AS_OF))
    wide_df = after_crashes(
        lambda input_dir: WideSalesAppender(warehouse, input_dir, dimensions)
    )
    assert_matches_sql(
        with_sales_times_as_text(wide_df), duckdb_sql.STREAM_FACT_APPEND, odd_data
    )


def test_sales_deduplicator_recovers_from_crashes(warehouse, odd_data, after_crashes):
    deduplicated_df = after_crashes(
        lambda input_dir: SalesDeduplicator(warehouse, input_dir)
    )
    assert_matches_sql(deduplicated_df, duckdb_sql.STREAM_DEDUP_SALES, odd_data)


def test_daily_revenue_aggregator_recovers_from_crashes(
    warehouse, raw, odd_data, after_crashes
):
    revenue_df = after_crashes(
        lambda input_dir: DailyRevenueAggregator(
            warehouse, input_dir, raw["raw_products"]
        )
    )
    assert_matches_sql(revenue_df, duckdb_sql.STREAM_DAILY_REVENUE, odd_data)


def test_customer_totals_aggregator_recovers_from_crashes(
    warehouse, raw, odd_data, after_crashes
):
    totals_df = after_crashes(
        lambda input_dir: CustomerTotalsAggregator(
            warehouse, input_dir, raw["raw_products"]
        )
    )
    assert_matches_sql(totals_df, duckdb_sql.STREAM_CUSTOMER_TOTALS, odd_data)


def test_delivery_monitor_recovers_from_crashes(
    warehouse, raw, odd_data, after_crashes
):
    log_df = after_crashes(
        lambda input_dir: DeliveryMonitor(
            warehouse, input_dir, raw["raw_customers"], raw["raw_products"]
        )
    )
    assert_matches_sql(log_df, duckdb_sql.STREAM_DELIVERY_MONITOR, odd_data)


def test_running_stream_processes_new_files(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    table(spark, "raw_sales", [sale(1)]).write.parquet(f"{input_dir}/first")
    job = SalesDeduplicator(warehouse, input_dir)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        table(spark, "raw_sales", [sale(1, quantity=0), sale(2)]).write.parquet(
            f"{input_dir}/second"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.read(), "sales_id", "quantity") == [(1, 1), (2, 1)]


def test_ingestion_skips_malformed_and_batch_loaded_files(warehouse, tmp_path):
    def make_sales_csv(*sales_ids):
        return csv_text(SALES, *map(sales_line, sales_ids))

    landing_dir = write_landing_files(tmp_path, {"sales/batch.csv": make_sales_csv(1)})
    load_feed(warehouse, landing_dir, SALES, date(2026, 6, 1))
    write_landing_files(
        tmp_path,
        {
            "sales/sound.csv": make_sales_csv(2, 3),
            "sales/faulty.csv": make_sales_csv(4, "five"),
        },
    )
    run_with_commit_failure(
        FileIngestionJob(warehouse, landing_dir), after_commit=False
    )
    run_with_commit_failure(FileIngestionJob(warehouse, landing_dir), after_commit=True)
    write_landing_files(tmp_path, {"sales/sent again.csv": make_sales_csv(2, 3)})
    for _ in range(2):
        ingest_files(warehouse, landing_dir)
    assert collect_values(RawTable(warehouse, SALES).read(), "sales_id") == [
        1,
        2,
        2,
        3,
        3,
    ]
    assert collect_rows(load_history(warehouse, landing_dir)) == [
        ("sales/batch.csv", "sales", 1),
        ("sales/sent again.csv", "sales", 2),
        ("sales/sound.csv", "sales", 2),
    ]


def test_running_ingestion_loads_hidden_files_exactly_once(warehouse, tmp_path):
    query = FileIngestionJob(warehouse, str(tmp_path), [SALES]).start(
        every="100 milliseconds"
    )
    try:
        for sales_id, name in enumerate(["_b.csv", ".c.csv", "_late/d.csv"]):
            write_landing_files(
                tmp_path, {f"sales/{name}.tmp": csv_text(SALES, sales_line(sales_id))}
            )
            (tmp_path / f"sales/{name}.tmp").rename(tmp_path / f"sales/{name}")
            query.processAllAvailable()
    finally:
        query.stop()
    ingest_files(warehouse, str(tmp_path))
    assert collect_values(RawTable(warehouse, SALES).read(), "sales_id") == [0, 1, 2]
