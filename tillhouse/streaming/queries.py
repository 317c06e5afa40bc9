"""Queries that replay a data directory's full history through each streaming job, restarting between deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF
from tillhouse.models.enrichment import Dimensions
from tillhouse.models.marts import with_sales_times_as_text
from tillhouse.models.staging import Staging
from tillhouse.sources.folder import read_raw_tables, read_table, read_tables
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.intake import load_history
from tillhouse.streaming.replay import replay_files, replay_sales
from tillhouse.streaming.sales import (
    CustomerTotalsAggregator,
    DailyRevenueAggregator,
    DeliveryMonitor,
    SalesDeduplicator,
    WideSalesAppender,
)


def stream_load_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file exactly once, in arrival order, and return the load history."""
    warehouse, landing = _create_scratch_warehouse_and_inbox(spark)
    replay_files(read_table(spark, data_dir, "landing_files"), warehouse, landing)
    return load_history(warehouse, landing)


def stream_fact_append(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Build the wide sales table by enriching and appending sales as they arrive."""
    warehouse, inbox = _create_scratch_warehouse_and_inbox(spark)
    raw_tables = read_raw_tables(spark, data_dir)
    job = WideSalesAppender(
        warehouse, inbox, Dimensions.publish(warehouse, raw_tables, Staging(as_of))
    )
    return with_sales_times_as_text(replay_sales(raw_tables["raw_sales"], job))


def stream_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, keeping the first arrival no matter how late a duplicate arrives."""
    return replay_sales(
        read_table(spark, data_dir, "raw_sales"),
        SalesDeduplicator(*_create_scratch_warehouse_and_inbox(spark)),
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate revenue by sale date and category, including late-arriving sales."""
    sales, products = read_tables(spark, data_dir, "raw_sales", "raw_products")
    return replay_sales(
        sales,
        DailyRevenueAggregator(*_create_scratch_warehouse_and_inbox(spark), products),
    )


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each customer's totals and latest invoice from out-of-order sales."""
    sales, products = read_tables(spark, data_dir, "raw_sales", "raw_products")
    return replay_sales(
        sales,
        CustomerTotalsAggregator(*_create_scratch_warehouse_and_inbox(spark), products),
    )


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log data quality and lateness metrics per load date as sales arrive."""
    sales, customers, products = read_tables(
        spark, data_dir, "raw_sales", "raw_customers", "raw_products"
    )
    return replay_sales(
        sales,
        DeliveryMonitor(
            *_create_scratch_warehouse_and_inbox(spark), customers, products
        ),
    )


def _create_scratch_warehouse_and_inbox(spark: SparkSession) -> tuple[Warehouse, str]:
    return Warehouse.scratch(spark), new_scratch_path(spark, "inbox")
