"""Merge and as-of queries that replay a data folder's rows into a scratch warehouse by load date."""

from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF, INCREMENTS_FROM, UPSERTS_FROM
from tillhouse.functions.times import month_of
from tillhouse.history.prices import (
    build_price_history,
    join_price_as_of_sale,
    restate_at_latest_prices,
)
from tillhouse.models.enrichment import Dimensions
from tillhouse.models.marts import with_sales_times_as_text
from tillhouse.models.staging import Staging
from tillhouse.sources.folder import read_raw_tables, read_table, read_tables
from tillhouse.storage.warehouse import Warehouse


def sales_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the product price in effect at sale time."""
    sales, products, updates = read_tables(
        spark, data_dir, "raw_sales", "raw_products", "product_updates"
    )
    return join_price_as_of_sale(sales, build_price_history(products, updates))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each month's revenue would change if rebuilt at the latest prices."""
    sales, products, updates = read_tables(
        spark, data_dir, "raw_sales", "raw_products", "product_updates"
    )
    return restate_at_latest_prices(sales, build_price_history(products, updates))


def _get_batch_end_dates(sales: DataFrame, merge_from: date) -> list[date]:
    """Return the day before ``merge_from``, followed by each month's last load date from ``merge_from`` onwards."""
    by_month = sales.filter(F.col("load_date") >= merge_from).groupBy(
        month_of("load_date")
    )
    batch_ends = by_month.agg(F.max("load_date").alias("last_day")).collect()
    return [merge_from - timedelta(days=1), *sorted(row.last_day for row in batch_ends)]
