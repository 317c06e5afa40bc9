"""Named queries that run customer analytics on a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers import behaviour, golden, identity
from tillhouse.defaults import AS_OF
from tillhouse.sources.folder import read_table, read_tables
from tillhouse.storage.warehouse import MARTS, Warehouse


def customer_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and publish each customer's profile: purchase history, value and favourite product."""
    tables = read_tables(spark, data_dir, "raw_sales", "raw_products", "raw_customers")
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.publish_table(
        MARTS, "customer_profile", behaviour.build_customer_profiles(*tables)
    )


def customer_rfm_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value."""
    return behaviour.compute_rfm_segments(
        *read_tables(spark, data_dir, "raw_sales", "raw_products"), as_of
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by first-purchase month."""
    return behaviour.cohort_retention(read_table(spark, data_dir, "raw_sales"))


def customer_flows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count new, retained, returning and lapsing customers per month."""
    return behaviour.compute_monthly_flows(
        read_table(spark, data_dir, "raw_sales"), as_of
    )


def customer_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate account pairs by exact address and fuzzy name match."""
    return identity.find_duplicate_pairs(read_table(spark, data_dir, "raw_customers"))


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into households by shared surname and address, including historical addresses."""
    return identity.resolve_households(
        *read_tables(spark, data_dir, "raw_customers", "customer_updates")
    )


def customer_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to a person ID for person-level reporting."""
    return identity.resolve_persons(
        *read_tables(spark, data_dir, "raw_customers", "customer_updates")
    )


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per person, reconciling typos, address changes and name changes across accounts."""
    tables = read_tables(
        spark, data_dir, "raw_customers", "customer_updates", "raw_cities", "raw_sales"
    )
    return golden.build_golden_records(customer_persons(spark, data_dir), *tables)
