"""Entry points that build each model from a data directory and publish it to a scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF
from tillhouse.models.enrichment import Dimensions
from tillhouse.models.graph import MODELS, define_models, get_upstream_raw_tables
from tillhouse.models.marts import with_sales_times_as_text
from tillhouse.models.staging import Staging
from tillhouse.sources.folder import attach_table, read_raw_tables, read_table
from tillhouse.storage.warehouse import MARTS, Warehouse


def stg_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with title-cased names."""
    return _publish_staging_view(spark, data_dir, "stg_categories")


def stg_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities with title-cased names and trimmed zip codes."""
    return _publish_staging_view(spark, data_dir, "stg_cities")


def stg_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with title-cased names and trimmed codes."""
    return _publish_staging_view(spark, data_dir, "stg_countries")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with title-cased names, and trimmed initials and addresses."""
    return _publish_staging_view(spark, data_dir, "stg_customers")


def stg_employees(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Return employees with title-cased names, decoded gender and future birth dates set to null."""
    return _publish_staging_view(spark, data_dir, "stg_employees", as_of)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with title-cased name, class and flags."""
    return _publish_staging_view(spark, data_dir, "stg_products")


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with missing dates flagged and replaced by a sentinel value."""
    return with_sales_times_as_text(_publish_staging_view(spark, data_dir, "stg_sales"))


def int_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city and country lookup shared by the customer and employee dimensions."""
    return _define_model(spark, data_dir, "int_locations")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: cleaned customers with their city and country."""
    return _publish_mart(spark, data_dir, "dim_customers")


def dim_employees(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Build the employee dimension: cleaned employees with their city and country."""
    return _publish_mart(spark, data_dir, "dim_employees", as_of)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: cleaned products with their category."""
    return _publish_mart(spark, data_dir, "dim_products")


def fct_sales(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Build the sales fact table: every line with revenue, calendar keys, product, customer and sales person."""
    warehouse = Warehouse.scratch(spark)
    raw_tables = read_raw_tables(spark, data_dir)
    enriched_df = Dimensions.publish(warehouse, raw_tables, Staging(as_of)).enrich(
        raw_tables["raw_sales"]
    )
    return with_sales_times_as_text(
        warehouse.publish_table(
            MARTS, "fct_sales", enriched_df, partition_by="sales_month"
        )
    )


def _publish_staging_view(
    spark: SparkSession, data_dir: str, name: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    attach_table(warehouse, data_dir, *get_upstream_raw_tables(name))
    return MODELS[name].publish(warehouse, {}, Staging(as_of))


def _define_model(
    spark: SparkSession, data_dir: str, name: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    raw_tables = {
        table: read_table(spark, data_dir, table)
        for table in get_upstream_raw_tables(name)
    }
    return define_models(raw_tables, Staging(as_of), name)[name]


def _publish_mart(
    spark: SparkSession, data_dir: str, name: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    return Warehouse.scratch(spark).publish_table(
        MARTS, name, _define_model(spark, data_dir, name, as_of)
    )
