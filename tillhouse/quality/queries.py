"""Named queries that run data quality checks and audits on a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF
from tillhouse.models.graph import DIMENSIONS, MODELS, define_models
from tillhouse.models.staging import Staging
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.quality import arrivals, audits, cleansing, findings
from tillhouse.quality.checks import run_checks
from tillhouse.quality.declared import BUSINESS_RULES, MODEL_CHECKS, get_model_checks
from tillhouse.quality.profile import profile_tables
from tillhouse.session import map_concurrently
from tillhouse.sources.folder import read_raw_tables, read_table, read_tables
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import MARTS, Warehouse


def check_suite(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Count the failures of each of the 46 checks declared on the twelve models."""
    staging = Staging(as_of)
    fact = MODELS["fct_sales"]
    sources = [name for name, model in MODELS.items() if model.layer != MARTS]
    models = define_models(read_raw_tables(spark, data_dir), staging, *sources)
    # Several checks read each dimension, so materialize it to run its joins only once.
    dimensions = map_concurrently(
        spark, lambda model: materialize(model.define(models, staging)), DIMENSIONS
    )
    models.update((model.name, df) for model, df in zip(DIMENSIONS, dimensions))
    fact_df = fact.define(models, staging).select(
        *sorted({check.column for check in get_model_checks(fact.name)})
    )
    # Broadcast joins are cheaper to recompute than to materialize. Shuffle joins are not.
    models[fact.name] = (
        fact_df if all(map(fits_broadcast, dimensions)) else materialize(fact_df)
    )
    return run_checks(models, MODEL_CHECKS)


def check_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each business rule on the raw sales and employees."""
    results = run_checks(read_raw_tables(spark, data_dir), BUSINESS_RULES)
    return results.select("check_name", "failures", "passed")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in every raw table, distinguishing exact duplicates from conflicting versions."""
    return findings.find_duplicate_ids(read_raw_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in the raw tables, by row and column."""
    return findings.find_missing_values(read_raw_tables(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative prices, shelf lives, quantities and discounts."""
    return findings.find_negative_values(read_raw_tables(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan IDs across all seven foreign keys, with the number of rows each affects."""
    return findings.find_orphan_ids(read_raw_tables(spark, data_dir))


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, distinct values and blank or padded strings in every column of the raw tables."""
    return profile_tables(read_raw_tables(spark, data_dir))


def audit_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension IDs and measure the join fan-out they cause in the wide sales table."""
    return audits.find_join_fanout(read_raw_tables(spark, data_dir))


def audit_missing_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why customers and employees have no city and country, and how many sales are affected."""
    return audits.find_missing_geography(read_raw_tables(spark, data_dir))


def audit_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines differ in customer, salesperson, date or invoice number formatting."""
    return audits.find_inconsistent_invoices(read_table(spark, data_dir, "raw_sales"))


def audit_delivery_volumes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each day's sales load volume against its weekday baseline as missing, low, high or usual."""
    return arrivals.compute_delivery_volumes(
        read_table(spark, data_dir, "raw_sales"), as_of.date()
    )


def audit_month_completeness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure the completeness of each month's sales 1, 7, 30 and 90 days after month end."""
    return arrivals.compute_month_completeness(
        read_table(spark, data_dir, "raw_sales"), as_of.date()
    )


def reconcile_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile point-of-sale totals with recomputed net revenue by month."""
    return audits.reconcile_till_totals(
        *read_tables(spark, data_dir, "raw_sales", "raw_products")
    )


def dedup_exact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw sales, including those reloaded on a later date."""
    return cleansing.drop_exact_duplicates(read_table(spark, data_dir, "raw_sales"))


def quarantine_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split raw sales into clean and quarantine tables, and return each sale's status and rejection reasons."""
    clean, rejected = cleansing.split_sales(
        warehouse or Warehouse.scratch(spark), read_raw_tables(spark, data_dir)
    )
    accepted = clean.selectExpr(
        "sales_id", "load_date", "true AS accepted", "'' AS reasons"
    )
    return accepted.unionByName(
        rejected.selectExpr("sales_id", "load_date", "false AS accepted", "reasons")
    )
