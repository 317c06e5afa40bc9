"""Queries that run the loads on landing areas restored from a data directory's file archives."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF
from tillhouse.loading.loads import LOADED, load_feed, validate_files
from tillhouse.loading.quarantine import load_with_quarantine
from tillhouse.loading.raw_table import RawTable, copy_history
from tillhouse.loading.resent import find_resent_files
from tillhouse.operators.frames import create_literal_df
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.archive import restore_to_scratch_landing
from tillhouse.sources.folder import read_raw_tables
from tillhouse.sources.schemas import FEEDS, SALES, Feed
from tillhouse.storage.warehouse import Warehouse

LOAD_REPORT_SCHEMA = "source_table string, feed string, status string, files_matched bigint, rows_loaded bigint, rows_after bigint"


def load_entity_folders(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the new files and then the backfill into copies of the raw tables, all or nothing per feed."""
    warehouse = Warehouse.scratch(spark)
    new_files_dir, backfill_dir, _ = run_concurrently(
        spark,
        lambda: restore_to_scratch_landing(spark, data_dir, "landing_files"),
        lambda: restore_to_scratch_landing(spark, data_dir, "backfill_files"),
        lambda: copy_history(warehouse, read_raw_tables(spark, data_dir)),
    )

    def load_new_and_backfill(feed: Feed) -> list[tuple]:
        report = []
        for archive, landing_dir in (
            ("landing_files", new_files_dir),
            ("backfill_files", backfill_dir),
        ):
            result = load_feed(warehouse, landing_dir, feed, as_of.date())
            rows_after = RawTable(warehouse, feed).read().count()
            report.append(
                (
                    archive,
                    feed.name,
                    result.status,
                    result.files_matched,
                    result.rows_loaded,
                    rows_after,
                )
            )
        return report

    reports = map_concurrently(spark, load_new_and_backfill, FEEDS)
    return create_literal_df(
        spark, [row for report in reports for row in report], LOAD_REPORT_SCHEMA
    )


def load_sales_files(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the new sales files and return typed records with file paths, or no rows if any record is malformed."""
    warehouse = Warehouse.scratch(spark)
    load_feed(
        warehouse,
        restore_to_scratch_landing(spark, data_dir, "landing_files"),
        SALES,
        as_of.date(),
    )
    return RawTable(warehouse, SALES).read().drop("load_date")


def validate_backfill_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid headers and malformed records per backfill file, and which feeds a strict load would accept."""
    return validate_files(
        spark, restore_to_scratch_landing(spark, data_dir, "backfill_files")
    )


def load_backfill_quarantine(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the sales backfill, quarantining invalid records, and return the outcome of each record."""
    landing_dir = restore_to_scratch_landing(spark, data_dir, "backfill_files")
    is_loaded = F.col("outcome") == LOADED
    return load_with_quarantine(
        Warehouse.scratch(spark), landing_dir, SALES, as_of.date()
    ).select(
        "file_path",
        "line_number",
        "outcome",
        F.when(is_loaded, F.col("sales_id")).alias("sales_id"),
        F.when(~is_loaded, F.col("text")).alias("rejected_text"),
    )


def audit_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new files that duplicate another file's content and would cause it to be loaded twice."""
    return find_resent_files(
        spark, restore_to_scratch_landing(spark, data_dir, "landing_files")
    )
