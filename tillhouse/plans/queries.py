"""End-to-end pipelines that run against a data folder and a scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF
from tillhouse.loading.raw_table import copy_history
from tillhouse.models.graph import define_models
from tillhouse.models.marts import with_sales_times_as_text
from tillhouse.models.staging import Staging
from tillhouse.plans.certify import build_certified, publish_trusted_rows
from tillhouse.plans.refresh import GATED_RUNS, refresh, refresh_with_gates
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.archive import restore_to_scratch_landing
from tillhouse.sources.folder import attach_table, read_raw_tables, read_table
from tillhouse.sources.schemas import FEEDS, Feed
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.warehouse import QUALITY, RAW, Warehouse


def certified_build(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Build marts that pass all checks from the trusted raw rows, and report the excluded row counts per feed."""
    return build_certified(
        Warehouse.scratch(spark), read_raw_tables(spark, data_dir), Staging(as_of)
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Run the daily job on the new files and return ``fct_sales``, or an empty DataFrame if a load aborts."""
    warehouse = Warehouse.scratch(spark)
    history = read_raw_tables(spark, data_dir)
    landing_dir, _ = run_concurrently(
        spark,
        lambda: restore_to_scratch_landing(spark, data_dir, "landing_files"),
        lambda: copy_history(warehouse, history),
    )
    models = refresh(warehouse, landing_dir, as_of).models
    if models is None:
        empty_tables = {name: df.filter("false") for name, df in history.items()}
        models = define_models(empty_tables, Staging(as_of), "fct_sales")
    return with_sales_times_as_text(models["fct_sales"])


def gated_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Return the reports of three gated runs seeded with the trusted raw rows: no files, new files, then backfill."""
    warehouse = Warehouse.scratch(spark)
    trusted_warehouse = Warehouse.scratch(spark)
    new_files_dir, backfill_dir, _ = run_concurrently(
        spark,
        lambda: restore_to_scratch_landing(spark, data_dir, "landing_files"),
        lambda: restore_to_scratch_landing(spark, data_dir, "backfill_files"),
        lambda: publish_trusted_rows(
            trusted_warehouse, read_raw_tables(spark, data_dir)
        ),
    )
    copy_history(warehouse, read_raw_tables(spark, trusted_warehouse.root))
    for landing_dir in (
        new_scratch_path(spark, "no-files"),
        new_files_dir,
        backfill_dir,
    ):
        refresh_with_gates(warehouse, landing_dir, as_of)
    return warehouse.table(QUALITY, GATED_RUNS).read()


def _warehouse_over(
    spark: SparkSession, data_dir: str, **overrides: DataFrame
) -> Warehouse:
    """Create a scratch warehouse from a data folder's raw tables, replacing any given in ``overrides``."""
    warehouse = Warehouse.scratch(spark)

    def register_raw_table(feed: Feed) -> None:
        if feed.table in overrides:
            warehouse.publish_table(RAW, feed.table, overrides[feed.table])
        else:
            attach_table(warehouse, data_dir, feed.table)

    map_concurrently(spark, register_raw_table, FEEDS)
    return warehouse
