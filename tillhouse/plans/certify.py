"""Build marts that pass every declared quality check from the valid subset of the raw data.

Real feeds always contain some invalid rows, so a gated build on them publishes nothing. This pipeline first
deduplicates by id and quarantines rows that would fail a check, then validates the rest with the gated build.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.models.staging import Staging
from tillhouse.operators.frames import Frames, create_literal_df
from tillhouse.operators.lookup import star_join
from tillhouse.operators.winners import greatest_row
from tillhouse.plans.build import PASSED, build_with_gates
from tillhouse.quality import ChecksFailed
from tillhouse.quality.checks import condition_of
from tillhouse.quality.declared import get_raw_row_checks
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.schemas import FEEDS, FOREIGN_KEYS, SALES, Feed
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import QUALITY, RAW, Warehouse

DEDUP_ORDER_COLUMNS = ("load_date", "modify_date")
REPORT_SCHEMA = "feed string, raw_rows bigint, superseded_rows bigint, held_back_rows bigint, certified_rows bigint"


def build_certified(
    warehouse: Warehouse, raw_tables: Frames, staging: Staging = Staging()
) -> DataFrame:
    """Publish the valid raw rows and their marts to a dedicated warehouse, and return a row count reconciliation."""
    report = publish_trusted_rows(warehouse, raw_tables)
    if (
        failed_models := build_with_gates(warehouse, staging)
        .filter(F.col("status") != PASSED)
        .collect()
    ):
        raise ChecksFailed(
            f"the trusted rows still don't build {', '.join(row.model for row in failed_models)}"
        )
    return report


def publish_trusted_rows(warehouse: Warehouse, raw_tables: Frames) -> DataFrame:
    """Publish the valid rows as the warehouse's raw tables, and return a row count reconciliation.

    Quarantined rows are published with their rejection reasons. A sale is also quarantined if its customer,
    product or sales person is.
    """
    spark = warehouse.spark
    if any(
        "file_path" in warehouse.table(RAW, feed.table).version.columns
        for feed in FEEDS
    ):
        raise ValueError(
            f"{warehouse.root} holds loaded raw tables, which the trusted rows must not replace"
        )
    master_feeds = [feed for feed in FEEDS if feed != SALES]
    report_rows = map_concurrently(
        spark,
        lambda feed: _certify(warehouse, feed, raw_tables[feed.table], {}),
        master_feeds,
    )
    parent_keys = {
        fk.column: warehouse.read(RAW, fk.parent.table).select(
            F.col(fk.parent.key).alias(fk.column)
        )
        for fk in FOREIGN_KEYS
        if fk.child == SALES
    }
    report_rows.append(_certify(warehouse, SALES, raw_tables[SALES.table], parent_keys))
    return create_literal_df(spark, report_rows, REPORT_SCHEMA)


def _certify(
    warehouse: Warehouse,
    feed: Feed,
    df: DataFrame,
    parent_keys: Mapping[str, DataFrame],
) -> tuple:
    checked_df = materialize(
        _with_rejection_reasons(_deduplicate_by_id(df, feed), feed, parent_keys)
    )
    valid_df = checked_df.filter("reasons = ''").drop("reasons")
    quarantined_df = checked_df.filter("reasons <> ''")
    raw_count, valid_count, quarantined_count = run_concurrently(
        warehouse.spark,
        df.count,
        lambda: warehouse.publish_table(RAW, feed.table, valid_df).count(),
        lambda: warehouse.publish_table(
            QUALITY, f"held_back_{feed.name}", quarantined_df
        ).count(),
    )
    return (
        feed.name,
        raw_count,
        raw_count - quarantined_count - valid_count,
        quarantined_count,
        valid_count,
    )


def _deduplicate_by_id(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest row for each id, plus all rows with a null id."""
    order_cols = [name for name in DEDUP_ORDER_COLUMNS if name in df.columns]
    return greatest_row(
        df.filter(all_not_null(feed.key)), [feed.key], order_cols
    ).union(df.filter(F.isnull(feed.key)))


def _with_rejection_reasons(
    df: DataFrame, feed: Feed, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    parent_lookups = {
        key: ids.withColumn(f"known_{key}", F.lit(True))
        for key, ids in parent_keys.items()
    }
    reasons = [
        *(
            F.when(condition_of(check), f"{check.kind}:{check.column}")
            for check in get_raw_row_checks(feed)
        ),
        *(
            F.when(all_not_null(key) & F.isnull(f"known_{key}"), f"relationships:{key}")
            for key in parent_keys
        ),
    ]
    return star_join(df, parent_lookups).select(
        *df.columns, F.concat_ws(",", *reasons).alias("reasons")
    )
