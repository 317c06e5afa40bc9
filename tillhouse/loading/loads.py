"""Strict (all-or-nothing) loads from a landing area, and dry-run validation."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loading.changes import MODIFIED_FILE_CONDITION, UNCHANGED, with_status
from tillhouse.loading.raw_table import NEW_FILE_CONDITION, Load, RawTable
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_files import (
    VALID_FILE_CONDITION,
    FeedFolder,
    parse_lines,
    with_validation_results,
)
from tillhouse.sources.schemas import FEEDS, Feed
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED, ABORTED = "loaded", "aborted"


@dataclass(frozen=True)
class LoadResult:
    """The result of a strict load. ``files_matched`` counts all of the feed's files, including those already loaded.

    ``files_changed`` counts previously loaded files whose content has changed or that have been deleted.
    """

    feed: str
    status: str
    files_matched: int
    rows_loaded: int
    files_changed: int = 0


def load_feed(
    warehouse: Warehouse, landing_dir: str, feed: Feed, load_date: date
) -> LoadResult:
    """Append a feed's new files to its raw table. Abort the whole load if any header or record is invalid."""
    raw_table = RawTable(warehouse, feed)
    source = FeedFolder(warehouse.spark, landing_dir, feed)
    inventory = raw_table.inventory(source)
    matched_count, new_count, modified_count = inventory.selectExpr(
        "count(bytes)",
        f"count_if({NEW_FILE_CONDITION})",
        f"count_if({MODIFIED_FILE_CONDITION})",
    ).first()
    changed_count = (
        _warn_about_changed_files(source, inventory.filter(MODIFIED_FILE_CONDITION))
        if modified_count
        else 0
    )
    if not new_count:
        return LoadResult(feed.name, LOADED, matched_count, 0, changed_count)
    load = Load(raw_table, source, inventory, load_date)
    if load.files_refused:
        log.warning(
            "not loading %s: %d of its new files are faulty",
            source.folder.uri,
            load.files_refused,
        )
        return LoadResult(feed.name, ABORTED, matched_count, 0, changed_count)
    load.commit_sound_files()
    log.info(
        "loaded %d records from %d new files of %s",
        load.records,
        load.files,
        source.folder.uri,
    )
    return LoadResult(feed.name, LOADED, matched_count, load.records, changed_count)


def _warn_about_changed_files(source: FeedFolder, modified_files: DataFrame) -> int:
    changed_files = with_status(source, modified_files).filter(
        F.col("status") != UNCHANGED
    )
    count, example_path = changed_files.agg(F.count("*"), F.min("file_path")).first()
    if count:
        log.warning(
            "%d loaded files, such as %s, have changed or vanished; their rows stay as loaded",
            count,
            example_path,
        )
    return count


def validate_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dry-run a strict load: validate each file and report whether its feed would load. No tables are modified."""

    def parse_feed(feed: Feed) -> tuple[DataFrame, DataFrame]:
        source = FeedFolder(spark, landing_dir, feed)
        listing = source.files()
        parsed_lines = parse_lines(source.lines(listing), feed).drop(*feed.columns)
        return listing.select("file_path", F.lit(feed.name).alias("feed")), parsed_lines

    listings, parsed_feeds = zip(*map_concurrently(spark, parse_feed, FEEDS))
    files = materialize(
        with_validation_results(union_all(listings), union_all(parsed_feeds)).drop(
            "checksum"
        )
    )
    feed_status = files.groupBy("feed").agg(
        F.bool_and(F.expr(VALID_FILE_CONDITION)).alias("feed_loadable")
    )
    return lookup(files, feed_status, "feed").select(*files.columns, "feed_loadable")
