"""Detect files that were modified or deleted after loading. Loads track files by path and would miss these changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.loading.raw_table import RawTable
from tillhouse.operators.frames import union_all
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_files import FeedFolder
from tillhouse.sources.schemas import FEEDS, Feed
from tillhouse.storage.warehouse import Warehouse

UNCHANGED = "unchanged"
CHANGED = "changed"
MISSING = "missing"

MODIFIED_FILE_CONDITION = "receipt IS NOT NULL AND NOT (bytes <=> receipt.bytes AND modified_ns <=> receipt.modified_ns)"
"""Matches loaded files in an inventory that are missing or have a different size or modification time."""


def with_status(source: FeedFolder, loaded_files: DataFrame) -> DataFrame:
    """Add ``status`` to an inventory's loaded files. Only files with an unchanged size need to be checksummed."""
    same_size_files = loaded_files.filter("bytes = receipt.bytes")
    checksums = (
        source.lines(same_size_files)
        .groupBy("file_path")
        .agg(F.bit_xor("checksum").alias("checksum"))
    )
    is_changed = F.expr("bytes <> receipt.bytes OR checksum <> receipt.checksum")
    status = (
        F.when(F.isnull("bytes"), MISSING)
        .when(is_changed, CHANGED)
        .otherwise(UNCHANGED)
    )
    return loaded_files.join(checksums, "file_path", "left").select(
        *loaded_files.columns, status.alias("status")
    )


def audit_loaded_files(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Report whether each file loaded from ``landing_dir`` still has the same content, ignoring modification time."""

    def audit_feed(feed: Feed) -> DataFrame:
        source = FeedFolder(warehouse.spark, landing_dir, feed)
        loaded_files = (
            RawTable(warehouse, feed).inventory(source).filter("receipt IS NOT NULL")
        )
        return with_status(source, loaded_files).withColumn("feed", F.lit(feed.name))

    return union_all(map_concurrently(warehouse.spark, audit_feed, FEEDS)).selectExpr(
        "file_path",
        "feed",
        "status",
        "receipt.bytes AS bytes_loaded",
        "bytes AS bytes_now",
        "receipt.records AS rows_loaded",
    )
