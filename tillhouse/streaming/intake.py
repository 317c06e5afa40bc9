"""Ingest CSV files into the raw tables as they land."""

from collections.abc import Sequence
from datetime import date
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.loading.raw_table import NEW_FILE_CONDITION, Load, RawTable
from tillhouse.operators.frames import union_all
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_files import FeedFolder
from tillhouse.sources.file_tree import stream_listings
from tillhouse.sources.schemas import FEEDS, Feed
from tillhouse.storage.folder import Folder
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import RAW, Warehouse
from tillhouse.streaming.job import StreamingJob


class FileIngestionJob(StreamingJob):
    """Ingests each feed file exactly once. Invalid files are recorded and skipped until they are fixed.

    The raw tables' load receipts determine which files are new. Replaying a micro-batch after a crash is
    therefore idempotent, and files already ingested by a batch load are skipped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing: str,
        feeds: Sequence[Feed] = FEEDS,
        load_date: date | None = None,
    ):
        self.warehouse = warehouse
        self.landing = Folder(warehouse.spark, landing).uri
        self.sources = [FeedFolder(warehouse.spark, landing, feed) for feed in feeds]
        self.load_date = load_date

    def writer(self) -> DataStreamWriter:
        patterns = {
            source.feed.name: source.feed.csv.file_pattern for source in self.sources
        }
        checkpoint_path = self.warehouse.path(
            RAW, f"intakes/{uuid5(NAMESPACE_URL, f'{self.landing} {patterns}')}"
        )
        listings = stream_listings(self.warehouse.spark, self.landing, patterns)
        return listings.writeStream.foreachBatch(self._load).option(
            "checkpointLocation", checkpoint_path
        )

    def _load(self, listing_df: DataFrame, batch_id: int) -> None:
        files = materialize(listing_df)

        def load_feed(source: FeedFolder) -> None:
            raw_table = RawTable(self.warehouse, source.feed)
            inventory = raw_table.inventory(
                source,
                files.filter(F.col("file_path").startswith(f"{source.feed.name}/")),
            )
            if not inventory.filter(NEW_FILE_CONDITION).isEmpty():
                Load(
                    raw_table, source, inventory, self.load_date or date.today()
                ).commit_sound_files()

        map_concurrently(self.warehouse.spark, load_feed, self.sources)


def ingest_files(
    warehouse: Warehouse, landing: str, load_date: date | None = None
) -> None:
    """Ingest the pending files for all feeds, then stop."""
    FileIngestionJob(warehouse, landing, FEEDS, load_date).catch_up()


def load_history(warehouse: Warehouse, landing: str) -> DataFrame:
    """Return the path, feed and row count of each file in ``landing`` that added rows to a raw table."""

    def get_feed_history(feed: Feed) -> DataFrame:
        receipts = RawTable(warehouse, feed).receipts(
            FeedFolder(warehouse.spark, landing, feed)
        )
        return receipts.filter("taken AND records > 0").withColumn(
            "feed", F.lit(feed.name)
        )

    return union_all(map(get_feed_history, FEEDS)).selectExpr(
        "file_path", "feed", "records AS rows_loaded"
    )
