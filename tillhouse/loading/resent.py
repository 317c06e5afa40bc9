"""Detect duplicate files resent under a different name. Loads track files by path and would ingest both copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_files import FeedFolder
from tillhouse.sources.schemas import FEEDS, Feed
from tillhouse.storage.scratch import materialize

FINGERPRINT_COLUMNS = ("feed", "records", "first_sum", "second_sum")


def find_resent_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return files that duplicate another file in the same feed, with ``same_as`` set to the first copy by path.

    Line order, line endings, empty lines and files without records are ignored. Each file is fingerprinted by
    two sums of 64-bit line hashes, which can be aggregated across any number of tasks.
    """

    def read_feed_lines(feed: Feed) -> DataFrame:
        return (
            FeedFolder(spark, landing_dir, feed)
            .lines()
            .withColumn("feed", F.lit(feed.name))
        )

    hash_sums = [
        F.sum(F.xxhash64(F.lit(name), "text").cast("decimal(19,0)")).alias(name)
        for name in FINGERPRINT_COLUMNS[2:]
    ]
    files = materialize(
        union_all(map_concurrently(spark, read_feed_lines, FEEDS))
        .filter("text <> ''")
        .groupBy("feed", "file_path")
        .agg((F.count("*") - 1).alias("records"), *hash_sums)
        .filter("records > 0")
    )
    fingerprints = files.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("file_path").alias("same_as"), F.count("*").alias("files")
    )
    duplicates = lookup(
        files, fingerprints.filter("files > 1"), FINGERPRINT_COLUMNS, "inner"
    ).filter("file_path <> same_as")
    return duplicates.select("file_path", "feed", "records", "same_as")
