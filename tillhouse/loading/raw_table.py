"""Per-feed raw tables that track which files have been loaded."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import Frames, create_literal_df
from tillhouse.operators.lookup import lookup
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_files import (
    RECORD,
    VALID_FILE_CONDITION,
    FeedFolder,
    parse_lines,
    with_validation_results,
)
from tillhouse.sources.file_tree import LISTING_DDL
from tillhouse.sources.schemas import FEEDS, Feed, to_ddl
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import RAW, Warehouse

LINEAGE_COLUMNS = {"load_date": "date", "file_path": "string"}
RECEIPT_SCHEMA = f"{LISTING_DDL}, header_ok boolean, records bigint, malformed_records bigint, checksum bigint, taken boolean"
NEW_FILE_CONDITION = "receipt IS NULL"


class RawTable:
    """A table of the feed's columns plus ``load_date`` and ``file_path``, with a receipt (load metadata) per file.

    A load's records and receipts are committed atomically. If a job is interrupted, each file is
    therefore either both loaded and tracked, or neither.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.warehouse = warehouse
        self.feed = feed
        self.columns = {**feed.columns, **LINEAGE_COLUMNS}
        self.table = warehouse.table(RAW, feed.table)

    def read(self) -> DataFrame:
        """Return all rows loaded so far."""
        return (
            self.table.read()
            if self.table.exists
            else create_literal_df(self.warehouse.spark, [], to_ddl(self.columns))
        )

    def register(self) -> None:
        """Update the catalog entry to include all committed loads."""
        self.warehouse.register_appended(RAW, self.feed.table, self.table, self.columns)

    def start_from(self, history: DataFrame) -> None:
        """Seed a new table with a copy of rows loaded elsewhere. Do nothing if the table already exists."""
        if not self.table.exists:
            seed_df = history.withColumns(
                {
                    name: F.lit(None)
                    for name in LINEAGE_COLUMNS
                    if name not in history.columns
                }
            )
            self.table.append(
                seed_df.select(
                    *(
                        F.col(name).cast(data_type)
                        for name, data_type in self.columns.items()
                    )
                )
            )

    def receipts(self, source: FeedFolder) -> DataFrame:
        """Return a folder's load history: each file's validation results and whether it was accepted (``taken``)."""
        paths = [
            f"{self.table.root.uri}/{folder}" for folder in self.receipt_folders(source)
        ]
        return self.warehouse.spark.read.schema(RECEIPT_SCHEMA).parquet(*paths)

    def receipt_folders(self, source: FeedFolder) -> list[str]:
        """Return the receipt folder of each committed load from ``source``, relative to the table root."""
        return self.table.notes.get(source.folder.uri, [])

    def inventory(
        self, source: FeedFolder, files: DataFrame | None = None
    ) -> DataFrame:
        """Join the folder's files, or the stored listing ``files``, to the ``receipt`` of each loaded file.

        Files that were loaded and later deleted are included, with a null size.
        """
        accepted_receipts = (
            self.receipts(source)
            .filter("taken")
            .select("file_path", F.struct("*").alias("receipt"))
        )
        files = source.files() if files is None else files
        if not self.receipt_folders(source):
            return files.withColumn(
                "receipt",
                F.lit(None).cast(accepted_receipts.schema["receipt"].dataType),
            )
        return materialize(files.join(accepted_receipts, "file_path", "full"))


class Load:
    """A write-audit-publish load of the new files in a folder's ``inventory``.

    Each file is read and parsed once, and its lines are written partitioned by ``kind``. They are not visible in
    the table until the commit, which usually just adds the record partition without rewriting it. A ``lenient``
    load also accepts invalid files, and retains the raw text of every line so the caller can quarantine bad ones.
    """

    def __init__(
        self,
        raw_table: RawTable,
        source: FeedFolder,
        inventory: DataFrame,
        load_date: date,
        lenient: bool = False,
    ):
        self._raw = raw_table
        self._folder = raw_table.table.new_folder()
        new_files = inventory.filter(NEW_FILE_CONDITION).drop("receipt")
        parsed_lines = parse_lines(source.lines(new_files), raw_table.feed).withColumn(
            "load_date", F.lit(load_date)
        )
        output_lines = parsed_lines if lenient else parsed_lines.drop("text")
        self.lines = materialize(
            output_lines,
            f"{raw_table.table.data_uri}/{self._folder}",
            partition_by="kind",
        )

        receipt_folder = f"receipts/{uuid4().hex}"
        self._notes = {
            source.folder.uri: [*raw_table.receipt_folders(source), receipt_folder]
        }
        receipts = with_validation_results(new_files, self.lines).withColumn(
            "taken", F.lit(lenient) | F.expr(VALID_FILE_CONDITION)
        )
        self._receipts = materialize(
            receipts, f"{raw_table.table.root.uri}/{receipt_folder}"
        )
        self.files, self.files_refused, self.records = self._receipts.selectExpr(
            "count(*)", "count_if(NOT taken)", "coalesce(sum(records), 0)"
        ).first()

    def commit_sound_files(self) -> None:
        """Append the records from files that passed validation, and mark those files as loaded."""
        table = self._raw.table
        if self.files_refused:
            records = self.lines.filter(F.col("kind") == RECORD)
            self.commit(
                lookup(
                    records,
                    self._receipts.filter("NOT taken"),
                    "file_path",
                    "left_anti",
                )
            )
        elif self.files:
            new_folders = [f"{self._folder}/kind={RECORD}"] if self.records else []
            table.commit(
                self._raw.columns, [*table.version.folders, *new_folders], self._notes
            )

    def commit(self, records: DataFrame) -> None:
        """Append ``records``, a subset of this load's lines, and mark the accepted files as loaded."""
        self._raw.table.append(records.select(*self._raw.columns), self._notes)


def copy_history(warehouse: Warehouse, raw_tables: Frames) -> None:
    """Seed the raw tables of a new warehouse from those of an existing one."""
    map_concurrently(
        warehouse.spark,
        lambda feed: RawTable(warehouse, feed).start_from(raw_tables[feed.table]),
        FEEDS,
    )


def register_raw_tables(warehouse: Warehouse) -> None:
    """Register every feed's committed loads in the catalog so that the staging views can read them."""
    map_concurrently(
        warehouse.spark, lambda feed: RawTable(warehouse, feed).register(), FEEDS
    )
