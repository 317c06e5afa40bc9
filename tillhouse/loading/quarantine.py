"""Lenient loads for manual exports: load valid records and quarantine invalid ones with a rejection reason."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.loading.loads import LOADED
from tillhouse.loading.raw_table import Load, RawTable
from tillhouse.operators.lookup import lookup
from tillhouse.sources.csv_files import BAD_VALUE, EMPTY, HEADER, RECORD, FeedFolder
from tillhouse.sources.schemas import Feed
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import RAW, Warehouse

BAD_HEADER = "bad_header"


def get_quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of lines rejected by ``load_with_quarantine``, with folder, file, line number and reason."""
    return warehouse.table(RAW, f"quarantined_{feed.name}")


def load_with_quarantine(
    warehouse: Warehouse, landing_dir: str, feed: Feed, load_date: date
) -> DataFrame:
    """Append the valid records from a feed's new files to its raw table, and the rest to its quarantine table.

    Returns this run's records, with ``line_number``, ``text`` and ``outcome``: loaded, bad_header (which
    applies to every record in the file), bad_field_count or bad_value.
    """
    raw_table = RawTable(warehouse, feed)
    source = FeedFolder(warehouse.spark, landing_dir, feed)
    load = Load(raw_table, source, raw_table.inventory(source), load_date, lenient=True)
    records = _records_with_outcome(load.lines)
    if load.files:
        is_loaded = F.col("outcome") == LOADED
        _append_to_quarantine(
            get_quarantine_table(warehouse, feed),
            source.folder.uri,
            records.filter(~is_loaded),
        )
        load.commit(records.filter(is_loaded))
    return records


def _records_with_outcome(lines: DataFrame) -> DataFrame:
    kind = F.col("kind")
    outcome = (
        F.when(~F.col("header_ok"), BAD_HEADER)
        .when(kind == RECORD, LOADED)
        .when(kind == HEADER, BAD_VALUE)
        .otherwise(kind)
    )
    return (
        lookup(
            lines.filter(kind != EMPTY),
            materialize(_compute_line_offsets(lines)),
            ["file_path", "block_start"],
            "inner",
        )
        .withColumn("line_number", F.col("position") + F.col("shift"))
        .filter("line_number > header_line")
        .select(*lines.columns, "line_number", outcome.alias("outcome"))
    )


def _compute_line_offsets(lines: DataFrame) -> DataFrame:
    """For each file split, compute the offset (``shift``) from position to line number, and locate the file's header.

    The running sum uses only per-split counts, so no single task has to process an entire file.
    """
    kind, position = F.col("kind"), F.col("position")
    splits = lines.groupBy("file_path", "block_start").agg(
        F.count("*").alias("lines"),
        F.max(position).alias("last_position"),
        F.min(F.when(kind != EMPTY, position)).alias("first_text"),
        F.min(F.when(kind == HEADER, position)).alias("first_header"),
    )
    file_window = Window.partitionBy("file_path")
    offsets = splits.withColumn(
        "shift",
        F.sum("lines").over(file_window.orderBy("block_start"))
        - F.col("last_position"),
    )
    first_nonempty_line, first_header_line = (
        F.min(F.col(name) + F.col("shift")).over(file_window)
        for name in ("first_text", "first_header")
    )
    return offsets.select(
        "file_path",
        "block_start",
        "shift",
        first_nonempty_line.alias("header_line"),
        first_nonempty_line.eqNullSafe(first_header_line).alias("header_ok"),
    )


def _append_to_quarantine(table: Table, folder: str, rejected: DataFrame) -> None:
    if table.exists:
        # Skip files already quarantined by a run that stopped between its quarantine and raw table commits.
        quarantined_files = (
            table.read()
            .filter(F.col("folder") == folder)
            .select("file_path")
            .distinct()
        )
        rejected = lookup(rejected, quarantined_files, "file_path", "left_anti")
    entries = rejected.selectExpr(
        "file_path", "line_number", "outcome AS reason", "text AS rejected_text"
    )
    table.append(entries.select(F.lit(folder).alias("folder"), "*"))
