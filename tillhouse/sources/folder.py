"""Read input tables from a directory of ``<name>.parquet`` datasets or from a warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import FEEDS, TABLE_COLUMNS, to_ddl
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import RAW, Warehouse

# By default, a file stream ignores files a week older than the newest one, which could skip late-arriving files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    raw_table = Table(spark, f"{data_dir}/{RAW}/{name}")
    if raw_table.exists:
        return raw_table.read().select(*TABLE_COLUMNS[name])
    return spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return every feed's raw table, keyed by table name."""
    return {feed.table: read_table(spark, data_dir, feed.table) for feed in FEEDS}


def attach_table(warehouse: Warehouse, data_dir: str, name: str) -> None:
    """Register an input table as an external table so the warehouse's staging views can read it in place."""
    raw_table = Table(warehouse.spark, f"{data_dir}/{RAW}/{name}")
    if raw_table.exists:
        warehouse.register_appended(RAW, name, raw_table, TABLE_COLUMNS[name])
    else:
        warehouse.register_folder(
            RAW, name, TABLE_COLUMNS[name], f"{data_dir}/{name}.parquet"
        )


def stream_table(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Stream Parquet files from ``inbox`` recursively, using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_COLUMNS[name]))
    return reader.options(
        recursiveFileLookup="true", **UNLIMITED_FILE_AGE_OPTIONS
    ).parquet(inbox)
