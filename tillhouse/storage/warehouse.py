"""Publish tables and views to the Spark catalog, with one namespace per layer."""

import re
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql_text import string_literal
from tillhouse.sources.schemas import to_ddl
from tillhouse.storage.folder import Folder
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.table import WRITE_ID, Table

RAW = "raw"
STAGING = "stg"
INTERMEDIATE = "int"
MARTS = "marts"
QUALITY, LEARNING = "quality", "learning"


class Warehouse:
    """Tables stored under ``root/<layer>/<name>`` and registered in the catalog as ``<target>_<layer>.<name>``."""

    def __init__(self, spark: SparkSession, root: str, target: str):
        if not re.fullmatch(r"[A-Za-z]\w*", target, re.ASCII):
            raise ValueError(
                f"a target's name is a letter followed by letters, digits or _, not {target!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.target = target
        self._layers: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder for a one-off run."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"run_{uuid4().hex[:12]}"
        )

    def path(self, layer: str, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str, partition_by: str | None = None) -> Table:
        """Open a table, which need not exist yet."""
        return Table(self.spark, self.path(layer, name), partition_by)

    def identifier(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view."""
        return f"{self.target}_{layer}.{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a published table or view."""
        return self.spark.table(self.identifier(layer, name))

    def create_layer(self, layer: str) -> None:
        """Create the layer's namespace if it doesn't exist."""
        if layer not in self._layers:
            location = string_literal(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.target}_{layer} LOCATION {location}"
            )
            self._layers.add(layer)

    def publish_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a view, and return it."""
        self.create_layer(layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier(layer, name)} AS {query}"
        )
        return self.read(layer, name)

    def publish_table(
        self, layer: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return it. Readers see the previous version until the write completes."""
        self._refuse_if_foreign(self.identifier(layer, name))
        table = self.table(layer, name, partition_by)
        table.replace(df)
        return self._show(layer, name, table)

    def reopen_table(self, layer: str, name: str) -> DataFrame:
        """Register a table published by an earlier run in this session's catalog, and return it."""
        return self._show(layer, name, self.table(layer, name))

    def register_appended(
        self, layer: str, name: str, table: Table, columns: Mapping[str, str]
    ) -> None:
        """Register an append-only table in the catalog, with one partition per committed write."""
        identifier = self.identifier(layer, name)
        self.create_layer(layer)
        self.spark.sql(
            _build_create_table_sql(
                identifier, {**columns, WRITE_ID: "int"}, table.data_uri, WRITE_ID
            )
        )
        partition_specs = [
            f"PARTITION ({WRITE_ID} = {index}) LOCATION {string_literal(f'{table.data_uri}/{folder}')}"
            for index, folder in enumerate(table.version.folders)
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {identifier} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

    def register_folder(
        self,
        layer: str,
        name: str,
        columns: Mapping[str, str],
        folder: str,
        partition_by: str | None = None,
    ) -> None:
        """Point an external table at a Parquet folder. The switch is atomic if the schema is unchanged."""
        identifier = self.identifier(layer, name)
        location = Folder(self.spark, folder).uri
        self.create_layer(layer)
        if self.spark.catalog.tableExists(identifier):
            self._refuse_if_foreign(identifier)
            if dict(self.read(layer, name).dtypes) == columns:
                self.spark.sql(
                    f"ALTER TABLE {identifier} SET LOCATION {string_literal(location)}"
                )
                return
            # The schema changed. Dropping an external table removes its catalog entry but keeps its files.
            self.spark.sql(f"DROP TABLE {identifier}")
        ddl_session = self.spark
        if partition_by:
            # A table created with this setting discovers partitions from its location instead of tracking
            # them in the catalog, so a single SET LOCATION switches all partitions atomically.
            ddl_session = self.spark.newSession()
            ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        ddl_session.sql(
            _build_create_table_sql(identifier, columns, location, partition_by)
        )

    def _refuse_if_foreign(self, identifier: str) -> None:
        catalog = self.spark.catalog
        if (
            catalog.tableExists(identifier)
            and catalog.getTable(identifier).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{identifier} exists and was not published by this warehouse"
            )

    def _show(self, layer: str, name: str, table: Table) -> DataFrame:
        df = table.read()
        (folder,) = table.version.folders
        self.register_folder(
            layer,
            name,
            table.version.columns,
            f"{table.data_uri}/{folder}",
            table.partition_by,
        )
        return df


def _build_create_table_sql(
    identifier: str, columns: Mapping[str, str], location: str, partition_by: str | None
) -> str:
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    return (
        f"CREATE TABLE IF NOT EXISTS {identifier} ({to_ddl(columns)}) "
        f"USING parquet {partition_clause} LOCATION {string_literal(location)}"
    )
