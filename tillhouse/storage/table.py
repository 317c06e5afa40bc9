"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so an interrupted job leaves a
partial table. Here each write goes to a new folder and is then committed by a small version file that lists
the table's folders. Files are never modified or deleted.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import rebalance_by
from tillhouse.sources.schemas import to_ddl
from tillhouse.storage.folder import Folder

WRITE_ID = "write_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32
CODEC_SETTING = "spark.sql.parquet.compression.codec"
CODEC = "zstd"
"""Used unless the session sets a codec. Snappy compresses names poorly once they overflow Parquet's dictionaries."""

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` stores job progress so that it is committed atomically with the data."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A table at ``path``. Reads see the version current when it was opened, plus this instance's commits.

    Designed for a single writer: a write fails if another writer has committed since the table was opened.
    Input for a partitioned table should be clustered on the partition column with ``rebalance_by``.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.root = Folder(spark, path)
        self.data_uri = f"{self.root.uri}/data"
        self.version = TableVersion()
        if version_files := [
            name for name in self.root.names("versions") if name.endswith(".json")
        ]:
            self.version = TableVersion(
                **json.loads(self.root.read_text(f"versions/{version_files[-1]}"))
            )
        self.partition_by = partition_by or self.version.partition_by

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self.version.number > 0

    @property
    def notes(self) -> CommitMetadata:
        """The metadata accumulated across all commits."""
        return self.version.notes

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partition values."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.root.uri}")
        return self._read_folders(
            self.version.folders if partitions is None else self._split(partitions)[0]
        )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        columns = self.version.columns
        paths = [f"{self.data_uri}/{folder}" for folder in folders]
        if not self.version.partition_by:
            return self.spark.read.schema(to_ddl(columns)).parquet(*paths)
        # Spark treats the per-write folders as an extra partition level.
        reader = self.spark.read.schema(to_ddl({**columns, WRITE_ID: "string"})).option(
            "basePath", self.data_uri
        )
        return reader.parquet(*paths).selectExpr(*columns)

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, [], metadata)

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append ``df``, creating the table if needed."""
        self._write(df, self.version.folders, metadata)

    def append_merging(
        self, df: DataFrame, metadata: CommitMetadata | None = None, every: int = 32
    ) -> None:
        """Append with tiered compaction, for partitioned tables written only this way, such as streaming sinks.

        By default, every 32nd write compacts the previous 31, every 1,024th also the 31 compacted folders before
        those, and so on. Folder count and write amplification thus grow logarithmically with the number of writes.
        """
        write_count = self.version.number + 1
        folders = self.version.folders
        num_retained = len(folders)
        while write_count % every == 0:
            write_count = write_count // every
            num_retained = max(num_retained - every + 1, 0)
        if folders[num_retained:]:
            df = rebalance_by(
                df.unionByName(self._read_folders(folders[num_retained:])),
                self.partition_by,
            )
        self._write(df, folders[:num_retained], metadata)

    def replace_partitions(
        self,
        partitions: Collection,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, clearing those for which it has no rows."""
        self._write(df, self._split(partitions)[1], metadata)

    def new_folder(self) -> str:
        """Generate a unique folder name under ``data_uri``, for writers that audit files before committing."""
        return f"{WRITE_ID}=w{uuid4().hex}"

    def write_folder(self, df: DataFrame, fitting: bool) -> str:
        """Write ``df`` to a new, uncommitted folder. If ``fitting`` is true, its schema must match the table's."""
        if fitting and dict(df.dtypes) != self.version.columns:
            raise ValueError(
                f"columns {df.dtypes} don't fit those of {self.root.uri}: {self.version.columns}"
            )
        folder = self.new_folder()
        if self.partition_by:
            _enable_concurrent_partition_writers(df.sparkSession)
        codec = self.spark.conf.get(CODEC_SETTING, CODEC)
        df.write.parquet(
            f"{self.data_uri}/{folder}",
            partitionBy=self.partition_by,
            compression=codec,
        )
        return folder

    def commit(
        self,
        columns: Mapping[str, str],
        folders: Sequence[str],
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Commit a new table version consisting of the given folders under ``data_uri``."""
        all_metadata = {**self.notes, **(metadata or {})}
        version = TableVersion(
            self.version.number + 1,
            dict(columns),
            self.partition_by,
            list(folders),
            all_metadata,
        )
        self.root.create_text(
            f"versions/{version.number:010d}.json", json.dumps(asdict(version))
        )
        self.version = version

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes, for retention cleanup while no job is running."""
        active_folders = {folder.partition("/")[0] for folder in self.version.folders}
        return [
            f"{self.data_uri}/{name}"
            for name in self.root.names("data")
            if name not in active_folders
        ]

    def _write(
        self,
        df: DataFrame,
        retained_folders: list[str],
        metadata: CommitMetadata | None,
    ) -> None:
        columns = self.version.columns if retained_folders else dict(df.dtypes)
        self.commit(
            columns,
            [*retained_folders, self.write_folder(df, fitting=bool(retained_folders))],
            metadata,
        )

    def _split(self, partitions: Collection) -> tuple[list[str], list[str]]:
        """Split the partition folders into those matching the given values and the rest."""
        partition_values = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        matched, unmatched = [], []
        for folder in self.version.folders:
            for leaf in self._partition_folders(folder):
                (
                    matched
                    if unquote(leaf.rpartition("=")[2]) in partition_values
                    else unmatched
                ).append(leaf)
        return matched, unmatched

    def _partition_folders(self, folder: str) -> list[str]:
        if "/" in folder:
            return [folder]
        names = self.root.names(f"data/{folder}")
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]


def _enable_concurrent_partition_writers(spark: SparkSession) -> None:
    """Let each task keep one file open per output partition, unless the session already sets a writer limit.

    Otherwise Spark first sorts all of the task's full-width rows. It still sorts the remaining rows once the
    limit is reached. The setting is not restored, because other writes may be running in the same session.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
