"""List and read the files under a folder on the executors, including hidden files.

Spark's file sources skip files and folders whose names start with a dot or an underscore, and hold the
listing in a single process. Here the listing is a DataFrame, and any subset of its files can be read.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase
from hashlib import sha256
from math import inf
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

LISTING_DDL = "file_path string, bytes bigint, modified_ns bigint"
LISTING_ARROW_TYPE = pa.struct(
    [("file_path", pa.string()), ("bytes", pa.int64()), ("modified_ns", pa.int64())]
)
LINE_DDL = (
    "file_path string, block_start bigint, position bigint, offset bigint, line binary"
)

READ_AHEAD_BYTES = 1 << 16


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class FileTree:
    """The files under ``uri`` whose name matches ``pattern``. All paths are relative to ``uri``."""

    uri: str
    pattern: str

    def walk(
        self, folders: Iterable[str], max_folders: float = inf
    ) -> Iterator[pa.RecordBatch]:
        """Recursively list the files in ``folders`` as batches of ``LISTING_ARROW_TYPE`` rows.

        Stop after visiting ``max_folders`` folders and emit the unvisited ones as rows with a null size.
        """
        (fs, root), pending_folders = resolve_file_system(self.uri), deque(folders)
        while pending_folders and max_folders > 0:
            folder, max_folders, matched_files = (
                pending_folders.popleft(),
                max_folders - 1,
                [],
            )
            entries = fs.get_file_info(
                FileSelector(f"{root}/{folder}", allow_not_found=True)
            )
            for entry in sorted(entries, key=lambda entry: entry.base_name):
                if entry.type == FileType.Directory:
                    pending_folders.append(f"{folder}/{entry.base_name}")
                elif entry.is_file and fnmatchcase(entry.base_name, self.pattern):
                    matched_files.append(
                        (f"{folder}/{entry.base_name}", entry.size, entry.mtime_ns)
                    )
            yield from _to_record_batches(matched_files)
        yield from _to_record_batches(
            [(folder, None, None) for folder in pending_folders]
        )

    def walk_each(
        self, folder_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run ``walk`` on the folders that an earlier walk left unvisited."""
        for batch in folder_batches:
            yield from self.walk(batch["file_path"].to_pylist())

    def lines(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the lines that start in each block as batches of ``LINE_DDL`` rows.

        A block consists of ``file_path``, ``bytes`` and a byte range. ``position`` is the line's index within
        the block, and ``offset`` is its byte offset in the file.
        """
        fs, root = resolve_file_system(self.uri)
        for path, size, start, end in (
            row for batch in blocks for row in zip(*batch.to_pydict().values())
        ):
            with fs.open_input_file(f"{root}/{path}") as file:
                if file.size() != size:
                    raise OSError(
                        f"{path} is still being written: it had {size} bytes and now has {file.size()}"
                    )
                first_line_start = _find_next_line_start(file, start, end)
                if first_line_start >= end:
                    continue
                data = file.read_at(
                    _find_next_line_start(file, end, size) - first_line_start,
                    first_line_start,
                )
            lines = pc.split_pattern(
                pa.array([data.removesuffix(b"\n")]), "\n"
            ).flatten()
            lengths = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
            columns = {
                "file_path": pa.repeat(path, len(lines)),
                "block_start": pa.repeat(start, len(lines)),
                "position": np.arange(len(lines)),
                "offset": first_line_start + np.cumsum(lengths) - lengths,
                "line": lines,
            }
            yield pa.record_batch(columns)


def _to_record_batches(rows: list[tuple]) -> list[pa.RecordBatch]:
    return (
        [pa.RecordBatch.from_struct_array(pa.array(rows, LISTING_ARROW_TYPE))]
        if rows
        else []
    )


def _find_next_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if no line starts before ``limit``."""
    if offset == 0:
        return 0
    for chunk_start in range(offset - 1, limit - 1, READ_AHEAD_BYTES):
        if (
            newline_index := file.read_at(
                min(READ_AHEAD_BYTES, limit - chunk_start), chunk_start
            ).find(b"\n")
        ) >= 0:
            return chunk_start + newline_index + 1
    return limit


def stream_listings(
    spark: SparkSession, uri: str, patterns: Mapping[str, str]
) -> DataFrame:
    """Return a stream that emits a micro-batch whenever a matching file is added or modified.

    ``patterns`` maps each watched folder to its file pattern. Each micro-batch lists all matching files
    as ``LISTING_ARROW_TYPE`` rows.
    """
    trees = {folder: FileTree(uri, pattern) for folder, pattern in patterns.items()}
    # Each stream needs its own data source registration, because Spark mutates its state without a lock.
    source_name = f"listings_{uuid4().hex}"

    class ListingDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return LISTING_DDL

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _ListingReader(trees)

    spark.dataSource.register(ListingDataSource)
    return spark.readStream.format(source_name).load()


@dataclass
class _ListingReader(DataSourceStreamReader):
    trees: Mapping[str, FileTree]

    def initialOffset(self) -> dict:
        return dict.fromkeys(self.trees, sha256().hexdigest())

    def latestOffset(self) -> dict:
        digests = {folder: sha256() for folder in self.trees}
        for folder, digest in digests.items():
            for batch in self.read(InputPartition(folder)):
                digest.update(batch.serialize())
        return {folder: digest.hexdigest() for folder, digest in digests.items()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return list(map(InputPartition, self.trees))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.trees[partition.value].walk([partition.value])
