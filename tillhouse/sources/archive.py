"""Restore a landing area from an archive table that stores one source file per row."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.file_tree import resolve_file_system
from tillhouse.sources.folder import read_table
from tillhouse.storage.folder import Folder
from tillhouse.storage.scratch import new_scratch_path


def restore_files(archive: DataFrame, landing: str) -> str:
    """Write each row's ``file_text`` to ``file_path`` under ``landing``, and return ``landing``.

    Files are written on the executors. Task retries are idempotent: they write the same bytes to the same paths.
    """
    landing_uri = Folder(archive.sparkSession, landing).uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(landing_uri)
        for batch in batches:
            for path, text in zip(*batch.to_pydict().values()):
                if ".." in path.split("/"):
                    raise ValueError(
                        f"archived path {path!r} leads out of the landing area"
                    )
                target_path = f"{root}/{path}"
                fs.create_dir(target_path.rpartition("/")[0])
                with fs.open_output_stream(target_path, compression=None) as stream:
                    stream.write((text or "").encode())
            yield batch.select(["file_path"])

    restored_paths = archive.select("file_path", "file_text").mapInArrow(
        write_files, "file_path string"
    )
    restored_paths.write.format("noop").mode("append").save()
    return landing


def restore_to_scratch_landing(
    spark: SparkSession, data_dir: str, archive_name: str
) -> str:
    """Restore an archive table from ``data_dir`` to a scratch landing area and return its path."""
    return restore_files(
        read_table(spark, data_dir, archive_name), new_scratch_path(spark, archive_name)
    )
