"""Intermediate tables materialized to the cluster's shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import setting
from tillhouse.storage.scratch import materialize, new_scratch_path

Store = Callable[[DataFrame], DataFrame]

SHUFFLE_FILE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back. Its shuffle files are cleaned up immediately."""
    with setting(df.sparkSession, SHUFFLE_FILE_CLEANUP_KEY, "true"):
        return materialize(df, path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames with ``keep`` in a temporary directory, deleted on exit."""
    work_dir = new_scratch_path(spark, "work")
    table_ids = count()
    try:
        yield lambda df: keep(df, f"{work_dir}/{next(table_ids)}")
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(work_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
