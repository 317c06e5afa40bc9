"""Scratch space that is shared by all executors and survives executor loss.

Each Spark application gets a subfolder under the cluster's ``spark.checkpoint.dir``. As with Spark's own
checkpoints, cleanup is left to the cluster's retention policy.
"""

from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, falling back to a temporary directory only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    return f"file:{_get_process_temp_dir().name}"


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/tillhouse-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, preserving its partitions."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Unlike a checkpoint, this gives size statistics and column pruning."""
    path = path or new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
