"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk, accessed through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(path)
        self.uri: str = self._root.toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._root)

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        folder = self._child(subfolder)
        if not self._files.exists(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(folder)
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")
