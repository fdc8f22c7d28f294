"""Hadoop file system operations that Spark's reader and writer do not provide."""

from uuid import uuid4

from pyspark import RDD
from pyspark.sql import SparkSession


class StoragePath:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )


class TemporaryFolder(StoragePath):
    """A new, uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir.rstrip('/')}/hazeline-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


class Checkpoint(StoragePath):
    """A new RDD checkpoint that can be deleted without waiting for garbage collection."""

    def __init__(self, spark: SparkSession, rows: RDD):
        if rows.isCheckpointed():
            raise ValueError(
                "these rows already have a checkpoint, which isn't ours to remove"
            )
        rows.checkpoint()
        rows.count()
        super().__init__(spark, rows.getCheckpointFile())

    def remove(self) -> None:
        self._system.delete(self._path, True)
