"""Folder operations for any Hadoop-compatible file system."""

import tempfile
import uuid
from dataclasses import dataclass
from functools import cache
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path with basic file system operations that `DataFrameWriter` does not provide."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know the default file system."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._hadoop()
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def remove(self) -> None:
        """Delete the folder recursively. Use only on data that the caller just wrote."""
        file_system, path = self._hadoop()
        file_system.delete(path, True)

    def move_to(self, target: Self) -> None:
        """Rename the file or folder. An existing target is never overwritten."""
        file_system, path = self._hadoop()
        if target.exists() or not file_system.rename(path, target._hadoop()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        file_system, path = (self / name)._hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in the folder."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        file_system, path = temp_file._hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="clickledger-", ignore_cleanup_errors=True
    )


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """An unused path that all executors reach, below the session's `spark.checkpoint.dir`.

    Only a local session may leave that setting unset. It then gets a temporary folder, which is
    removed when the process ends.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{_local_scratch().name}"
    return Folder(spark, root) / f"{prefix}-{uuid.uuid4().hex}"
